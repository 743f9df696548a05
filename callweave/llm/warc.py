"""Write web pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, Filter
from pyspark.sql.types import StructType

from callweave import session
from callweave.functions.columns import fill_null
from callweave.llm.warc_source import SCHEMA, WarcDataSource, serialize_filters
from callweave.sources import folders

PAGE_ID_HEADER = "WARC-Page-ID"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register(spark: SparkSession) -> SparkSession:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the calling thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    return session.configure(spark)


def _record_id(*key_columns: Column | str) -> Column:
    digest = F.md5(F.to_json(F.struct(*key_columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (ISO 8601, UTC).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the response record, and the
    others become revisit records that reference it and store no payload. A null URL or id omits the
    corresponding header, and null ids sort first. Duplicate rows produce identical records.
    """
    hashed_pages = (
        pages.select(
            "page_id", "url", fill_null("html", "").cast("binary").alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "record_id", _record_id("page_id", "url", "digest", F.lit(captured_at))
        )
    )
    originals = (
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "record_id"))["record_id"].alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = F.col("original") != F.col("record_id")
    http_header = F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast("binary")
    extra_headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    return hashed_pages.join(folders.materialize(originals), "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(captured_at).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )


def write_records(records: DataFrame, folder: str, **options) -> None:
    """Append ``records`` to ``folder`` as WARC files. An empty DataFrame writes no files."""
    spark = register(records.sparkSession)
    records.write.save(folders.qualify_path(spark, folder), "warc", "append", **options)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Sequence[Filter] = (),
    **options
) -> DataFrame:
    """Read the records under ``path`` whose headers match every filter in ``where``, optionally selecting ``columns``.

    These filters are pushed down to the reader. Any later filter is applied by Spark.
    """
    schema = StructType.fromDDL(SCHEMA)
    read_schema = StructType([schema[name] for name in columns]) if columns else schema
    reader = register(spark).read.option("where", serialize_filters(where))
    return reader.load(
        folders.qualify_path(spark, path), "warc", read_schema, **options
    )


def read_archived_pages(
    spark: SparkSession, path: str, **payload_columns: Column
) -> DataFrame:
    """Read the ``page_id``, ``url``, ``record_type`` and ``refers_to`` (a page id) of every response and revisit.

    ``payload_columns`` defines extra columns derived from ``payload`` and defaults to the raw payload. They are
    computed as responses are read. A revisit inherits its response's values, or nulls if the response is missing.
    """
    payload_columns = payload_columns or {"payload": F.col("payload")}
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("bigint")
    page_columns = [page_id.alias("page_id"), F.col("target_uri").alias("url")]

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        filters = [EqualTo(("record_type",), record_type)]
        records = read_records(
            spark, path, ["record_type", "target_uri", "headers", *columns], filters
        )
        return records.select(*page_columns, "record_type", *columns)

    responses = read_by_type("response", "record_id", "payload").withColumns(
        payload_columns
    )
    responses = folders.materialize(
        responses.select("page_id", "url", "record_type", "record_id", *payload_columns)
    )
    revisits = folders.materialize(
        read_by_type("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    referenced_responses = responses.join(
        revisits.select("record_id").distinct(), "record_id"
    ).dropDuplicates(["record_id"])
    originals = folders.materialize(
        referenced_responses.select(
            "record_id", F.col("page_id").alias("refers_to"), *payload_columns
        )
    )
    resolved_revisits = revisits.join(originals, "record_id", "left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).drop(
        "record_id"
    )
