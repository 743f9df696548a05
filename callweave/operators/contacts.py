"""Parse and validate uploaded contact lists, and convert them to queue rows.

Row numbers match a spreadsheet's: the header is row 1 and empty lines are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import csv, strings
from callweave.functions.columns import get_matching_labels, fill_null
from callweave.operators.scaling import join_skewed_aggregate, with_computed

PHONE_HEADER = "phone_number"


def _parse_header() -> Column:
    return F.transform(
        csv.cells(csv.extract_first_record("content")),
        lambda name: F.lower(strings.trim(name)),
    )


def _cell_by_header(name: Column) -> Column:
    """Return a record's value in the first column called ``name``, or null if there is none."""
    return F.get("cells", (F.array_position("header", name) - 1).cast("int"))


def parse_list_headers(files: DataFrame) -> DataFrame:
    """Parse each list's trimmed, lower-cased ``header`` and flag whether it has data rows (``has_rows``)."""
    return with_computed(
        files, header=_parse_header(), has_rows=csv.has_second_record("content")
    ).drop("content")


def parse_list_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``row_number``, ``cells`` and the file's ``header``.

    Finding record boundaries takes a single pass over a file. The records are then rebalanced across
    partitions, so the cells of a very large list are parsed in parallel.
    """
    raw_records = (
        with_computed(files, header=_parse_header())
        .select(
            "file_key",
            "header",
            F.posexplode(csv.split_records("content")).alias("index", "record"),
        )
        .where("index > 0")
        .hint("rebalance")
    )
    return with_computed(
        raw_records,
        row_number=(F.col("index") + 1).cast("bigint"),
        cells=csv.cells("record"),
    ).select("file_key", "row_number", "header", "cells")


def find_violations(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per violation that prevents a list from being dialled.

    File-level violations are ``no_rows`` and ``no_phone_column``. Row-level violations are ``missing_plus``
    and ``duplicate_phone``, where ``first_row`` is the first occurrence. Blank phone numbers are skipped.
    """
    file_reason = F.when(~F.col("has_rows"), "no_rows").when(
        ~F.array_contains("header", PHONE_HEADER), "no_phone_column"
    )
    file_checks = headers.select(
        "file_key",
        F.lit(1).cast("bigint").alias("row_number"),
        file_reason.alias("reason"),
    )

    phones = with_computed(
        records, phone_number=strings.trim(_cell_by_header(F.lit(PHONE_HEADER)))
    )
    phones = phones.where("phone_number != ''").select(
        "file_key", "row_number", "phone_number"
    )
    first_occurrences = phones.groupBy("file_key", "phone_number").agg(
        F.min("row_number").alias("first_row")
    )
    phone_reasons = get_matching_labels(
        {
            "missing_plus": ~F.col("phone_number").startswith("+"),
            "duplicate_phone": F.expr("first_row < row_number"),
        }
    )
    phone_violations = (
        join_skewed_aggregate(phones, first_occurrences, ["file_key", "phone_number"])
        .withColumn("reason", F.explode(phone_reasons))
        .withColumn(
            "first_row",
            F.when(F.col("reason") == "duplicate_phone", F.col("first_row")),
        )
        .select("file_key", "row_number", "reason", "phone_number", "first_row")
    )
    return phone_violations.unionByName(
        file_checks.where("reason is not null"), allowMissingColumns=True
    )


def verdicts(files: DataFrame, found: DataFrame) -> DataFrame:
    """Summarize validation per list: ``is_valid``, the violation count and an ``error`` for the first violation."""
    summary = found.groupBy("file_key").agg(
        F.count("*").alias("violation_count"),
        F.min(F.struct("row_number", "reason")).alias("first"),
    )
    return (
        files.select("file_key")
        .join(summary, "file_key", "left")
        .select(
            "file_key",
            F.isnull("first").alias("is_valid"),
            fill_null("violation_count", 0).alias("violation_count"),
            F.concat(
                "first.reason",
                F.lit(" in row "),
                F.col("first.row_number").cast("string"),
            ).alias("error"),
        )
    )


def find_coverage_gaps(
    headers: DataFrame, records: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Find variables that a campaign's agent requires but its contact list does not provide.

    ``requirements`` has a ``campaign_id``, its ``file_key`` and a ``variables`` array. A variable is reported
    once as ``missing_column``, or as ``blank_value`` for each record that leaves it empty.
    """
    missing_columns = (
        requirements.join(headers.where("has_rows"), "file_key")
        .select(
            "campaign_id",
            F.explode(F.array_except("variables", "header")).alias("variable"),
        )
        .withColumns(
            {"row_number": F.lit(1).cast("bigint"), "reason": F.lit("missing_column")}
        )
    )
    # Join only the blank cells, so a list shared by many campaigns is not duplicated for each one.
    blank_columns = F.filter(
        F.array_distinct("header"), lambda name: strings.is_blank(_cell_by_header(name))
    )
    blank_cells = records.select(
        "file_key", "row_number", F.explode(blank_columns).alias("variable")
    )
    required = requirements.select(
        "campaign_id", "file_key", F.explode("variables").alias("variable")
    )
    blank_values = blank_cells.join(required, ["file_key", "variable"]).withColumn(
        "reason", F.lit("blank_value")
    )
    return missing_columns.unionByName(blank_values.drop("file_key"))


def build_contacts(records: DataFrame) -> DataFrame:
    """Build a stable ``source_uuid`` and the ``context_variables`` for each record with a phone number.

    The context is canonical JSON mapping headers to cell values. Short records are padded, extra cells
    are dropped, and the last column is used when headers are duplicated.
    """

    def get_last_matching_cell(name: Column) -> Column:
        index = F.size("header") - F.array_position(F.reverse("header"), name)
        return F.when(
            index < F.size("header"),
            strings.null_to_empty(F.get("cells", index.cast("int"))),
        )

    names = F.sort_array(F.array_distinct("header"))
    source_uuid = F.format_string(
        "csv_%s_row_%d", F.left(F.md5("file_key"), F.lit(8)), F.col("row_number") - 1
    )
    return records.where(get_last_matching_cell(F.lit(PHONE_HEADER)) != "").select(
        "file_key",
        source_uuid.alias("source_uuid"),
        F.to_json(
            F.map_from_arrays(names, F.transform(names, get_last_matching_cell))
        ).alias("context_variables"),
    )


def load_outcomes(
    pending_campaigns: DataFrame,
    validation_results: DataFrame,
    list_contacts: DataFrame,
) -> DataFrame:
    """Set each campaign's state after loading its list: ``running``, ``completed`` if it is empty, or ``failed``."""
    list_summaries = (
        validation_results.join(
            list_contacts.groupBy("file_key").count(), "file_key", "left"
        )
        .withColumnRenamed("file_key", "source_id")
        .fillna({"count": 0})
    )
    is_valid = fill_null("is_valid", False)
    return (
        join_skewed_aggregate(pending_campaigns, list_summaries, ["source_id"], "left")
        .withColumns(
            {
                "state": F.when(~is_valid, "failed")
                .when(F.col("count") > 0, "running")
                .otherwise("completed"),
                "total_rows": F.when(is_valid, F.col("count")),
                "load_error": F.when(
                    ~is_valid, fill_null("error", "contact list not found")
                ),
            }
        )
        .select(pending_campaigns.columns)
    )
