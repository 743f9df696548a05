"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage has the signature ``stage(spark, docs, sf_dir)`` and processes the previous stage's full output without
truncating texts. All stages except the last preserve their input columns, including any extra ones. Filters treat
exact duplicate rows as a single document and keep or drop them together. Every stage accepts empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm import bpe, line_dedup, mixing, near_dedup, quality_rules, queries
from callweave.llm.frames import get_unique_column_name
from callweave.llm.text import has_word, replace_ascii_whitespace
from callweave.operators.scaling import with_computed
from callweave.sources.folders import materialize

SOURCE_CAP = 2.0


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operators' inputs and nest the original columns in ``row`` to avoid collisions with their outputs."""
    return docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null, empty and very short texts are dropped."""
    return (
        quality_rules.apply_quality_rules(_wrap_documents(docs))
        .where("kept")
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute ``n_chars``. Drop texts that are null or have no words.

    A near-duplicate would be reduced to its edited lines, which no later stage could detect. A shortened document is
    therefore also dropped if the fraction removed reaches the near-duplicate threshold or it falls below the minimum
    word count.
    """
    # Prevent Spark from re-evaluating the text rewrite in the filter.
    deduped_df = with_computed(
        line_dedup.deduplicate_lines(_wrap_documents(docs)), text=F.col("text")
    )
    removed_chars = F.length("row.text") - F.length("text")
    is_short = (
        F.size(F.array_remove(F.split(replace_ascii_whitespace("text"), " "), ""))
        < quality_rules.QualityRules.min_words
    )
    is_fragment = (removed_chars > 0) & (
        (
            removed_chars
            >= near_dedup.DocumentSimilarity.threshold * F.length("row.text")
        )
        | is_short
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return (
        deduped_df.where(has_word("text") & ~is_fragment)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each group.

    Null and empty texts are never considered duplicates and are retained.
    """
    return (
        near_dedup.group_near_duplicates(_wrap_documents(docs))
        .where("kept")
        .select("row.*")
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, cap: float | None = SOURCE_CAP
) -> DataFrame:
    """Cap each source at roughly ``cap`` times the mean source size. Null and empty texts are also counted."""
    return (
        mixing.mix_sources(
            _wrap_documents(docs), mixing.compute_capped_weights(docs, cap)
        )
        .where("selected")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding reproduces the text).

    Null and empty texts produce no tokens. Because tables are unordered, each document also gets its ``position`` in
    the fair interleaving of sources. That column name is prefixed with underscores if the input already uses it.
    """
    interleaved_df = mixing.mix_sources(
        _wrap_documents(docs), mixing.compute_capped_weights(docs, cap=None)
    )
    docs = interleaved_df.select(
        "row.*", F.col("position").alias(get_unique_column_name(docs, "position"))
    )
    encoded_df = docs.withColumn(
        "text",
        bpe.encode_with_round_trip_check("text", queries.load_default_vocabulary()),
    )
    token_ids = F.col("text.token_ids")
    output_cols = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("bigint"),
        "round_trips": F.col("text.round_trips"),
    }
    return encoded_df.withColumns(output_cols).drop("text")


STAGES = [
    ("quality_rules", drop_outliers),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, source_cap: float | None = SOURCE_CAP
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    If ``source_cap`` is None, mixing only orders the documents and does not drop any.
    """
    docs = queries.read_documents(spark, sf_dir)
    for stage in (
        dict(STAGES) | {"source_mixing": partial(mix_sources, cap=source_cap)}
    ).values():
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
