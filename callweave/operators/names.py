"""A first-name frequency model used to choose salutations for campaign contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import literal_map, fill_null
from callweave.operators.scaling import join_skewed_aggregate, with_computed

MIN_SAMPLES = 100
# Base-10 log of the sample count at which a name gets full confidence weight.
FULL_CONFIDENCE_LOG_COUNT = 5
CONFIDENCE_THRESHOLD = 0.85
SALUTATIONS = {"M": "Mr.", "F": "Ms."}
NEUTRAL_SALUTATION = "Dear"


def _parse_name_records(files: DataFrame, pattern: str) -> DataFrame:
    """Parse each trimmed line matching ``pattern`` into a lowercase ``name``, ``sex`` and the raw ``fields``."""
    return (
        files.select(F.explode(F.split("content", "\n")).alias("line"))
        .transform(with_computed, line=strings.trim("line"))
        .where(F.col("line").rlike(pattern))
        .select(F.split("line", ",").alias("fields"))
        .selectExpr("lower(fields[0]) as name", "fields[1] as sex", "fields")
    )


def name_model(count_files: DataFrame) -> DataFrame:
    """Aggregate each name's counts by sex, with a ``confidence`` based on majority share and sample size.

    Counts that overflow 64 bits keep their full weight in the confidence but are clamped to bigint in the output.
    """
    count = F.get("fields", 2).cast("double")
    total = F.col("male_count") + F.col("female_count")
    sample_size_weight = F.least(F.lit(1.0), F.log10(total) / FULL_CONFIDENCE_LOG_COUNT)
    confidence = F.when(total < MIN_SAMPLES, 0.0).otherwise(
        F.bround(
            F.greatest("male_count", "female_count") / total * sample_size_weight, 4
        )
    )
    return (
        _parse_name_records(count_files, r"\A[^,]+,[MF],[0-9]+\z")
        .groupBy("name")
        .agg(
            *(
                fill_null(F.sum(F.when(F.col("sex") == sex, count)), 0).alias(col_name)
                for sex, col_name in (("M", "male_count"), ("F", "female_count"))
            )
        )
        .where(total > 0)
        .withColumn("confidence", confidence)
        .withColumn(
            "male_count", fill_null(F.col("male_count").try_cast("bigint"), 2**63 - 1)
        )
        .withColumn(
            "female_count",
            fill_null(F.col("female_count").try_cast("bigint"), 2**63 - 1),
        )
    )


def summarize_name_model(model: DataFrame, count_files: DataFrame) -> DataFrame:
    """Return one row with the counts of source files, names and high-confidence names in a ``name_model``."""
    counts = model.agg(
        F.count("*").alias("name_count"),
        F.count_if(F.col("confidence") >= CONFIDENCE_THRESHOLD).alias(
            "confident_name_count"
        ),
    )
    return counts.withColumn("file_count", count_files.agg(F.count("*")).scalar())


def overrides(override_files: DataFrame) -> DataFrame:
    """Return the manually assigned sex for each name, or null if its overrides conflict."""
    return (
        _parse_name_records(override_files, r"\A[^,]+,[MF]\z")
        .groupBy("name")
        .agg(F.when(F.min("sex") == F.max("sex"), F.min("sex")).alias("override"))
    )


def resolve_salutations(
    queue: DataFrame,
    model: DataFrame,
    name_overrides: DataFrame,
    min_confidence: float = 0,
) -> DataFrame:
    """Return each campaign contact's salutation and its ``source``.

    High-confidence predictions take precedence, then ``name_overrides``, then predictions with at
    least ``min_confidence``. All other contacts get the neutral salutation.
    """
    predicted_sex = F.when(F.expr("male_count > female_count"), "M").otherwise("F")
    source = (
        F.when(F.col("confidence") >= CONFIDENCE_THRESHOLD, "model")
        .when(F.isnotnull("override"), "override")
        .when(F.col("confidence") >= min_confidence, "guess")
    )
    sex = F.when(source == "override", F.col("override")).when(
        F.isnotnull(source), predicted_sex
    )
    salutation_lookup = model.join(name_overrides, "name", "full").select(
        "name",
        source.alias("source"),
        literal_map(SALUTATIONS)[sex].alias("salutation"),
    )
    name = F.lower(strings.trim(jsons.string("contact", "first_name", "")))
    contacts = queue.where("parent_queued_run_id is null").withColumn(
        "contact", jsons.parse("context_variables")
    )
    return (
        join_skewed_aggregate(
            with_computed(contacts, name=name), salutation_lookup, ["name"], "left"
        )
        .select("queued_run_id", "name", "source", "salutation")
        .fillna({"source": "unknown", "salutation": NEUTRAL_SALUTATION})
    )
