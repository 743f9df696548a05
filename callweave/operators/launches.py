"""Campaign launch validation and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import get_matching_labels, fill_null
from callweave.operators.campaigns import with_metadata
from callweave.operators.limits import DEFAULT_CALL_LIMIT
from callweave.operators.scaling import join_skewed_aggregate


def _with_active_numbers(campaigns: DataFrame, phone_numbers: DataFrame) -> DataFrame:
    """Add ``active_numbers``, each campaign's count of active caller numbers, or null if it has no numbers at all.

    A number is available to its tenant's campaigns that use the same carrier configuration or specify none.
    """
    config_id = F.col("carrier_config_id").cast("string")
    number_pools = (
        phone_numbers.withColumn("pool", F.explode(F.array(config_id, F.lit("any"))))
        .groupBy("organization_id", "pool")
        .agg(F.count_if("is_active").alias("active_numbers"))
    )
    return join_skewed_aggregate(
        campaigns.withColumn("pool", fill_null(config_id, "any")),
        number_pools,
        number_pools.columns[:2],
        "left",
    )


def with_blockers(
    loaded_campaigns: DataFrame,
    workflows: DataFrame,
    coverage_gaps: DataFrame,
    tenants: DataFrame,
    phone_numbers: DataFrame,
) -> DataFrame:
    """Add all launch ``blockers`` to campaigns in their post-load state. ``tenants`` must include ``has_quota``."""
    agents = workflows.select("workflow_id", F.lit(True).alias("has_agent"))
    campaigns_with_gaps = coverage_gaps.select(
        "campaign_id", F.lit(True).alias("has_gaps")
    ).distinct()
    concurrency_limit = F.least(
        fill_null("concurrent_call_limit", DEFAULT_CALL_LIMIT),
        F.nullif("active_numbers", F.lit(0)),
    )
    blockers = {
        "no_workflow": F.isnull("has_agent"),
        "bad_list": F.col("state") == "failed",
        "missing_variables": F.col("has_gaps"),
        "concurrency": jsons.number("metadata", "max_concurrency") > concurrency_limit,
        "no_telephony": F.isnull("active_numbers"),
        "no_quota": ~F.col("has_quota"),
    }
    return (
        _with_active_numbers(with_metadata(loaded_campaigns), phone_numbers)
        .join(agents, "workflow_id", "left")
        .join(campaigns_with_gaps, "campaign_id", "left")
        .join(
            tenants.select("organization_id", "concurrent_call_limit", "has_quota"),
            "organization_id",
            "left",
        )
        .select(
            *loaded_campaigns.columns, get_matching_labels(blockers).alias("blockers")
        )
    )


def summary(
    campaigns: DataFrame, added_rows: DataFrame, claimed_rows: DataFrame
) -> DataFrame:
    """Return the new state and the added and claimed queue row counts for each campaign from ``with_blockers``."""
    can_launch = F.size("blockers") == 0
    for name, df in {"rows_added": added_rows, "first_batch": claimed_rows}.items():
        campaigns = campaigns.join(
            df.groupBy("campaign_id").agg(F.count("*").alias(name)),
            "campaign_id",
            "left",
        )
    count_types = {"total_rows": "bigint", "rows_added": "bigint", "first_batch": "int"}
    return campaigns.select(
        "campaign_id",
        "blockers",
        F.when(can_launch, F.col("state")).otherwise("created").alias("state"),
        *(
            fill_null(F.when(can_launch, F.col(name)), 0).cast(data_type).alias(name)
            for name, data_type in count_types.items()
        ),
    )
