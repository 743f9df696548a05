"""Agent versioning: version resolution for calls, version history, and backfill of unversioned agents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import fill_null
from callweave.operators.scaling import join_skewed_aggregate, numbered

LISTED_STATUSES = ("draft", "published", "archived")
_SETTINGS_COLUMNS = ("workflow_configurations", "template_context_variables")


def resolve(workflows: DataFrame, definitions: DataFrame) -> DataFrame:
    """Resolve each agent's definition and default context for new test calls (``use_draft``) and live calls.

    Test calls prefer the draft. Otherwise the released version is used, or the current one for
    agents that predate versioning.
    """
    context = F.col("template_context_variables")
    non_empty_context = F.when(F.size(jsons.keys(jsons.parse(context))) > 0, context)
    candidates = definitions.withColumn(
        "version", F.struct("definition_id", non_empty_context.alias("context"))
    )
    version = F.col("version")
    workflow_versions = candidates.groupBy("workflow_id").agg(
        F.max(F.when(F.col("status") == "draft", version)).alias("draft"),
        F.max(F.when(F.col("is_current"), version)).alias("current"),
    )
    released = candidates.select(
        F.col("definition_id").alias("released_definition_id"),
        version.alias("released"),
    )

    def select_version(name: str, condition: Column) -> Column:
        return F.when(
            condition & F.isnotnull(name),
            F.col(name).withField("chosen_by", F.lit(name)),
        )

    resolved_version = F.coalesce(
        select_version("draft", F.col("use_draft")),
        select_version("released", F.lit(True)),
        select_version("current", F.isnull("released_definition_id")),
    )
    return (
        workflows.join(workflow_versions, "workflow_id", "left")
        .join(released, "released_definition_id", "left")
        .withColumn("use_draft", F.explode(F.lit([True, False])))
        .withColumn("chosen", resolved_version)
        .select(
            "workflow_id",
            "use_draft",
            "chosen.definition_id",
            fill_null("chosen.chosen_by", "none").alias("chosen_by"),
            F.coalesce("chosen.context", context).alias("default_context"),
        )
    )


def history(definitions: DataFrame) -> DataFrame:
    """Rank each agent's visible versions, newest first, and add its next version number."""
    agent_versions = definitions.where("workflow_id is not null").select(
        "definition_id", "workflow_id", "status", "version_number"
    )
    next_versions = agent_versions.groupBy("workflow_id").agg(
        fill_null(F.max("version_number") + 1, 1).alias("next_version")
    )
    order = [F.desc_nulls_last("version_number"), F.desc("definition_id")]
    ranked_versions = numbered(
        agent_versions.where(F.col("status").isin(*LISTED_STATUSES)),
        ["workflow_id"],
        order,
    )
    return join_skewed_aggregate(
        ranked_versions, next_versions, ["workflow_id"]
    ).select(
        "definition_id",
        "workflow_id",
        F.col("position").cast("int"),
        "status",
        "version_number",
        "next_version",
    )


def get_latest_definitions(definitions: DataFrame) -> DataFrame:
    """Return the most recently created definition for each agent."""
    latest = definitions.groupBy("workflow_id").agg(
        F.max(F.struct("created_at", "definition_id")).alias("newest")
    )
    return definitions.join(
        latest.select("newest.definition_id"), "definition_id", "left_semi"
    )


def backfill_workflows(workflows: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the unversioned agents with ``released_definition_id`` set to their current definition, if any."""
    unversioned = (
        definitions.groupBy("workflow_id")
        .agg(
            F.count("version_number").alias("numbered"),
            F.max(F.when(F.col("is_current"), F.col("definition_id"))).alias("current"),
        )
        .where("numbered = 0")
    )
    return (
        workflows.join(unversioned, "workflow_id")
        .withColumn(
            "released_definition_id", F.coalesce("current", "released_definition_id")
        )
        .select(workflows.columns)
    )


def backfill_definitions(definitions: DataFrame, migrated: DataFrame) -> DataFrame:
    """Publish the current definitions of ``migrated`` agents as version 1 and mark the rest as ``legacy``."""
    updates = {
        "version_number": F.lit(1),
        "published_at": F.col("created_at"),
        **{name: F.col(f"agent.{name}") for name in _SETTINGS_COLUMNS},
    }
    is_current = F.col("is_current")
    return (
        definitions.join(
            migrated.select("workflow_id", F.struct(*_SETTINGS_COLUMNS).alias("agent")),
            "workflow_id",
        )
        .withColumns(
            {
                name: F.when(is_current, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .withColumn("status", F.when(is_current, "published").otherwise("legacy"))
        .select(definitions.columns)
    )
