"""Reconcile API triggers, the globally unique paths that customer systems use to start an agent's calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons
from callweave.functions.columns import literal_map
from callweave.operators import graphs
from callweave.operators.scaling import join_skewed_aggregate
from callweave.operators.versions import get_latest_definitions
from callweave.sources.folders import materialize

VALID_PATH_PATTERN = r"\A[A-Za-z0-9_-]{1,36}\z"
STATE_BY_ACTION = {"add": "active", "reactivate": "active", "archive": "archived"}

_TRIGGER_KEY = ["workflow_id", "trigger_path"]


def extract_exported_triggers(workflows: DataFrame) -> DataFrame:
    """Extract stored triggers, deduplicated by workflow and path. ``state`` is active if any entry is active."""
    return (
        workflows.select("workflow_id", F.inline("agent_triggers"))
        .where("trigger_path is not null")
        .groupBy(*_TRIGGER_KEY)
        .agg(
            F.when(F.bool_or(F.col("state") == "active"), "active")
            .otherwise("archived")
            .alias("state")
        )
    )


def reconcile(
    workflows: DataFrame, definitions: DataFrame, existing_triggers: DataFrame
) -> DataFrame:
    """Determine the ``action`` that syncs each existing or desired trigger path with the latest graph.

    If a path is ``invalid`` or in ``conflict`` with another agent's, all of its agent's changes are
    rejected (``applied`` is false). If several agents request the same new path, it is assigned to
    the oldest (lowest ``workflow_id``).
    """
    desired_triggers = (
        graphs.nodes(get_latest_definitions(definitions), "trigger")
        .groupBy(
            "workflow_id", jsons.string("data", "trigger_path").alias("trigger_path")
        )
        .agg(F.count("*").alias("node_count"))
        .where("trigger_path != ''")
        .join(workflows, "workflow_id", "left_semi")
    )
    paths = materialize(desired_triggers.join(existing_triggers, _TRIGGER_KEY, "full"))
    is_desired = F.isnotnull("node_count")
    is_active = F.col("state") == "active"
    path_ownership = paths.groupBy("trigger_path").agg(
        F.count("state").alias("holders"),
        F.min(F.when(is_desired, F.col("workflow_id"))).alias("first_claimant"),
    )
    action = (
        F.when(~is_desired, F.when(is_active, "archive").otherwise("keep"))
        .when(
            ~F.col("trigger_path").rlike(VALID_PATH_PATTERN)
            | (F.col("node_count") > 1),
            "invalid",
        )
        .when(is_active, "keep")
        .when(F.isnotnull("state"), "reactivate")
        .when(F.expr("holders > 0 or first_claimant < workflow_id"), "conflict")
        .otherwise("add")
    )
    planned_actions = join_skewed_aggregate(
        paths, path_ownership, ["trigger_path"]
    ).withColumn("action", action)
    validation_results = planned_actions.groupBy("workflow_id").agg(
        F.bool_and(~F.col("action").isin("invalid", "conflict")).alias("applied")
    )
    return planned_actions.join(validation_results, "workflow_id").select(
        *_TRIGGER_KEY, "action", "applied", "state"
    )


def apply_trigger_actions(reconciled_df: DataFrame) -> DataFrame:
    """Return the trigger table updated with the actions marked ``applied``. Existing triggers are never deleted."""
    new_state = F.when(F.col("applied"), literal_map(STATE_BY_ACTION)[F.col("action")])
    return reconciled_df.select(
        *_TRIGGER_KEY, F.coalesce(new_state, "state").alias("state")
    ).where("state is not null")
