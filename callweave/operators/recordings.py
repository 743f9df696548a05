"""List and deduplicate prompt recordings, and update references to them in workflow graphs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions import strings
from callweave.functions.columns import collect_in_order
from callweave.operators.runs import map_workflows_to_organizations
from callweave.operators.scaling import join_skewed_aggregate

VOICE_COLUMNS = ("tts_provider", "tts_model", "tts_voice_id")
# Recordings that match on all of these columns are duplicates.
DEDUP_COLUMNS = ("transcript", *VOICE_COLUMNS)
MENTION_PREFIX = "RECORDING_ID: "

_MENTION_PATTERN = f"{MENTION_PREFIX}([A-Za-z0-9_-]+)"


def _explode_recordings(organizations: DataFrame) -> DataFrame:
    return organizations.select(
        "organization_id", F.posexplode("recordings").alias("position", "recording")
    )


def rank_active_recordings(
    organizations: DataFrame, **filters: str | int | None
) -> DataFrame:
    """Rank the active recordings that match the column ``filters`` per tenant and per voice, newest first."""
    active = (
        _explode_recordings(organizations)
        .select("organization_id", "position", "recording.*")
        .where("is_active")
    )
    for name, value in filters.items():
        if value not in (None, ""):
            active = active.where(F.col(name) == value)
    sort_order = [F.desc_nulls_last("created_at"), "position"]
    voice_window = Window.partitionBy("organization_id", *VOICE_COLUMNS)
    return active.select(
        "organization_id",
        "position",
        "recording_id",
        *VOICE_COLUMNS,
        "transcript",
        "created_at",
        F.row_number()
        .over(Window.partitionBy("organization_id").orderBy(*sort_order))
        .alias("rank"),
        F.row_number().over(voice_window.orderBy(*sort_order)).alias("voice_rank"),
        F.count("*").over(voice_window).alias("voice_count"),
    )


def aliases(organizations: DataFrame) -> DataFrame:
    """Map each duplicate active recording to the id of its tenant's oldest matching (canonical) recording."""
    dedup_window = Window.partitionBy("organization_id", *DEDUP_COLUMNS).orderBy(
        F.asc_nulls_last("created_at"), "position"
    )
    return (
        _explode_recordings(organizations)
        .select("organization_id", "position", "recording.*")
        .where("is_active")
        .dropna(subset=["recording_id", *DEDUP_COLUMNS])
        .withColumns(
            {
                "rank": F.row_number().over(dedup_window),
                "canonical_id": F.first("recording_id").over(dedup_window),
            }
        )
        .where("rank > 1")
        .select(
            "organization_id",
            "position",
            F.col("recording_id").alias("alias_id"),
            "canonical_id",
        )
    )


def deactivate_aliases(organizations: DataFrame, found: DataFrame) -> DataFrame:
    """Mark the alias recordings in ``found`` as inactive and return only the affected tenants."""
    recording = F.col("recording")
    updated_recording = F.when(F.isnull("alias_id"), recording).otherwise(
        recording.withField("is_active", F.lit(False))
    )
    tenant_recordings = (
        _explode_recordings(organizations)
        .join(found, ["organization_id", "position"], "left")
        .groupBy("organization_id")
        .agg(
            collect_in_order(updated_recording, "position").alias("recordings"),
            F.count("alias_id").alias("alias_count"),
        )
        .where("alias_count > 0")
    )
    return (
        organizations.drop("recordings")
        .join(tenant_recordings, "organization_id")
        .select(organizations.columns)
    )


def rewrite_mentions(
    definitions: DataFrame, workflows: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Rewrite references to replaced recordings and return the affected definitions with a ``replacement_count``.

    ``replacements`` has the schema returned by ``aliases``; for duplicate ids, the lowest position is used.
    Only exact id matches within the definition's tenant are replaced, and replacements are not chained.
    """
    id_mapping = replacements.groupBy("organization_id", "alias_id").agg(
        F.min_by("canonical_id", "position").alias("new_id")
    )
    mentioned_ids = F.regexp_extract_all("workflow_json", F.lit(_MENTION_PATTERN), 1)
    mentions = definitions.select(
        "definition_id", "workflow_id", F.explode(mentioned_ids).alias("alias_id")
    )
    changes = (
        join_skewed_aggregate(
            mentions.join(map_workflows_to_organizations(workflows), "workflow_id"),
            id_mapping,
            ["organization_id", "alias_id"],
        )
        .groupBy("definition_id")
        .agg(
            F.count("*").cast("int").alias("replacement_count"),
            F.map_from_entries(F.collect_set(F.struct("alias_id", "new_id"))).alias(
                "new_ids"
            ),
        )
    )
    json_fragments = F.zip_with(
        F.split("workflow_json", _MENTION_PATTERN),
        mentioned_ids,
        lambda text, old_id: F.concat(
            text,
            strings.null_to_empty(
                F.concat(
                    F.lit(MENTION_PREFIX), F.coalesce(F.col("new_ids")[old_id], old_id)
                )
            ),
        ),
    )
    return (
        definitions.join(changes, "definition_id")
        .withColumn("workflow_json", F.array_join(json_fragments, ""))
        .drop("new_ids")
    )
