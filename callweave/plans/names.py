"""Jobs that build the first-name model and use it to choose salutations for campaign contacts.

They read the stored count and override files, or the files under ``folder`` if it is set.
"""

from pyspark.sql import DataFrame, SparkSession

from callweave import views
from callweave.operators import names
from callweave.sources.files import load_text_files
from callweave.sources.tables import SnapshotTable
from callweave.sources.warehouse import Warehouse

__all__ = ["build_name_model", "contact_salutations"]

NAME_MODEL = SnapshotTable(
    "name_model",
    ("name",),
    "name string, male_count bigint, female_count bigint, confidence double",
)
NAME_MODEL_SUMMARY = SnapshotTable(
    "name_model_summary",
    (),
    "file_count bigint, name_count bigint, confident_name_count bigint",
    file_format="json",
)


def build_name_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Estimate from yearly birth counts how strongly each first name predicts sex, skipping malformed lines.

    Writes the model to ``name_model`` and its file, name and high-confidence name counts to ``name_model_summary``.
    """
    warehouse = Warehouse(spark, source, target)
    count_files = load_text_files(warehouse, "name_counts", folder)
    model = warehouse.replace(NAME_MODEL, names.name_model(count_files))
    warehouse.replace(
        NAME_MODEL_SUMMARY, names.summarize_name_model(model, count_files)
    )
    return model


def contact_salutations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
    min_confidence: float = 0
) -> DataFrame:
    """Choose a salutation ("Mr.", "Ms." or "Dear") for each campaign contact.

    Predictions below ``min_confidence`` fall back to the neutral "Dear".
    """
    warehouse = Warehouse(spark, source, target)
    model = names.name_model(load_text_files(warehouse, "name_counts", folder))
    overrides = names.overrides(load_text_files(warehouse, "name_overrides", folder))
    return names.resolve_salutations(
        warehouse.spread(views.call_queue), model, overrides, min_confidence
    )
