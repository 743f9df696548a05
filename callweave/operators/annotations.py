"""Parse the review results stored under the ``qa_<node id>`` keys of run annotations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, replies
from callweave.functions.columns import ColumnOrName, fill_null_array
from callweave.operators.scaling import with_computed

REVIEW_PREFIX = "qa_"

_ANNOTATIONS_SCHEMA = (
    f"map<string, {jsons.build_object_schema(node_results=jsons.MEMBERS_TYPE)}>"
)


def node_results(annotations: ColumnOrName) -> Column:
    """Extract every review ``result`` from the annotations JSON, with its ``qa_key`` and the graded ``node_id``."""

    def extract_results(review: Column) -> Column:
        return F.transform(
            fill_null_array(F.map_entries(review["value"]["node_results"])),
            lambda node: F.struct(
                review["key"].alias("qa_key"),
                node["key"].alias("node_id"),
                node["value"].alias("result"),
            ),
        )

    entries = fill_null_array(
        F.map_entries(jsons.parse(annotations, _ANNOTATIONS_SCHEMA))
    )
    return F.flatten(
        F.transform(
            F.filter(entries, lambda entry: entry["key"].startswith(REVIEW_PREFIX)),
            extract_results,
        )
    )


def review_tags(annotations: ColumnOrName) -> Column:
    """Return the sorted, distinct tags across all review results in the annotations JSON."""
    tags = F.transform(
        node_results(annotations), lambda entry: replies.tags(entry["result"])
    )
    return F.sort_array(F.array_distinct(F.flatten(tags)))


def _filter_annotated_runs(runs: DataFrame) -> DataFrame:
    return runs.where("annotations != '{}'")


def tag_rollup(runs: DataFrame) -> DataFrame:
    """Return the review ``tags`` for each run, excluding runs with no tags."""
    return (
        with_computed(_filter_annotated_runs(runs), tags=review_tags("annotations"))
        .where("size(tags) > 0")
        .select("run_id", "tags")
    )


def parse_replies(runs: DataFrame) -> DataFrame:
    """Parse each stored raw model reply into typed columns, including the JSON recovery ``method`` used."""
    return (
        _filter_annotated_runs(runs)
        .select("run_id", F.inline(node_results("annotations")))
        .transform(with_computed, reply=jsons.string("result", "raw_response"))
        .where("reply is not null")
        .transform(with_computed, found=replies.recover_json("reply"))
        .select(
            "run_id",
            "qa_key",
            "node_id",
            "found.method",
            *replies.extract_grade_columns("found.value"),
            F.when(F.col("found.method") == "raw", F.col("reply")).alias("raw"),
        )
    )
