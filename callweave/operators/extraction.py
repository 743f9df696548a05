"""LLM-based extraction of the variables declared in an agent definition from each call."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave import models
from callweave.functions import jsons, replies, strings
from callweave.functions.columns import collect_map, fill_null
from callweave.operators import graphs, inference
from callweave.operators.scaling import with_computed

VARIABLE_TYPES = ("string", "number", "boolean")
INSTRUCTIONS = (
    "Read the call and answer with one JSON object that has the keys below. "
    "Give null for whatever the call does not tell.\n"
)


def declared_variables(definitions: DataFrame) -> DataFrame:
    """Return each definition's variables (name, type, prompt) as ``wanted``, keeping the last one per name."""

    def parse_variable(variable: Column) -> Column:
        return F.struct(
            *(
                jsons.string(variable, key).alias(key)
                for key in ("name", "type", "prompt")
            )
        )

    extraction_nodes = F.filter(
        graphs.nodes_of_type(*graphs.STEP_TYPES),
        lambda node: jsons.boolean(node["data"], "extraction_enabled"),
    )
    declared = F.flatten(
        F.transform(
            extraction_nodes,
            lambda node: jsons.elements(node["data"], "extraction_variables"),
        )
    )
    valid_variables = F.filter(
        F.transform(declared, parse_variable),
        lambda variable: (variable["name"] != "")
        & variable["type"].isin(*VARIABLE_TYPES),
    )
    deduplicated = F.filter(
        "backwards",
        lambda variable, index: F.array_position("backwards.name", variable["name"])
        == index + 1,
    )
    return (
        with_computed(
            graphs.with_nodes(definitions), backwards=F.reverse(valid_variables)
        )
        .where(F.size("backwards") > 0)
        .select("definition_id", F.sort_array(deduplicated).alias("wanted"))
    )


def build_extraction_prompts(
    runs: DataFrame, definitions: DataFrame, histories: DataFrame
) -> DataFrame:
    """Build one ``prompt`` per call with unextracted variables, requesting only the ``missing`` ones."""
    missing_variables = F.filter(
        "wanted", lambda variable: ~F.array_contains("held", variable["name"])
    )
    variable_lines = F.transform(
        "missing",
        lambda variable: F.concat_ws(
            ": ",
            F.format_string("- %s (%s)", variable["name"], variable["type"]),
            variable["prompt"],
        ),
    )
    instructions = F.concat(F.lit(INSTRUCTIONS), F.array_join(variable_lines, "\n"))
    return (
        with_computed(
            runs,
            held=jsons.keys(jsons.parse("gathered_context"), "extracted_variables"),
        )
        .join(declared_variables(definitions), "definition_id")
        .transform(with_computed, missing=missing_variables)
        .where(F.size("missing") > 0)
        .join(histories, "run_id")
        .select(
            "run_id",
            "missing",
            inference.prompt(models.EXTRACTION, instructions, "history").alias(
                "prompt"
            ),
        )
    )


def parse_extracted_values(responses: DataFrame) -> DataFrame:
    """Parse the model's ``answer`` into one row per call and missing variable, with a JSON-encoded ``value``.

    Values that do not match the declared type become null. Keys that were not requested are ignored.
    """
    raw_value = F.col("given")
    value_type = F.col("type")
    boolean_text = F.regexp_substr(
        F.lower(strings.trim(jsons.as_text(raw_value))), F.lit(r"\A(true|false)\z")
    )
    value = (
        F.when(
            value_type == "number",
            F.to_json(F.try_parse_json(jsons.get_numeric_string(raw_value))),
        )
        .when(value_type == "boolean", boolean_text)
        .when(F.isnotnull(jsons.string(raw_value)), F.to_json(raw_value))
    )
    return (
        with_computed(
            responses,
            found=jsons.members(replies.recover_json("answer.reply")["value"]),
        )
        .select("run_id", "found", "answer.error", F.inline("missing"))
        .withColumn("given", F.col("found")[F.col("name")])
        .select(
            "run_id",
            F.col("name").alias("variable"),
            value_type.alias("value_type"),
            value.alias("value"),
            "error",
        )
    )


def merge_extracted_values(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Merge error-free ``extracted`` values into the ``stored`` ``variables`` JSON, returning only the affected runs.

    Null values are kept so that they are not requested again.
    """
    parsed = F.parse_json(fill_null("value", "null"))
    per_run = (
        extracted.where("error is null")
        .groupBy("run_id")
        .agg(collect_map("variable", parsed).alias("values"))
    )
    return per_run.join(stored, "run_id", "left").withColumn(
        "variables", jsons.update_object("variables", "values")
    )
