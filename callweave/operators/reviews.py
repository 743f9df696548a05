"""Model-based review of finished calls: who is graded, what the model is asked, and what is stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave import models
from callweave.functions import jsons, numbers, replies, strings, templates
from callweave.functions.columns import (
    collect_in_order,
    collect_map,
    fill_null,
    fill_null_array,
)
from callweave.operators import graphs, inference
from callweave.operators.annotations import REVIEW_PREFIX
from callweave.operators.metrics import METRICS
from callweave.operators.runs import (
    completed,
    map_workflows_to_organizations,
    with_fields,
)
from callweave.operators.scaling import broadcast_if_small, with_computed

DEFAULT_MIN_SECONDS = 15
VOICEMAIL = "voicemail_detected"

NODE_INSTRUCTIONS = "Describe in two or three sentences what this step of a voice agent is meant to achieve."
PRIOR_INSTRUCTIONS = "Summarize this opening of a call in a few sentences: what was asked, learned and agreed."
# Used by review nodes that have no prompt of their own.
REVIEW_INSTRUCTIONS = (
    "Grade one step of a call. Its purpose: {{node_summary | not given}}. "
    "Before it: {{previous_conversation_summary | nothing}}. Measurements: {{metrics}}. "
    "Answer with a JSON object of tags, call_quality_score (1 to 10), summary and overall_sentiment."
)

_SEGMENT_COLUMNS = (
    "run_id",
    "qa_node_id",
    "position",
    "node_id",
    "node_name",
    "transcript",
    "sampled",
)
_TOKEN_COLUMNS = ("prompt_tokens", "completion_tokens")


def _is_enabled(review_data: Column | str) -> Column:
    return jsons.boolean(review_data, "qa_enabled", True)


def extract_review_nodes(definitions: DataFrame) -> DataFrame:
    """The settings of each definition's enabled review nodes."""
    template = strings.first_non_empty(
        jsons.string("data", "qa_system_prompt"), default=REVIEW_INSTRUCTIONS
    )
    return (
        graphs.nodes(definitions, "qa")
        .where(_is_enabled("data"))
        .select(
            "definition_id",
            F.col("node_id").alias("qa_node_id"),
            jsons.number("data", "qa_min_call_duration", DEFAULT_MIN_SECONDS).alias(
                "min_seconds"
            ),
            jsons.boolean("data", "qa_voicemail_calls", False).alias(
                "grades_voicemail"
            ),
            jsons.integer("data", "qa_sample_rate", 100).alias("sample_rate"),
            template.alias("template"),
        )
    )


def evaluate_eligibility(runs: DataFrame, nodes: DataFrame, seed: int = 0) -> DataFrame:
    """For each completed run and ``review_nodes`` row of its version: why it is skipped, or if it is sampled.

    ``is_reviewed`` says whether the run already holds that node's verdict.
    """
    skip_reason = F.when(F.expr("usage_seconds < min_seconds"), "too_short").when(
        (F.col("call_disposition") == VOICEMAIL) & ~F.col("grades_voicemail"),
        "voicemail",
    )
    drawn = numbers.draw(seed, "run_id", "qa_node_id") * 100 < F.col("sample_rate")
    return (
        with_fields(completed(runs), "usage_seconds", "call_disposition")
        .withColumn("annotation_keys", jsons.keys(jsons.parse("annotations")))
        .join(broadcast_if_small(nodes), "definition_id")
        .select(
            "run_id",
            "qa_node_id",
            skip_reason.alias("skip_reason"),
            "sample_rate",
            (F.isnull(skip_reason) & drawn).alias("sampled"),
            F.array_contains(
                "annotation_keys", F.concat(F.lit(REVIEW_PREFIX), "qa_node_id")
            ).alias("is_reviewed"),
            "definition_id",
            "created_at",
        )
    )


def _prefix_text(heading: str, text: Column) -> Column:
    """``text`` behind its ``heading``; null, heading and all, if there is no text."""
    return F.concat(F.lit(heading), strings.first_non_empty(text))


def _tool_line(name: Column, purpose: Column) -> Column:
    return F.concat(
        _prefix_text("- ", name), strings.null_to_empty(_prefix_text(": ", purpose))
    )


def describe_node_tools(
    definitions: DataFrame, workflows: DataFrame, tools: DataFrame
) -> DataFrame:
    """A line of ``text`` for each of its own tenant's ``tools`` that a step names, placed before the step's edges."""
    from_last = F.posexplode(F.reverse(jsons.strings("step.data", "tool_uuids"))).alias(
        "at", "tool_uuid"
    )
    return (
        graphs.with_nodes(
            definitions.join(map_workflows_to_organizations(workflows), "workflow_id")
        )
        .withColumn("step", F.explode(graphs.nodes_of_type(graphs.START, graphs.AGENT)))
        .select("definition_id", "organization_id", "step.node_id", from_last)
        .join(tools, ["organization_id", "tool_uuid"])
        .withColumns(
            {
                "position": -1 - F.col("at"),
                "text": _tool_line(F.col("name"), F.col("description")),
            }
        )
        .select(
            "definition_id", "node_id", F.lit("tool").alias("kind"), "position", "text"
        )
    )


def build_node_descriptions(
    definitions: DataFrame, tools: DataFrame | None = None
) -> DataFrame:
    """The start and agent steps of reviewed definitions, with a ``stored_summary`` or a ``request`` for one.

    A request names the step, quotes its prompt, and lists its ``step_tools`` and the labelled edges that leave it.
    """

    def fact(node_id: Column, kind: str, position: Column, text: Column) -> Column:
        return F.struct(
            node_id.alias("node_id"),
            F.lit(kind).alias("kind"),
            position.alias("position"),
            text.alias("text"),
        )

    def of_step(node: Column) -> Column:
        name = F.concat(
            F.lit("Node name: "), jsons.string(node["data"], "name", "Unnamed")
        )
        prompt = _prefix_text("Agent prompt:\n", jsons.string(node["data"], "prompt"))
        return fact(
            node["node_id"], "step", node["position"], F.concat_ws("\n", name, prompt)
        )

    def of_edge(edge: Column) -> Column:
        return fact(
            edge["source_id"],
            "tool",
            edge["position"],
            _tool_line(edge["label"], edge["condition"]),
        )

    def of_summary(entry: Column) -> Column:
        text = F.coalesce(
            jsons.string(entry["value"], "summary"),
            jsons.string(entry["value"], default=""),
        )
        return fact(entry["key"], "summary", F.lit(0), text)

    def texts(kind: str) -> Column:
        return F.array_compact(
            collect_in_order(F.when(F.col("kind") == kind, F.col("text")), "position")
        ).alias(kind)

    facts = F.concat(
        F.transform(graphs.nodes_of_type(graphs.START, graphs.AGENT), of_step),
        F.transform(graphs.edges(label="label", condition="condition"), of_edge),
        F.transform(fill_null_array(F.map_entries("graph.node_summaries")), of_summary),
    )
    request = F.concat_ws(
        "\n", "step", _prefix_text("Available tools:\n", F.array_join("tool", "\n"))
    )
    stated = (
        graphs.with_nodes(
            definitions.where(graphs.may_have_node_types("qa")),
            "edges",
            "node_summaries",
        )
        .where(
            F.exists(graphs.nodes_of_type("qa"), lambda node: _is_enabled(node["data"]))
        )
        .select("definition_id", F.inline(facts))
    )
    return (
        (stated if tools is None else stated.unionByName(tools))
        .groupBy("definition_id", "node_id")
        .agg(texts("step"), texts("tool"), texts("summary"))
        .where(F.size("step") > 0)
        .select(
            "definition_id",
            "node_id",
            F.when(F.size("summary") == 0, request).alias("request"),
            F.get("summary", 0).alias("stored_summary"),
        )
    )


def node_summary_prompt() -> Column:
    """The prompt for the summary of a step, from its ``request``."""
    return inference.prompt(models.SUMMARY, NODE_INSTRUCTIONS, "request")


def prior_summary_prompt() -> Column:
    """The prompt that carries the summary of a call on to a segment, from its ``previous_transcript``."""
    return inference.prompt(models.SUMMARY, PRIOR_INSTRUCTIONS, "previous_transcript")


def with_node_summaries(definitions: DataFrame, summaries: DataFrame) -> DataFrame:
    """The definitions that have new ``summaries``, with these added to their graph's stored ones."""
    entry = F.to_variant_object(F.struct("summary"))
    added = summaries.groupBy("definition_id").agg(
        collect_map("node_id", entry).alias("added")
    )
    merged = jsons.to_members(
        node_summaries=jsons.merge_members(
            "added", jsons.members("graph", "node_summaries")
        )
    )
    return (
        definitions.join(added, "definition_id")
        .withColumn("graph", jsons.parse_verbatim("workflow_json"))
        .withColumn(
            "workflow_json",
            jsons.dump_members(jsons.merge_members(jsons.members("graph"), merged)),
        )
        .select(definitions.columns)
    )


def build_review_prompts(segments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Segments that carry the answers ``of_node`` and ``of_prior``, with a ``prompt`` if they are sampled."""
    prepared = with_computed(nodes, parts=templates.parts("template")).select(
        "definition_id",
        "qa_node_id",
        "parts",
        templates.get_template_zones("parts").alias("zones"),
    )
    context = F.struct(
        F.coalesce("stored_summary", "of_node.reply").alias("node_summary"),
        F.col("of_prior.reply").alias("previous_conversation_summary"),
        "transcript",
        F.struct(*METRICS).alias("metrics"),
    )
    instructions = templates.render("parts", "context", "now")
    # Templates are tiny in a file but large once cut up, so their estimated size must not get them broadcast.
    return (
        segments.join(prepared.hint("merge"), ["definition_id", "qa_node_id"])
        .transform(
            with_computed,
            context=F.to_variant_object(context),
            now=templates.clock("created_at", "zones"),
        )
        .withColumn(
            "prompt",
            F.when(
                F.col("sampled"),
                inference.prompt(models.REVIEW, instructions, "transcript"),
            ),
        )
        .select(*_SEGMENT_COLUMNS, "of_node", "of_prior", "prompt")
    )


def grades(answered: DataFrame) -> DataFrame:
    """``review_prompts`` rows that carry an ``answer``, with it read into tags, score, summary and sentiment.

    A grade that was given without one of its summaries says so in ``summary_error``. Its tokens include those for
    the summary of the call so far; that of a step is shared by all calls, and billed to none.
    """
    errors = (
        _prefix_text(f"{of} summary: ", F.col(f"of_{of}.error"))
        for of in ("node", "prior")
    )
    return with_computed(answered, found=replies.recover_json("answer.reply")).select(
        *_SEGMENT_COLUMNS,
        *replies.extract_grade_columns("found.value"),
        "answer.error",
        strings.first_non_empty(F.concat_ws("; ", *errors)).alias("summary_error"),
        *(
            (fill_null(f"answer.{name}", 0) + fill_null(f"of_prior.{name}", 0)).alias(
                name
            )
            for name in _TOKEN_COLUMNS
        ),
    )


def _add_review_usage(usage_key: str) -> Column:
    """The usage lines ``llm_usage`` with the ``prompt_tokens`` and ``completion_tokens`` of new reviews added."""
    earlier = jsons.members(jsons.parse("llm_usage"))[usage_key]
    prompt, completion = (
        F.col(name) + jsons.number(earlier, name, 0).cast("bigint")
        for name in _TOKEN_COLUMNS
    )
    line = jsons.to_members(
        prompt_tokens=prompt,
        completion_tokens=completion,
        total_tokens=prompt + completion,
    )
    updated = jsons.update_object(
        "llm_usage", F.create_map(F.lit(usage_key), F.to_variant_object(line))
    )
    return F.when(F.expr("prompt_tokens + completion_tokens > 0"), updated).otherwise(
        F.col("llm_usage")
    )


def _aggregate_verdicts(
    decided: DataFrame, graded: DataFrame, model_name: str
) -> DataFrame:
    """Each run's new ``verdicts`` by annotation key, and the tokens that they took."""
    result = F.struct(
        "node_name",
        "tags",
        "score",
        "summary",
        F.col("sentiment").alias("overall_sentiment"),
        "error",
    )
    tokens = [F.sum(name).alias(name) for name in _TOKEN_COLUMNS]
    results = (
        graded.where("sampled")
        .groupBy("run_id", "qa_node_id")
        .agg(collect_map("node_id", result).alias("node_results"), *tokens)
    )
    skipped = F.struct(
        F.lit(True).alias("skipped"),
        fill_null("skip_reason", "not_sampled").alias("reason"),
    )
    reviewed = F.struct(F.lit(model_name).alias("model"), "node_results")
    verdict = F.when(F.col("sampled"), F.to_variant_object(reviewed)).otherwise(
        F.to_variant_object(skipped)
    )
    return (
        decided.join(results, ["run_id", "qa_node_id"], "left")
        .where("not sampled or node_results is not null")
        .groupBy("run_id")
        .agg(
            collect_map(F.concat(F.lit(REVIEW_PREFIX), "qa_node_id"), verdict).alias(
                "verdicts"
            ),
            *tokens,
        )
    )


def merge_reviews(
    stored: DataFrame,
    decided: DataFrame,
    graded: DataFrame,
    model_name: str,
    processor: str,
) -> DataFrame:
    """For each run with new verdicts, its ``stored`` review ``annotations`` and ``llm_usage`` with these added.

    ``decided`` are ``eligibility`` rows. A sampled one stays open while its call has no transcript,
    since events can still arrive. The model's tokens are put under ``processor`` in the same row, so a
    review is never stored without being billed, nor billed twice.
    """
    added = {
        "annotations": jsons.update_object("annotations", "verdicts"),
        "llm_usage": _add_review_usage(f"{processor}|||{model_name}"),
    }
    return (
        _aggregate_verdicts(decided, graded, model_name)
        .join(stored, "run_id", "left")
        .withColumns(added)
    )
