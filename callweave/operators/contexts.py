"""Render greetings and webhook requests from a call's context, and enrich it with pre-call variables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings, templates, times
from callweave.operators import graphs
from callweave.operators.runs import completed
from callweave.operators.scaling import broadcast_if_small, with_computed

METHODS_WITH_BODY = ("POST", "PUT", "PATCH")
# JSON columns of a run that are available to webhook payload templates.
WEBHOOK_CONTEXT = (
    "initial_context",
    "gathered_context",
    "usage_info",
    "cost_info",
    "annotations",
)


def greetings(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Render each call's greeting from its initial context and start time."""
    start_node = F.get(graphs.nodes_of_type(graphs.START), 0)
    greeting_templates = (
        graphs.with_nodes(definitions)
        .transform(with_computed, template=jsons.string(start_node["data"], "greeting"))
        .where("template != ''")
        .transform(with_computed, parts=templates.parts("template"))
        .select(
            "definition_id",
            "parts",
            templates.get_template_zones("parts").alias("zones"),
        )
    )
    return (
        runs.join(broadcast_if_small(greeting_templates), "definition_id")
        .transform(
            with_computed,
            context=jsons.parse_verbatim("initial_context"),
            now=templates.clock("created_at", "zones"),
        )
        .select("run_id", templates.render("parts", "context", "now").alias("greeting"))
    )


def _headers() -> Column:
    """Serialize a webhook node's headers as canonical JSON, keeping the last value for duplicate names."""

    def merge_header(headers: Column, header: Column) -> Column:
        name = jsons.string(header, "key")
        value = jsons.string(header, "value")
        is_complete = (name != "") & (value != "")
        return F.when(
            is_complete, jsons.merge_members(headers, F.create_map(name, value))
        ).otherwise(headers)

    default_headers = F.create_map(
        F.lit("Content-Type"), F.lit("application/json")
    ).cast("map<string,string>")
    return jsons.dump_members(
        F.aggregate(
            jsons.elements("data", "custom_headers"), default_headers, merge_header
        )
    )


def _webhook_nodes(definitions: DataFrame) -> DataFrame:
    """Return each enabled webhook node that has a URL, with its payload template parsed into ``parts``."""
    # Read the raw JSON: a variant sorts its keys, but when rendered keys collide the last in stored order must win.
    template_path = F.format_string("$.nodes[%d].data.payload_template", "position")
    raw_template = F.call_function(
        "get_json_object", jsons.mark_numbers("workflow_json"), template_path
    )
    template = F.when(
        jsons.is_object("data", "payload_template"), raw_template
    ).otherwise("{}")
    string_parts = F.flatten(F.array_compact("parts.parts"))
    return (
        graphs.nodes(definitions, "webhook")
        .transform(
            with_computed,
            url=jsons.string("data", "endpoint_url"),
            method=F.upper(
                strings.first_non_empty(
                    jsons.string("data", "http_method"), default="POST"
                )
            ),
        )
        .where(jsons.boolean("data", "enabled", True) & (F.col("url") != ""))
        .transform(
            with_computed,
            template=F.when(F.col("method").isin(*METHODS_WITH_BODY), template),
        )
        .transform(with_computed, parts=templates.parse_json_template("template"))
        .select(
            "definition_id",
            "node_id",
            "url",
            "method",
            _headers().alias("headers"),
            "parts",
            templates.get_template_zones(string_parts).alias("zones"),
            F.array_join(string_parts["path"], " ").alias("paths"),
        )
    )


def build_webhook_requests(
    runs: DataFrame, workflows: DataFrame, definitions: DataFrame
) -> DataFrame:
    """For each completed call that belongs to a tenant, build a request per webhook node in its workflow version."""

    def parse_if_referenced(name: str) -> Column:
        # Parse only the JSON columns that the template references.
        return F.when(
            F.col("paths").contains(name), jsons.parse_verbatim_members(name)
        ).alias(name)

    context = F.struct(
        F.col("run_id").alias("workflow_run_id"),
        "workflow_id",
        "workflow_name",
        "campaign_id",
        times.to_iso("created_at").alias("call_time"),
        *map(parse_if_referenced, WEBHOOK_CONTEXT),
    )
    tenant_workflows = workflows.where("organization_id is not null").select(
        "workflow_id", F.col("name").alias("workflow_name")
    )
    # Spark pushes the semi join below the merge of a run's stored JSON, so most runs skip that merge.
    candidate_definitions = definitions.where(
        graphs.may_have_node_types("webhook")
    ).select("definition_id")
    return (
        completed(runs)
        .join(candidate_definitions, "definition_id", "left_semi")
        .join(tenant_workflows, "workflow_id")
        .join(broadcast_if_small(_webhook_nodes(definitions)), "definition_id")
        .transform(
            with_computed,
            context=F.to_variant_object(context),
            now=templates.clock("created_at", "zones"),
        )
        .select(
            "run_id",
            "node_id",
            "url",
            "method",
            "headers",
            templates.render_json("parts", "context", "now").alias("body"),
        )
    )


def enrich_inbound_contexts(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert variables from the customer system's latest pre-call response into each inbound call's context."""
    latest_responses = (
        events.where("event_type = 'pre-call-fetch'")
        .groupBy("run_id")
        .agg(F.max_by("body", "seq").alias("body"))
    )
    nested_payload = jsons.get("reply", "call_inbound")
    payload = F.when(jsons.is_object(nested_payload), nested_payload).otherwise(
        F.col("reply")
    )
    return (
        runs.where("call_type = 'inbound'")
        .join(latest_responses, "run_id", "left")
        .withColumn("reply", jsons.parse_verbatim("body"))
        .withColumn("fetched", jsons.members(payload, "dynamic_variables"))
        .select(
            "run_id",
            F.size("fetched").alias("fetched_count"),
            jsons.update_object("initial_context", "fetched").alias("context"),
        )
    )
