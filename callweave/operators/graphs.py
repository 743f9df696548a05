"""Parse agent graphs, stored as one JSON value per definition, into typed nodes and edges.

Each graph is hand-authored and fits in a single row, so it is processed with array functions.
This avoids a shuffle regardless of the number of graphs.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, templates
from callweave.functions.columns import fill_null_array
from callweave.operators.scaling import with_computed

START = "startCall"
AGENT = "agentNode"
END = "endCall"
GLOBAL = "globalNode"
STEP_TYPES = (START, AGENT, END)
PROMPTED_TYPES = (*STEP_TYPES, GLOBAL)
DEFAULT_TRANSITION_MODE = "llm"
# Variables populated by the platform, which a contact list does not need to supply.
SYSTEM_VARIABLES = ["campaign_id", "provider", "source_uuid"]

_PART_SCHEMAS = {
    "nodes": f"array<{jsons.build_object_schema('id', 'type', 'data')}>",
    "edges": f"array<{jsons.build_object_schema('id', 'source', 'target', 'data')}>",
    "node_summaries": jsons.MEMBERS_TYPE,
}


def _with_graph(definitions: DataFrame, *parts: str) -> DataFrame:
    schema = jsons.build_object_schema(**{part: _PART_SCHEMAS[part] for part in parts})
    return with_computed(definitions, graph=jsons.parse("workflow_json", schema))


def with_nodes(definitions: DataFrame, *extra_parts: str) -> DataFrame:
    """Add a ``nodes`` array to ``definitions``, dropping nodes without an id and keeping the last node per id.

    Any ``extra_parts`` (``edges`` or ``node_summaries``) are parsed into ``graph`` in the same pass.
    """
    parsed_nodes = F.transform(
        fill_null_array("graph.nodes"),
        lambda node, position: F.struct(
            position.alias("position"),
            jsons.string(node["id"]).alias("node_id"),
            jsons.string(node["type"], default="").alias("node_type"),
            node["data"].alias("data"),
        ),
    )

    def should_keep(node: Column) -> Column:
        is_last = node["position"] == F.size("ids") - F.array_position(
            "ids", node["node_id"]
        )
        return F.isnotnull(node["node_id"]) & (F.col("ids_differ") | is_last)

    ids = F.col("nodes.node_id")
    return (
        with_computed(
            _with_graph(definitions, "nodes", *extra_parts), nodes=parsed_nodes
        )
        .transform(
            with_computed,
            ids=F.reverse(ids),
            ids_differ=F.size(F.array_distinct(ids)) == F.size(ids),
        )
        .transform(with_computed, nodes=F.filter("nodes", should_keep))
        .drop("ids", "ids_differ")
    )


def nodes_of_type(*node_types: str) -> Column:
    """Filter a graph's ``nodes`` array to the given types."""
    return F.filter("nodes", lambda node: node["node_type"].isin(*node_types))


def ids_of_type(*node_types: str) -> Column:
    """Return the ids of the ``nodes`` that have one of the given types."""
    return nodes_of_type(*node_types)["node_id"]


def edges(**data_keys: str) -> Column:
    """Return a parsed graph's edges as an array of structs: position, endpoint ids and the requested data strings."""

    def parse_edge(edge: Column, position: Column) -> Column:
        endpoint_ids = (
            jsons.string(edge[endpoint]).alias(f"{endpoint}_id")
            for endpoint in ("source", "target")
        )
        data_fields = (
            jsons.string(edge["data"], key).alias(name)
            for name, key in data_keys.items()
        )
        return F.when(
            F.isnotnull(edge),
            F.struct(position.alias("position"), *endpoint_ids, *data_fields),
        )

    return F.array_compact(F.transform(fill_null_array("graph.edges"), parse_edge))


def may_have_node_types(*node_types: str) -> Column:
    """Build a prefilter to skip parsing graphs without these node types. It may return false positives."""
    # JSON can also encode a letter as a Unicode escape, which a literal match would miss.
    substrings = [*(f'"{node_type}"' for node_type in node_types), "\\u00"]
    return reduce(or_, map(F.col("workflow_json").contains, substrings))


def nodes(definitions: DataFrame, *node_types: str) -> DataFrame:
    """Return one row per definition and node of the given types, with the node's settings in ``data``."""
    return with_nodes(definitions.where(may_have_node_types(*node_types))).select(
        "definition_id",
        "workflow_id",
        "workflow_json",
        F.inline(nodes_of_type(*node_types)),
    )


def elements(definitions: DataFrame) -> DataFrame:
    """Return one row per stored node or edge, including those with missing or duplicate ids."""
    field_names = (
        "element_id",
        "node_type",
        "source_id",
        "target_id",
        "label",
        "text",
        "transition_mode",
    )

    def build_row(
        kind: str, element: Column, position: Column, **values: Column
    ) -> Column:
        values["element_id"] = jsons.string(element["id"])
        fields = (
            values.get(name, F.lit(None).cast("string")).alias(name)
            for name in field_names
        )
        return F.when(
            F.isnotnull(element),
            F.struct(F.lit(kind).alias("kind"), position.alias("position"), *fields),
        )

    def parse_node(node: Column, position: Column) -> Column:
        label, text = (jsons.string(node["data"], key) for key in ("name", "prompt"))
        return build_row(
            "node",
            node,
            position,
            node_type=jsons.string(node["type"]),
            label=label,
            text=text,
        )

    def parse_edge(edge: Column, position: Column) -> Column:
        return build_row(
            "edge",
            edge,
            position,
            source_id=jsons.string(edge["source"]),
            target_id=jsons.string(edge["target"]),
            label=jsons.string(edge["data"], "label"),
            text=jsons.string(edge["data"], "condition"),
            transition_mode=jsons.string(
                edge["data"], "transition_mode", DEFAULT_TRANSITION_MODE
            ),
        )

    rows = F.concat(
        F.transform(fill_null_array("graph.nodes"), parse_node),
        F.transform(fill_null_array("graph.edges"), parse_edge),
    )
    return _with_graph(definitions, "nodes", "edges").select(
        "definition_id", F.inline(F.array_compact(rows))
    )


def required_variables(definitions: DataFrame) -> DataFrame:
    """Return the array of ``variables`` that a contact must supply to render each definition's templates."""

    def get_node_templates(node: Column) -> Column:
        return F.array(
            F.when(
                node["node_type"].isin(*PROMPTED_TYPES),
                jsons.string(node["data"], "prompt"),
            ),
            F.when(node["node_type"] == START, jsons.string(node["data"], "greeting")),
        )

    edge_templates = F.transform(
        fill_null_array("graph.edges"),
        lambda edge: jsons.string(edge["data"], "transition_speech"),
    )
    all_templates = F.array_compact(
        F.concat(F.flatten(F.transform("nodes", get_node_templates)), edge_templates)
    )
    placeholders = F.flatten(
        F.transform(
            all_templates, lambda text: templates.get_required_placeholders(text)
        )
    )
    variables = F.array_except(
        F.filter(placeholders, lambda name: ~name.contains(".")),
        F.lit(SYSTEM_VARIABLES),
    )
    return with_computed(with_nodes(definitions, "edges"), variables=variables).select(
        "definition_id", "variables"
    )
