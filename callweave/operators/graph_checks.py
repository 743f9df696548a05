"""Agent graph validation: invalid edges, rule violations, and unreachable or dead-end steps."""

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, strings
from callweave.functions.columns import get_matching_labels, let, fill_null
from callweave.operators import graphs
from callweave.operators.graphs import AGENT, END, GLOBAL, START
from callweave.operators.scaling import with_computed

_DETACHED_TYPES = (GLOBAL, "webhook", "qa", "tuner")
NEEDS_INCOMING = (AGENT, END)
FORBIDS_INCOMING = (START, "trigger", *_DETACHED_TYPES)
FORBIDS_OUTGOING = (END, *_DETACHED_TYPES)
KNOWN_TYPES = (*NEEDS_INCOMING, *FORBIDS_INCOMING)
WARNINGS = ("auto_beside_llm",)
WHOLE_GRAPH = "(graph)"

_REACHABILITY_SCHEMA = "array<struct<node_id: string, hops_from_start: int, reaches_end: boolean, on_cycle: boolean>>"


def _with_edges(definitions: DataFrame) -> DataFrame:
    """Add ``nodes``, ``edges`` and ``unknown`` (edge endpoint ids with no matching node) to ``definitions``."""
    endpoint_ids = F.array_compact(F.concat("edges.source_id", "edges.target_id"))
    return (
        graphs.with_nodes(definitions, "edges")
        .transform(with_computed, edges=graphs.edges(mode="transition_mode"))
        .transform(with_computed, unknown=F.array_except(endpoint_ids, "nodes.node_id"))
    )


def _is_dangling(endpoint_id: Column) -> Column:
    return F.isnull(endpoint_id) | F.array_contains("unknown", endpoint_id)


def edge_violations(definitions: DataFrame) -> DataFrame:
    """Return one row per dangling or forbidden edge endpoint, and per graph without exactly one start node."""

    def check_endpoint(
        edge: Column, endpoint: str, direction: str, forbidden_types: tuple[str, ...]
    ) -> Column:
        node_type = F.col("restricted")[edge[f"{endpoint}_id"]]
        violation = F.when(
            node_type.isin(*forbidden_types),
            F.concat(F.lit(f"{endpoint}_max_{direction}_0:"), node_type),
        )
        reason = F.when(
            _is_dangling(edge[f"{endpoint}_id"]), f"{endpoint}_id_missing"
        ).otherwise(violation)
        return F.struct(edge.alias("edge"), reason.alias("reason"))

    def check_edge(edge: Column) -> Column:
        return F.array(
            check_endpoint(edge, "source", "outgoing", FORBIDS_OUTGOING),
            check_endpoint(edge, "target", "incoming", FORBIDS_INCOMING),
        )

    start_count = F.size(graphs.nodes_of_type(START))
    multiple_starts_reason = F.format_string("multiple_start_nodes:%d", start_count)
    start_violation = F.when(start_count == 0, "no_start_node").when(
        start_count > 1, multiple_starts_reason
    )
    graph_checks = F.array(
        F.struct(F.lit(None).alias("edge"), start_violation.alias("reason"))
    )
    restricted = graphs.nodes_of_type(*FORBIDS_INCOMING, *FORBIDS_OUTGOING)
    return (
        _with_edges(definitions)
        .where("graph.nodes is not null and graph.edges is not null")
        .transform(
            with_computed,
            restricted=F.map_from_arrays(
                restricted["node_id"], restricted["node_type"]
            ),
        )
        .select(
            "definition_id",
            F.inline(
                F.concat(F.flatten(F.transform("edges", check_edge)), graph_checks)
            ),
        )
        .where("reason is not null")
        .selectExpr(
            "definition_id",
            "coalesce(edge.position, -1) as edge_position",
            "reason",
            "edge.source_id",
            "edge.target_id",
        )
    )


def _violating_nodes_by_rule() -> dict[str, Column]:
    """Map each rule to the ids of the nodes that violate it, given a graph's ``nodes`` and non-dangling ``edges``."""

    def flag_graph(is_violated: Column) -> Column:
        return get_matching_labels({WHOLE_GRAPH: is_violated})

    def get_source_ids(mode: str) -> Column:
        mode_edges = F.filter(
            "edges",
            lambda edge: fill_null(edge["mode"], graphs.DEFAULT_TRANSITION_MODE)
            == mode,
        )
        return mode_edges["source_id"]

    def find_duplicates(sorted_ids: Column) -> Column:
        return F.array_distinct(
            F.filter(
                sorted_ids,
                lambda node_id, index: node_id == F.get(sorted_ids, index + 1),
            )
        )

    def is_missing_prompt(node: Column) -> Column:
        return strings.is_blank(jsons.string(node["data"], "prompt"))

    start_count = F.size(graphs.nodes_of_type(START))
    auto_source_ids = get_source_ids("auto")
    return {
        "no_start_node": flag_graph(start_count == 0),
        "multiple_start_nodes": flag_graph(start_count > 1),
        "multiple_global_nodes": flag_graph(F.size(graphs.nodes_of_type(GLOBAL)) > 1),
        "unknown_type": F.array_except(
            "nodes.node_id", graphs.ids_of_type(*KNOWN_TYPES)
        ),
        "missing_prompt": F.filter(
            graphs.nodes_of_type(*graphs.PROMPTED_TYPES), is_missing_prompt
        )["node_id"],
        "needs_incoming": F.array_except(
            graphs.ids_of_type(*NEEDS_INCOMING), "edges.target_id"
        ),
        "forbids_incoming": F.array_intersect(
            graphs.ids_of_type(*FORBIDS_INCOMING), "edges.target_id"
        ),
        "forbids_outgoing": F.array_intersect(
            graphs.ids_of_type(*FORBIDS_OUTGOING), "edges.source_id"
        ),
        "multiple_auto": let(F.sort_array(auto_source_ids), find_duplicates),
        "auto_from_end": F.array_intersect(auto_source_ids, graphs.ids_of_type(END)),
        "auto_beside_llm": F.array_intersect(auto_source_ids, get_source_ids("llm")),
    }


def rule_violations(definitions: DataFrame) -> DataFrame:
    """Return one row per node-level or graph-level rule violation. Dangling edges are ignored."""
    attached_edges = F.filter(
        "edges",
        lambda edge: ~_is_dangling(edge["source_id"])
        & ~_is_dangling(edge["target_id"]),
    )
    rules = (
        F.struct(F.lit(rule).alias("rule"), ids.alias("offenders"))
        for rule, ids in _violating_nodes_by_rule().items()
    )
    return (
        with_computed(_with_edges(definitions), edges=attached_edges)
        .select("definition_id", F.inline(F.array(*rules)))
        .select("definition_id", F.explode("offenders").alias("node_id"), "rule")
        .withColumn(
            "severity",
            F.when(F.col("rule").isin(*WARNINGS), "warning").otherwise("error"),
        )
    )


def _shortest_path_lengths(
    adjacency: list[list[int]], sources: Iterable[int]
) -> dict[int, int]:
    """Return the minimum hop count from any of ``sources`` to each reachable node, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    frontier = deque(distances)
    while frontier:
        node = frontier.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def _find_cycle_nodes(
    successors: list[list[int]], predecessors: list[list[int]]
) -> set[int]:
    """Return the nodes on a cycle, using Kosaraju's algorithm for strongly connected components."""
    postorder, visited = [], set()
    stack = [(node, False) for node in range(len(successors))]
    while stack:
        node, is_done = stack.pop()
        if is_done:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((neighbour, False) for neighbour in successors[node]),
            ]

    component = {}
    for root in reversed(postorder):
        pending = [root]
        while pending:
            node = pending.pop()
            if node not in component:
                component[node] = root
                pending += predecessors[node]
    return {
        node
        for node, targets in enumerate(successors)
        if any(component[t] == component[node] for t in targets)
    }


def _compute_reachability(
    node_ids: list[str], node_types: list[str], links: list[dict]
) -> list[tuple]:
    index_by_id = {node_id: i for i, node_id in enumerate(node_ids)}
    successors = [[] for _ in index_by_id]
    predecessors = [[] for _ in index_by_id]
    for link in links:
        if link["source_id"] in index_by_id and link["target_id"] in index_by_id:
            successors[index_by_id[link["source_id"]]].append(
                index_by_id[link["target_id"]]
            )
            predecessors[index_by_id[link["target_id"]]].append(
                index_by_id[link["source_id"]]
            )
    hops_from_start = _shortest_path_lengths(
        successors, (i for i, node_type in enumerate(node_types) if node_type == START)
    )
    hops_to_end = _shortest_path_lengths(
        predecessors, (i for i, node_type in enumerate(node_types) if node_type == END)
    )
    cycle_nodes = _find_cycle_nodes(successors, predecessors)
    return [
        (node_id, hops_from_start.get(i), i in hops_to_end, i in cycle_nodes)
        for node_id, i in index_by_id.items()
    ]


def _compute_reachability_batch(
    node_ids: pa.Array, node_types: pa.Array, links: pa.Array
) -> pa.Array:
    step_struct = pa.struct(
        {
            "node_id": pa.string(),
            "hops_from_start": pa.int32(),
            "reaches_end": pa.bool_(),
            "on_cycle": pa.bool_(),
        }
    )
    return pa.array(
        map(
            _compute_reachability,
            node_ids.to_pylist(),
            node_types.to_pylist(),
            links.to_pylist(),
        ),
        pa.list_(step_struct),
    )


def reachability(definitions: DataFrame) -> DataFrame:
    """Return each step's distance from a start node, whether it reaches an end node, and whether it is on a cycle.

    Path length is unbounded, so iterative joins would shuffle all graphs once per hop. Traversing
    each graph within its own row takes linear time and needs no shuffle.
    """
    steps = graphs.nodes_of_type(*graphs.STEP_TYPES)
    step_reachability = F.arrow_udf(_compute_reachability_batch, _REACHABILITY_SCHEMA)(
        "node_ids", "node_types", "links"
    )
    return (
        graphs.with_nodes(definitions, "edges")
        .transform(
            with_computed,
            node_ids=steps["node_id"],
            node_types=steps["node_type"],
            links=graphs.edges(),
        )
        .select("definition_id", F.inline(step_reachability))
    )
