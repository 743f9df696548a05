"""Connected components using distributed union-find.

The forest is a table of ``node`` and ``root`` that omits the roots themselves. Each iteration attaches
every root to its smallest neighbour, compresses paths by pointer jumping and contracts the edges. The
number of components that still have edges at least halves every two iterations. Every step is an
aggregation or a plain join of materialized tables, so components of any size remain distributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.sources.folders import materialize


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Add the root of ``node_col`` as ``output_col``. A node missing from ``forest`` is its own root."""
    root_lookup = forest.select(
        F.col("node").alias("_node"), F.col("root").alias("_root")
    )
    joined = df.join(root_lookup, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _contract_edges(links: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the deduplicated edges between different trees, from the larger root ``a`` to the smaller root ``b``."""
    root_edges = with_root(with_root(links, forest, "a", "a"), forest, "b", "b").where(
        "a != b"
    )
    return materialize(
        root_edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each round of pointer jumping halves the tree depth."""
    while True:
        grandparents = with_root(parents, parents, "root", "above")
        parents = materialize(
            grandparents.selectExpr("node", "above as root", "above != root as moved")
        )
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def union_find(links: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Build the forest of connected components for edges ``a``, ``b``, each rooted at its smallest node.

    Extends ``forest`` if given. Self-loops, duplicate edges and edges with a null endpoint have no effect.
    """
    if forest is None:
        forest = links.selectExpr("a as node", "b as root").limit(0)
    links = _contract_edges(links, forest)
    while not links.isEmpty():
        new_roots = _compress_paths(
            materialize(
                links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
            )
        )
        forest = materialize(
            with_root(forest, new_roots, "root").unionByName(new_roots)
        )
        links = _contract_edges(links, new_roots)
    return forest
