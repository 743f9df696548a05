"""Link similar members of hash buckets without generating all pairs.

*Postings* are rows of ``bucket`` and ``node``. Linking takes two steps:

1. Compare each member with its bucket's pivot. This takes linear time and connects a cluster of
   near-duplicates of any size.
2. Compare members that share a bucket but are still in different components. Pairs within a component
   cannot affect the result, so the components match those of an all-pairs comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.llm.components import with_root
from callweave.sources.folders import materialize

BITMAP_WORDS = 16
_MEMBERS_PER_BLOCK = 256
# A bucket counts as skewed if it has this many hits in a 1-in-N node sample, i.e. about 2,000 members or more.
_CROWDED_HITS, _NODES_PER_SAMPLE = 8, 256


def node_ids(count_col: str) -> Column:
    """Generate a unique id per row, smaller for higher duplicate counts. Materialize the result immediately.

    A bucket's smallest node is its pivot, and near-duplicates tend to cluster around the most duplicated text.
    """
    log2_count = F.least(F.floor(F.log2(count_col)), F.lit(15))
    return F.monotonically_increasing_id() - F.shiftleft(log2_count, 59)


def _as_ratio(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def meets_threshold(
    intersection_size: Column, union_size: Column, threshold: float
) -> Column:
    """Check whether ``intersection_size / union_size`` is at least ``threshold``, using integer arithmetic."""
    ratio = _as_ratio(threshold)
    return (
        intersection_size.cast("bigint") * ratio.denominator
        >= union_size.cast("bigint") * ratio.numerator
    )


def hamming_distance(left: str, right: str, n_words: int) -> Column:
    """Compute the Hamming distance between two array columns of ``n_words`` 64-bit words."""
    return F.expr(
        " + ".join(f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(n_words))
    )


def passes_bitmap_filter(threshold: float) -> Column:
    """Build a prefilter that rejects ``a`` and ``b`` only if their Jaccard similarity must be below ``threshold``.

    Each of a set's ``n_shingles`` elements flips one bit of its ``bitmap``, so the bitmaps' Hamming distance and
    the difference in set sizes are both lower bounds on the symmetric difference. A null bitmap skips the bitmap check.
    """
    ratio = _as_ratio(threshold)
    a_size = F.col("a.n_shingles")
    b_size = F.col("b.n_shingles")
    max_distance = (
        (a_size + b_size)
        * (ratio.denominator - ratio.numerator)
        / (ratio.denominator + ratio.numerator)
    )
    bitmap_distance = F.coalesce(
        hamming_distance("a.bitmap", "b.bitmap", BITMAP_WORDS), F.lit(0)
    )
    return (F.abs(a_size - b_size) <= max_distance) & (bitmap_distance <= max_distance)


def drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Keep the postings of buckets with more than one member, using a single shuffle.

    Skewed buckets are known to qualify and bypass that shuffle, so no single task receives an entire one.
    """
    sample = postings.where(F.pmod(F.xxhash64("node"), F.lit(_NODES_PER_SAMPLE)) == 0)
    skewed = materialize(
        sample.groupBy("bucket")
        .count()
        .where(F.col("count") >= _CROWDED_HITS)
        .drop("count")
    )
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    non_skewed = (
        postings.join(skewed, "bucket", "left_anti")
        .withColumn("members", bucket_size)
        .where("members > 1")
    )
    return materialize(
        non_skewed.drop("members").unionByName(
            postings.join(skewed, "bucket", "left_semi")
        )
    )


def with_pivots(postings: DataFrame, min_members: int = 2) -> DataFrame:
    """Return the non-pivot postings of buckets with at least ``min_members``, each with its bucket's ``pivot``."""
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    pivots = materialize(buckets.where(F.col("members") >= min_members).drop("members"))
    return postings.join(pivots.hint("shuffle_hash"), "bucket").where("node != pivot")


def filter_unresolved_buckets(postings: DataFrame, forest: DataFrame) -> DataFrame:
    """Keep the postings of buckets that span multiple components.

    Adds the node's ``root``, the root of the bucket's ``largest`` component and the bucket size as ``members``.
    """
    with_roots = materialize(with_root(postings.select("bucket", "node"), forest))
    unresolved_buckets = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("largest"),
            F.sum("count").alias("members"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    return with_roots.join(materialize(unresolved_buckets.drop("parts")), "bucket")


def generate_cross_component_pairs(members: DataFrame, prefilter: Column) -> DataFrame:
    """Generate candidate pairs ``a``, ``b`` of nodes in different components, with one row per shared bucket.

    ``members`` comes from ``filter_unresolved_buckets``. ``prefilter`` is an extra join condition on its other
    columns, referenced as ``a.name`` and ``b.name``. Members of a bucket's largest component are never compared
    with each other, and large buckets are salted into blocks.
    """
    n_blocks = F.ceil(F.col("members") / _MEMBERS_PER_BLOCK)
    replicated = members.where("root != largest").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    salted = members.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    join_cond = F.expr(
        "a.bucket = b.bucket and a.block = b.block and (b.root = b.largest or b.root < a.root)"
    )
    return (
        replicated.alias("a")
        .join(salted.alias("b"), join_cond & prefilter)
        .selectExpr("a.node as a", "b.node as b")
    )


def get_distinct_nodes(pairs: DataFrame) -> DataFrame:
    """Return the distinct nodes that appear in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def join_node_attribute(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto both sides of each pair, as ``a_<column>`` and ``b_<column>``."""
    for side in "ab":
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs
