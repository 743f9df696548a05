"""Removing lines that repeat, exactly or nearly, anywhere in a corpus. Built-in functions only.

Equal lines become one node. Nodes whose MinHash signatures agree in a band share a bucket, the
exact Jaccard similarity of their character shingles decides on a link, and union-find gives the
components. Each component keeps its first line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import let, fill_null, fill_null_array
from callweave.llm import buckets
from callweave.llm.components import union_find
from callweave.llm.frames import join_results, stored, get_unique_column_name
from callweave.llm.line_signatures import (
    LineSimilarity,
    compute_binned_bands,
    compute_minhash_bands,
    shingles,
    with_ring_bands,
)
from callweave.llm.text import FINGERPRINT_COLUMNS, fingerprint, has_word, lines
from callweave.operators.scaling import with_computed
from callweave.sources.folders import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_LINE_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "line_index"]


def _document_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Each different ``line`` that has a word, with the place of its first copy and its number of ``copies``."""
    return (
        texts.select(
            *_DOCUMENT_KEY_COLUMNS,
            F.posexplode(lines("text")).alias("line_index", "line"),
        )
        .where(has_word("line"))
        .withColumns(fingerprint("line"))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.first("line").alias("line"),
            F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("place"),
            F.count("*").alias("copies"),
        )
        .select(*FINGERPRINT_COLUMNS, "line", "place.*", "copies")
    )


def _build_nodes(distinct: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """A ``node`` for each line, with its place and ``bands``. Only a ``line`` that needs more bands is kept."""
    # With no column pruned from either, both sides of the join read the same shuffle.
    distinct = with_computed(
        distinct,
        **{name: F.col(name) for name in ("line", *_LINE_KEY_COLUMNS, "copies")},
    )
    binned = compute_binned_bands(
        distinct, FINGERPRINT_COLUMNS, similarity
    ).withColumnRenamed("bands", "binned")
    joined = distinct.join(binned.hint("shuffle_hash"), FINGERPRINT_COLUMNS, "left")
    signed = with_ring_bands(
        joined.withColumn("line", F.expr("if(is_large, null, line)")), similarity
    )
    from_bins = F.when(
        F.col("is_large") | (F.col("n_shingles") >= similarity.fills_bins),
        F.col("binned"),
    )
    return signed.select(
        buckets.node_ids("copies").alias("node"),
        *_LINE_KEY_COLUMNS,
        F.concat(fill_null_array(from_bins), fill_null_array("bands")).alias("bands"),
        F.expr("if(is_small, line, null) as line"),
    )


def _build_postings(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Each ``node`` under the ``bucket`` of each of its bands."""
    small = materialize(
        compute_minhash_bands(nodes.where("line is not null"), similarity)
    )
    return (
        nodes.select("node", "bands")
        .union(small)
        .select("node", F.explode("bands").alias("bucket"))
    )


def _get_node_lines(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``line`` of each of these nodes, cut from its document."""
    wanted = nodes.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("node", "line_index")).alias("wanted")
    )
    found = texts.alias("t").join(
        wanted.alias("w"), F.expr("t.doc_id <=> w.doc_id and t.text_hash = w.text_hash")
    )

    def pick(every_line: Column) -> Column:
        return F.transform(
            "wanted", lambda one: F.struct(one["node"], every_line[one["line_index"]])
        )

    return found.select(
        F.inline(let(lines("text"), pick)).alias("node", "line")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, node_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Those ``pairs`` whose exact similarity reaches the threshold.

    One pass over both lines' shingles, with a divider between them, gives the size of their union and how many
    only the second has. Its own set is counted only if the pair could pass with none of its shingles repeated.
    """
    first, second = (
        shingles(line, similarity.shingle_chars) for line in ("a_line", "b_line")
    )
    divider = F.lit(0).cast("bigint")
    only_in_second = F.size("merged") - F.array_position("merged", divider)

    def passes(second_size: Column) -> Column:
        return buckets.meets_threshold(
            second_size - only_in_second, F.size("merged") - 1, similarity.threshold
        )

    return (
        with_computed(
            buckets.join_node_attribute(pairs, node_lines, "line"),
            first=first,
            second=second,
        )
        .transform(
            with_computed,
            merged=F.array_distinct(F.concat("first", F.array(divider), "second")),
        )
        .where(
            F.when(passes(F.size("second")), passes(F.size(F.array_distinct("second"))))
        )
        .select("a", "b")
    )


def _build_bitmaps(node_lines: DataFrame, size: int) -> DataFrame:
    """The ``n_shingles`` and ``bitmap`` of each node, as ``buckets.bitmaps_allow`` needs them."""
    words = [
        F.expr(f"bit_or(if(word = {word}, bits, 0L))")
        for word in range(buckets.BITMAP_WORDS)
    ]
    return (
        with_computed(node_lines, shingles=F.array_distinct(shingles("line", size)))
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy(
            "node",
            F.expr(f"shiftright(shingle, 6) & {buckets.BITMAP_WORDS - 1}").alias(
                "word"
            ),
        )
        .agg(
            F.count("*").alias("count"),
            F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) as bits"),
        )
        .groupBy("node")
        .agg(F.sum("count").alias("n_shingles"), F.array(*words).alias("bitmap"))
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    postings = materialize(
        buckets.with_pivots(
            buckets.drop_singleton_buckets(_build_postings(nodes, similarity))
        )
    )
    to_pivots = materialize(postings.selectExpr("node as a", "pivot as b").distinct())
    node_lines = materialize(
        _get_node_lines(
            nodes.join(buckets.get_distinct_nodes(to_pivots), "node"), texts
        )
    )
    forest = union_find(_verify_pairs(to_pivots, node_lines, similarity))

    members = materialize(buckets.filter_unresolved_buckets(postings, forest))
    bitmaps = materialize(
        _build_bitmaps(
            node_lines.join(members, "node", "left_semi"), similarity.shingle_chars
        )
    )
    across = buckets.generate_cross_component_pairs(
        members.join(bitmaps, "node"),
        buckets.passes_bitmap_filter(similarity.threshold),
    )
    return union_find(_verify_pairs(across.distinct(), node_lines, similarity), forest)


@stored
def kept_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """For each ``doc_id`` and ``text_hash``, the ``line_indexes`` at which a component has its first line."""
    texts = documents.select("doc_id", "text").withColumns(_document_key())
    nodes = materialize(_build_nodes(_get_distinct_lines(texts), similarity))
    forest = _find_connected_components(nodes, texts, similarity)
    linked = forest.union(forest.selectExpr("root as node", "root").distinct())
    placed = materialize(nodes.drop("bands").join(linked, "node", "left"))
    earliest = (
        placed.where("root is not null")
        .groupBy("root")
        .agg(F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("place"))
    )
    firsts = (
        placed.where("root is null")
        .select(*_LINE_KEY_COLUMNS)
        .union(earliest.select("place.*"))
    )
    return firsts.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list("line_index").alias("line_indexes")
    )


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and their number in ``n_removed_lines``.

    Lines are linked if their sets of character shingles are similar enough; case and spacing matter. Of
    the lines that links connect, the first in the document with the smallest ``doc_id`` stays, a null id
    being the smallest. Lines without a word always stay, and a null text stays null. Rows equal in id
    and text are one document and get the same result. An empty table stays empty.
    """
    indexes = get_unique_column_name(documents, "line_indexes")
    kept = kept_lines(documents, similarity).withColumnRenamed("line_indexes", indexes)

    def rewritten(every_line: Column) -> Column:
        blank = F.array_compact(
            F.transform(every_line, lambda line, index: F.when(~has_word(line), index))
        )
        staying = F.sort_array(F.concat(fill_null_array(indexes), blank))
        text = F.array_join(F.transform(staying, lambda index: every_line[index]), "\n")
        removed = fill_null(F.array_size(every_line) - F.array_size(staying), 0).cast(
            "bigint"
        )
        return F.struct(text.alias("text"), removed.alias("n_removed_lines"))

    result = join_results(documents, kept, **_document_key()).withColumn(
        indexes, let(lines("text"), rewritten)
    )
    return result.withColumns(
        {name: F.col(indexes)[name] for name in ("text", "n_removed_lines")}
    ).drop(indexes)
