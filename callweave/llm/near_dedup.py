"""Near-duplicate document detection using an inverted index on MinHash coordinates.

Identical texts are deduplicated into one node, indexed under every (coordinate, value) of its signature.
Matching nodes must collide in ``min_matches`` posting lists, so a node can skip slightly fewer than that
many of its longest lists and still collide with every match in the remaining *prefix* of short lists.
Collisions are counted by merging the prefix lists. Only pairs with enough collisions are checked against
the skipped lists, and only those that reach the match threshold are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions.columns import fill_null
from callweave.functions.vectors import to_list_array
from callweave.llm import batches, buckets
from callweave.llm.buckets import BITMAP_WORDS
from callweave.llm.components import union_find, with_root
from callweave.llm.frames import join_results, stored
from callweave.llm.text import FINGERPRINT_COLUMNS, fingerprint, has_word
from callweave.sources.folders import materialize

_SKETCH_SCHEMA = "n_shingles bigint, signature array<bigint>, marks array<bigint>, bitmap array<bigint>"
# The prefix is sized so that every matching pair collides in it at least this many times.
_PREFIX_COLLISIONS = 2
# Posting lists at least this long are first linked through their pivot node, then merged.
_HOT_BUCKET_THRESHOLD = 8
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    The false negative rate is below ``miss_rate`` for pairs exactly at ``threshold``, and much lower for
    more similar pairs. ``coordinates`` must be a multiple of 64.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.coordinates % 64 or self.min_matches < _PREFIX_COLLISIONS:
            raise ValueError(
                "The coordinates must be a multiple of 64, and enough for so low a threshold."
            )

    @property
    def min_matches(self) -> int:
        """The match threshold: how many coordinates similar documents share with probability >= ``1 - miss_rate``."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each hash permutation."""
    if len(shingles) > _SHINGLE_BATCH_SIZE:
        shingles = np.concatenate(
            [
                _compute_minhashes(half, multipliers)
                for half in np.array_split(shingles, 2)
            ]
        )
    return shingles[(multipliers[:, None] * shingles.astype(np.uint32)).argmin(axis=1)]


def _compute_sketches(similarity: DocumentSimilarity, texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature and two bit sketches used to prune candidate pairs cheaply.

    Every text must contain a word. Each signature element is the hash of a coordinate and its value, and
    ``marks`` stores one bit per element.
    """
    multipliers = np.random.default_rng(similarity.seed).integers(
        2**32, size=similarity.coordinates, dtype=np.uint32
    )
    words = batches.Words.of(pc.ascii_lower(texts))
    word_hashes = batches.hash_strings(words.distinct)
    num_bits = 64 * BITMAP_WORDS
    shingle_counts, minhashes, bitmaps = [], [], []
    for word_ids in words.per_text():
        ngram_hashes = batches.hash_ngrams(
            word_hashes[word_ids], min(similarity.shingle_words, len(word_ids))
        )
        ngram_hashes = np.sort(batches.mix_hashes(ngram_hashes))
        shingles = ngram_hashes[np.append(True, ngram_hashes[1:] != ngram_hashes[:-1])]
        shingle_counts.append(len(shingles))
        minhashes.append(_compute_minhashes(shingles, multipliers | 1))
        bitmaps.append(
            np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits) % 2
            == 1
        )
    signatures = batches.mix_hashes(
        np.array(minhashes) + np.arange(similarity.coordinates, dtype=np.uint64)
    )
    matrices = (
        signatures,
        np.packbits(signatures % 2 == 1, axis=1),
        np.packbits(bitmaps, axis=1),
    )
    fields = [
        pa.array(shingle_counts, pa.int64()),
        *(to_list_array(matrix.view(np.int64)) for matrix in matrices),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_shingles", "signature", "marks", "bitmap"]
    )


def _build_nodes(texts: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Build one ``node`` per distinct text, with its sketch and the smallest ``doc_id`` among its duplicates."""
    distinct_texts = texts.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    sketches = distinct_texts.withColumn(
        "sketch",
        batches.make_sliced_udf(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)(
            "text"
        ),
    )
    return sketches.select(
        buckets.node_ids("copies").alias("node"),
        *FINGERPRINT_COLUMNS,
        "doc_id",
        "sketch.*"
    )


def _build_prefix_postings(
    nodes: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return each node's prefix postings, excluding singleton buckets."""
    postings = nodes.select("node", F.explode("signature").alias("bucket"))
    bucket_sizes = materialize(postings.groupBy("bucket").count().where("count > 1"))
    size_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    return (
        postings.join(bucket_sizes.hint("shuffle_hash"), "bucket")
        .withColumn("place", size_rank)
        .where(F.col("place") > similarity.min_matches - _PREFIX_COLLISIONS)
        .select("bucket", "node")
    )


def _filter_by_signature(
    pairs: DataFrame, nodes: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Keep ``pairs`` that reach the match threshold. Comparing full signatures covers the skipped posting lists."""
    match_count = F.size(F.array_intersect("a_signature", "b_signature"))
    signatures = materialize(
        nodes.join(buckets.get_distinct_nodes(pairs), "node").select(
            "node", "signature"
        )
    )
    return (
        buckets.join_node_attribute(pairs, signatures, "signature")
        .where(match_count >= similarity.min_matches)
        .select("a", "b")
    )


def build_shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``size`` words. A shorter text forms a single shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(size, len(words)))), strict=False)
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Keep ``pairs`` that meet both the signature match threshold and the exact Jaccard similarity threshold."""
    shingle_size = similarity.shingle_words

    @F.arrow_udf("array<bigint>")
    def compute_overlap(
        text_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in text_batches:
            shingle_sets = (
                [build_shingle_set(text.as_py(), shingle_size) for text in pair]
                for pair in zip(*batch, strict=True)
            )
            yield pa.array(
                [[len(a & b), len(a) + len(b)] for a, b in shingle_sets],
                pa.list_(pa.int64()),
            )

    pairs = materialize(_filter_by_signature(materialize(pairs), nodes, similarity))
    candidate_nodes = nodes.join(buckets.get_distinct_nodes(pairs), "node").select(
        "node", *FINGERPRINT_COLUMNS
    )
    # Deduplicate before the shuffle, so a heavily duplicated text reaches a task at most once per input split.
    distinct_texts = texts.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.first("text").cast("binary").alias("text")
    )
    node_texts = materialize(
        distinct_texts.join(candidate_nodes, FINGERPRINT_COLUMNS).select("node", "text")
    )
    sizes = compute_overlap("a_text", "b_text")
    is_similar = buckets.meets_threshold(
        sizes[0], sizes[1] - sizes[0], similarity.threshold
    )
    return (
        buckets.join_node_attribute(pairs, node_texts, "text")
        .where(is_similar)
        .select("a", "b")
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    mark_words = similarity.coordinates // 64
    max_mismatches = similarity.coordinates - similarity.min_matches
    prefix_postings = materialize(_build_prefix_postings(nodes, similarity))

    pivot_pairs = (
        buckets.with_pivots(prefix_postings, _HOT_BUCKET_THRESHOLD)
        .selectExpr("node as a", "pivot as b")
        .distinct()
    )
    pairs_with_marks = buckets.join_node_attribute(pivot_pairs, nodes, "marks")
    pivot_candidates = pairs_with_marks.where(
        buckets.hamming_distance("a_marks", "b_marks", mark_words) <= max_mismatches
    ).select("a", "b")
    forest = union_find(_verify_pairs(pivot_candidates, nodes, texts, similarity))

    members = buckets.filter_unresolved_buckets(prefix_postings, forest).join(
        nodes.select("node", "n_shingles", "marks", "bitmap"), "node"
    )
    members = materialize(
        members.withColumn(
            "bitmap",
            F.when(F.col("members") >= _HOT_BUCKET_THRESHOLD**2, F.col("bitmap")),
        )
    )
    may_match = (
        buckets.hamming_distance("a.marks", "b.marks", mark_words) <= max_mismatches
    )
    collisions = buckets.generate_cross_component_pairs(
        members, may_match & buckets.passes_bitmap_filter(similarity.threshold)
    )
    candidate_pairs = (
        collisions.groupBy("a", "b").count().where(F.col("count") >= _PREFIX_COLLISIONS)
    )
    return union_find(
        _verify_pairs(candidate_pairs.drop("count"), nodes, texts, similarity), forest
    )


@stored
def text_groups(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each distinct text containing a word, keyed by fingerprint."""
    texts = (
        documents.select("doc_id", "text")
        .where(has_word("text"))
        .withColumns(fingerprint("text"))
    )
    nodes = materialize(_build_nodes(texts, similarity))
    node_roots = with_root(
        nodes.drop("signature", "marks", "bitmap"),
        _find_connected_components(nodes, texts, similarity),
    )
    node_roots = materialize(node_roots)
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return node_roots.join(component_ids, "root").select(
        *FINGERPRINT_COLUMNS, "n_shingles", "component_id"
    )


def group_near_duplicates(
    documents: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Group near-duplicate ``documents``, adding ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their shingles (see ``build_shingle_set``) reaches the
    threshold. Each connected component is identified by its smallest ``doc_id``, and that document is marked
    as kept. A null or wordless text has no shingles and forms its own component. Rows are matched by text, so
    duplicate rows get the same result. A row with a null id is kept only if its component has no other id.
    Empty input produces empty output.
    """
    grouped = join_results(
        documents, text_groups(documents, similarity), **fingerprint("text")
    )
    component_id = F.coalesce("component_id", "doc_id")
    return grouped.withColumns(
        {
            "n_shingles": fill_null("n_shingles", 0),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }
    )
