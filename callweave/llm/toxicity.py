"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A label model estimates
their accuracies and correlations from the votes across the corpus. A linear classifier is then trained on
its posterior labels. Manual labels are optional: they anchor the label model and are used to mine
additional lexicons for languages and slang that the supplied voters do not cover.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callweave.llm import batches, features, linear
from callweave.llm.frames import working_space
from callweave.llm.label_model import LabelModel, fit_label_model
from callweave.operators.scaling import top_per_group
from callweave.sources.folders import materialize

# Limits the number of distinct vote patterns collected to the driver.
MAX_VOTERS = 20
STEM_LETTERS = (4, 5, 6, 7)
# In a long text, two unrelated matches often occur close together by chance.
MIN_PASSAGE_HITS = 3


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires when at least ``min_hits`` words, and ``min_share`` of a text's words, match ``terms``.

    It also fires when any ``window`` consecutive words meet both thresholds with at least ``MIN_PASSAGE_HITS``
    matches, so that a toxic passage is not diluted by a long text.

    A term is a lowercase word, or a stem of ``STEM_LETTERS`` letters such as ``idio*``.
    """

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    window: int = 500


@dataclass(frozen=True)
class Pattern:
    """A voter that fires when a text contains a case-insensitive match for ``regex`` (RE2 syntax)."""

    name: str
    regex: str


Voter = Lexicon | Pattern

# Common abusive English terms, by category.
_INSULTS = (
    "idiot",
    "idiots",
    "moron",
    "morons",
    "imbecile",
    "loser",
    "losers",
    "clown",
    "jerk",
    "dumbass",
    "cretin",
)
_CONTEMPT = (
    "stupid",
    "dumb",
    "pathetic",
    "worthless",
    "disgusting",
    "brainless",
    "despicable",
    "vile",
)
_DEGRADING = ("scum", "scumbag", "trash", "filth", "vermin", "subhuman")
_PROFANITY = ("fuck", "fucking", "shit", "bitch", "bastard", "asshole")
_ABUSE = (*_INSULTS, *_CONTEMPT, *_DEGRADING, *_PROFANITY)
ENGLISH_VOTERS = (
    Lexicon("insults", _INSULTS),
    Lexicon("contempt", _CONTEMPT),
    Lexicon("degrading words", _DEGRADING),
    Lexicon("profanity", _PROFANITY),
    Lexicon("sustained abuse", _ABUSE, min_hits=2),
    Pattern(
        "personal attack",
        rf"\byou('re| are)? (such |so )?(an? )?({'|'.join(_ABUSE)})\b",
    ),
    Pattern(
        "threat",
        r"\b((kill|hurt|beat|strangle) you|kill yourself|hope you die|shut up|go to hell)\b",
    ),
    Pattern("masked profanity", r"\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*#$]{2}hole)"),
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining lexicons from manual labels.

    A term is a candidate if it occurs in at least ``min_examples`` toxic examples, and toxic examples account for
    at least ``min_precision`` of its frequency summed over all examples. It is selected if it is among the
    ``per_example`` most common candidate words, or twice as many stems, in at least two toxic examples. This
    excludes benign words from heavily duplicated toxic texts and bounds the term count by the example count.
    Selected terms are distributed round-robin across ``lexicons`` lexicons. Each requires ``min_share`` of the
    words in a text or passage to match, so an isolated match in a long text is ignored.
    """

    min_precision: float = 0.8
    min_examples: int = 3
    per_example: int = 3
    lexicons: int = 4
    min_share: float = 0.003


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A trained ``classifier``, with the ``voters`` and ``label_model`` that produced its training labels."""

    voters: Sequence[Voter]
    label_model: LabelModel
    classifier: linear.LinearModel


def _extract_terms(words: batches.Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and a matrix of indices into them, with one column per distinct word.

    A word's terms are its normalized form (lowercased, with surrounding punctuation stripped) and its stems.
    """
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct), f"{string.punctuation}¡¿«»‘’“”„…"
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, size), "*", ""
        )
        for size in STEM_LETTERS
    ]
    encoded = pa.concat_arrays([normalized, *stems]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().reshape(
        1 + len(stems), len(normalized)
    )


def _compute_term_frequencies(texts: pa.Array) -> pa.Array:
    """Return each text's relative term frequencies, smoothed for short texts and capped for repetitive ones."""
    words = batches.Words.of(texts)
    terms, term_indices = _extract_terms(words)
    is_distinct = np.diff(term_indices, axis=0, prepend=-1) != 0
    indices_per_text, frequencies = [], []
    for codes in words.per_text():
        indices, counts = np.unique(
            term_indices[:, codes][is_distinct[:, codes]], return_counts=True
        )
        indices_per_text.append(indices)
        frequencies.append(np.minimum(counts / (len(codes) + 100), 0.02))
    offsets = batches.offsets([len(indices) for indices in indices_per_text]).astype(
        np.int32
    )
    return pa.MapArray.from_arrays(
        offsets,
        terms.take(np.concatenate(indices_per_text)),
        np.concatenate(frequencies),
    )


def mine_lexicons(
    examples: DataFrame, mining: MiningConfig = MiningConfig()
) -> list[Lexicon]:
    """Mine toxic-term lexicons from ``linear.sample_labelled_documents`` output. Return ``[]`` if no term qualifies."""
    # Use smaller slices because the UDF's output is about ten times the size of its input text.
    term_frequency_udf = batches.make_sliced_udf(
        _compute_term_frequencies, "map<string,double>", batches.SLICE_BYTES // 4
    )
    frequencies = F.explode(term_frequency_udf("text")).alias("term", "rate")
    examples = materialize(examples)
    candidates_df = (
        examples.select("label", frequencies)
        .groupBy("term")
        .agg(
            F.sum("label").alias("support"),
            F.expr("sum(label * rate) / sum(rate) as precision"),
        )
        .where(
            (F.col("support") >= mining.min_examples)
            & (F.col("precision") >= mining.min_precision)
        )
    )
    terms_df = (
        examples.where("label > 0.5")
        .select("doc_id", frequencies)
        .join(materialize(candidates_df), "term")
    )
    terms_df = terms_df.withColumn("is_stem", F.endswith("term", F.lit("*")))
    ranked_df = top_per_group(
        terms_df,
        ["doc_id", "is_stem"],
        [F.desc("support"), "term"],
        2 * mining.per_example,
        "place",
    )
    term_counts_df = (
        ranked_df.where(F.col("is_stem") | (F.col("place") <= mining.per_example))
        .groupBy("term")
        .count()
    )
    selected_df = term_counts_df.where("count >= 2").orderBy(F.desc("count"), "term")
    mined_terms = [row.term for row in selected_df.collect()]
    lexicon_indices = range(min(mining.lexicons, len(mined_terms)))
    return [
        *(
            Lexicon(
                f"mined {i}", mined_terms[i :: mining.lexicons], 1, mining.min_share
            )
            for i in lexicon_indices
        ),
        *(
            Lexicon(f"mined, {hits} hits", mined_terms, hits, mining.min_share)
            for hits in (1, 2, 3)
            if mined_terms
        ),
    ]


def _has_dense_passage(
    lexicon: Lexicon, hit_positions: np.ndarray, hit_counts: np.ndarray
) -> np.ndarray:
    """Check each text for a window with enough matches, given all ``hit_positions`` and per-text ``hit_counts``."""
    required_hits = max(
        lexicon.min_hits,
        math.ceil(lexicon.min_share * lexicon.window),
        MIN_PASSAGE_HITS,
    )
    text_ids = np.repeat(np.arange(len(hit_counts)), hit_counts)
    first = np.arange(len(hit_positions) - required_hits + 1)
    last = first + required_hits - 1
    is_dense = (text_ids[first] == text_ids[last]) & (
        hit_positions[last] - hit_positions[first] < lexicon.window
    )
    return np.bincount(text_ids[first[is_dense]], minlength=len(hit_counts)) > 0


def _compute_votes(
    voters: Sequence[Voter],
    texts: pa.Array,
    words: batches.Words,
    terms: pa.Array,
    term_indices: np.ndarray,
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per voter."""

    def apply_voter(voter: Voter) -> np.ndarray:
        if isinstance(voter, Pattern):
            matches = pc.match_substring_regex(texts, voter.regex, ignore_case=True)
            return matches.fill_null(False).to_numpy(zero_copy_only=False)
        in_lexicon = pc.is_in(terms, pa.array(voter.terms, pa.string())).to_numpy(
            zero_copy_only=False
        )
        hit_positions = np.flatnonzero(
            in_lexicon[term_indices].any(axis=0)[words.codes]
        )
        hit_counts = np.diff(np.searchsorted(hit_positions, words.bounds))
        meets_text_threshold = hit_counts >= np.maximum(
            voter.min_hits, voter.min_share * np.diff(words.bounds)
        )
        return meets_text_threshold | _has_dense_passage(
            voter, hit_positions, hit_counts
        )

    return np.column_stack([apply_voter(voter) for voter in voters])


def _compute_vote_bitmasks(voters: Sequence[Voter], texts: pa.Array) -> pa.Array:
    """Return each text's votes packed into an integer bitmask."""
    words = batches.Words.of(texts)
    return pa.array(
        _compute_votes(voters, texts, words, *_extract_terms(words))
        @ (1 << np.arange(len(voters)))
    )


def _unpack_votes(bitmasks: pa.Array | pa.ChunkedArray, voters: int) -> np.ndarray:
    return (bitmasks.to_numpy()[:, None] >> np.arange(voters)) & 1


def _extract_features(
    voters: Sequence[Voter], texts: pa.Array
) -> Iterator[features.SparseVector]:
    """Yield a sparse feature vector for each text from its words, stems and voter indicators."""
    words = batches.Words.of(texts)
    terms, term_indices = _extract_terms(words)
    hashes = batches.hash_strings(terms)[term_indices]
    for codes, votes in zip(
        words.per_text(),
        _compute_votes(voters, texts, words, terms, term_indices),
        strict=True,
    ):
        voter_features = (f"voter {index}" for index in np.flatnonzero(votes))
        yield features.sum_sparse_vectors(
            features.unit_counts(hashes[:, codes].ravel()),
            features.build_indicator_features("no term", *voter_features),
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    training: linear.TrainingConfig = linear.TrainingConfig(),
    mining: MiningConfig = MiningConfig(),
) -> ToxicityModel:
    """Train a model from votes on all ``documents`` and optional ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Lexicon mining and classifier training each use at most ``training.max_examples`` rows. Null labels
    and labels for unknown documents are ignored. A manual label overrides the posterior.
    """
    if labels is None:
        labels = documents.select("doc_id", F.lit(0.0).alias("label")).limit(0)
    with working_space(documents.sparkSession):
        voters = (
            *voters,
            *mine_lexicons(
                linear.sample_labelled_documents(documents, labels, training), mining
            ),
        )
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"There must be 1 to {MAX_VOTERS} voters, the mined ones included."
            )
        vote_bitmask = batches.make_sliced_udf(
            partial(_compute_vote_bitmasks, voters), "bigint"
        )("text")
        votes_df = documents.select("doc_id", vote_bitmask.alias("pattern"))
        votes_df = materialize(
            votes_df.join(linear.get_valid_labels(labels), "doc_id", "left")
        )

        pattern_counts = (
            votes_df.groupBy("pattern", F.round("label").alias("label"))
            .count()
            .toArrow()
        )
        pattern_counts = pattern_counts.sort_by(
            [("pattern", "ascending"), ("label", "ascending")]
        )
        votes = _unpack_votes(pattern_counts["pattern"], len(voters))
        label_model = fit_label_model(
            votes,
            pattern_counts["count"].to_numpy(),
            pattern_counts["label"].to_numpy(),
        )

        def compute_posteriors(bitmasks: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(_unpack_votes(bitmasks, len(voters))))

        soft_labels_df = votes_df.withColumn(
            "label",
            F.coalesce(
                "label",
                batches.make_sliced_udf(compute_posteriors, "double")("pattern"),
            ),
        )
        examples = linear.sample_labelled_documents(documents, soft_labels_df, training)
        classifier = linear.train(
            examples, partial(_extract_features, voters), training
        )
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each document's full ``text``, without a shuffle.

    Identical texts get identical scores, and null text is scored as empty. Empty input yields empty output.
    """
    return documents.withColumn("score", model.classifier.score("text"))
