"""Filter out documents whose text statistics are outliers for their language and source. Built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.columns import let, fill_null
from callweave.llm import outliers
from callweave.llm.frames import join_results, stored
from callweave.llm.text import has_word, lines, replace_ascii_whitespace
from callweave.operators.scaling import broadcast_if_small
from callweave.sources.folders import materialize

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Feature expressions, each mapped to the spread below which variation is negligible. Log and
# square root transforms make lengths and rates approximately normal.
OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_marks / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}

_NGRAM_SIZE = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Base quality thresholds, and outlier detection settings for the documents that pass them.

    Estimates from small samples are unreliable, so each source's estimate is shrunk towards that of its language,
    and each language's towards that of the corpus, with a prior weight of ``prior_documents`` at each level.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 7.0
    support: float = 0.6
    prior_documents: float = 8.0


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by a trigram that occurs more than once.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the low bits. Only
    those with equal hashes are then compared by text, so the count is exact and takes ``O(n log n)`` for any input.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_candidates(packed: Column) -> Column:
        def matches_next_hash(i: Column) -> Column:
            return (
                F.shiftright(packed[i].bitwiseXOR(packed[i + 1]), _POSITION_BITS) == 0
            )

        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(packed) - 2), matches_next_hash
        )
        pairs = F.transform(match_indices, lambda i: F.array(packed[i], packed[i + 1]))
        starts = F.transform(
            F.flatten(pairs), lambda x: x.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        )
        return F.transform(
            F.array_distinct(starts),
            lambda i: F.struct(
                F.concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("at")
            ),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda x: F.sequence(x["at"], x["at"] + _NGRAM_SIZE - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE),
        lambda start: F.shiftleft(
            F.xxhash64(*get_ngram(start)), _POSITION_BITS
        ).bitwiseOR(start),
    )
    count = let(
        F.sort_array(let(F.sort_array(packed_hashes), find_candidates)),
        count_covered_words,
    )
    return F.when(F.size(words) > _NGRAM_SIZE, count).otherwise(0)


def compute_text_statistics(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return ``extra_columns`` and statistics of each row's full ``text``. All counts are 0 for null text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_capitals`` uppercase
    letters, and ``n_marks`` digits and punctuation. ``n_lines`` counts non-blank lines, of which ``n_dup_lines``
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    text = fill_null("text", "")

    def build_count_struct(**counts: Column) -> Column:
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_word_stats(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        return build_count_struct(
            n_words=F.size(words),
            word_chars=word_chars,
            n_repeat_words=_count_repeated_words(words),
        )

    def compute_line_stats(nonblank: Column) -> Column:
        return build_count_struct(
            n_lines=F.size(nonblank),
            n_dup_lines=F.size(nonblank) - F.size(F.array_distinct(nonblank)),
        )

    char_stats = build_count_struct(
        n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")),
        n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        n_marks=F.regexp_count(text, F.lit(r"[\p{P}\p{N}]")),
    )
    stats_df = documents.select(
        *extra_columns,
        let(
            F.array_remove(F.split(replace_ascii_whitespace(text), " "), ""),
            compute_word_stats,
        ).alias("words"),
        let(F.filter(lines(text), has_word), compute_line_stats).alias("lines"),
        char_stats.alias("characters"),
    )
    return stats_df.select(*stats_df.columns[:-3], "words.*", "lines.*", "characters.*")


def _document_key() -> dict[str, Column]:
    return {
        "text_hash": F.xxhash64("text"),
        **{name: F.col(name) for name in ("doc_id", "lang", "source")},
    }


def _get_stratum_ids() -> Column:
    """Return a document's stratum IDs at the corpus, language and (language, source) levels."""
    return F.array(
        *(
            F.xxhash64(F.to_json(F.slice(F.array("lang", "source"), 1, depth)))
            for depth in range(3)
        )
    )


def _fit_stratum_estimates(features_df: DataFrame, rules: QualityRules) -> DataFrame:
    points_df = features_df.select(F.explode("path").alias("stratum"), "point")
    robust_df = outliers.fit_robust_estimates(
        points_df, list(OUTLIER_FEATURES.values()), rules.support
    )
    estimates_df = robust_df.join(points_df.groupBy("stratum").count(), "stratum")
    return outliers.shrink_estimates(
        features_df.select("path").distinct(),
        estimates_df,
        len(OUTLIER_FEATURES),
        rules.prior_documents,
    )


@stored
def verdicts(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one ``apply_quality_rules`` result per distinct ``doc_id``, ``text_hash``, ``lang`` and ``source``."""
    key = _document_key()
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | is_repetitive
    stats_df = materialize(
        compute_text_statistics(
            documents, *(value.alias(name) for name, value in key.items())
        ).distinct()
    )
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, OUTLIER_FEATURES)))
    features_df = materialize(
        stats_df.withColumns(
            {
                "base_failed": base_failed,
                "point": feature_vector,
                "path": _get_stratum_ids(),
            }
        )
    )

    estimates_df = materialize(
        _fit_stratum_estimates(features_df.where("not base_failed"), rules)
    )
    estimates_df = broadcast_if_small(estimates_df, outliers.BROADCAST_BYTES)
    distance = F.when(
        ~base_failed,
        F.sqrt(outliers.squared_mahalanobis_distance(len(OUTLIER_FEATURES))),
    )
    scored_df = features_df.join(estimates_df, "path", "left").withColumn(
        "distance", distance
    )
    passes_rules = ~base_failed & (fill_null("distance", 0.0) <= rules.max_distance)
    return scored_df.select(
        *key, *STATISTIC_COLUMNS, "base_failed", passes_rules.alias("kept"), "distance"
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, ``base_failed``, ``kept`` and a robust ``distance`` to ``documents``.

    Text that is too short or too repetitive, including null or empty text, fails the base thresholds and gets a
    null distance. The remaining documents are used to fit a minimum covariance determinant estimate per ``lang``
    and ``source`` (null forms its own group), and are kept if their Mahalanobis distance is at most
    ``rules.max_distance``. Duplicate rows count once and get the same result. Empty input yields empty output.
    """
    return join_results(documents, verdicts(documents, rules), **_document_key())
