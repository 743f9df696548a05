"""Keyword search over each tenant's documentation.

Pages are indexed as *postings*: each term's score for a page and its sections. The index also stores each term's
score upper bound and top pages. Queries are evaluated with MaxScore-style pruning:

1. The k-th highest score for any query term is a lower bound on the top k scores and serves as the threshold.
2. Terms are ordered rarest first. A page with no rarer term is a candidate only if this term's score plus the upper
   bounds of the more frequent terms reaches the threshold. So the most frequent term contributes only its top pages.
3. A page matching the query as a phrase contains the rarest term, at least as a substring, and is also a candidate.
4. Term scores are summed per candidate. Those that phrase bonuses could put in the top k are rescored on their text.

No term is dropped for its document frequency, and the results are identical to scoring every page.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, collect_in_order, fill_null
from callweave.operators.help_pages import parse_sections
from callweave.operators.scaling import (
    join_skewed_aggregate,
    top_per_group,
    with_computed,
)
from callweave.sources.folders import materialize

DEFAULT_TOP_K = 5
# Searches with a larger k are still exact, but cannot prune candidates by the term score bounds.
TOP_PAGES_PER_TERM = 25

# English words too common to search for.
STOP_WORDS = """a an and are at be by can do for from how i if in is it me my of on or the to what when where with
    you your""".split()

# Maps each field to (score per term occurrence, maximum occurrences counted).
PAGE_FIELDS = {
    "path": (6, 3),
    "title": (10, 2),
    "breadcrumb": (4, 2),
    "hint": (7, 3),
    "aliases": (7, 3),
}
SECTION_FIELDS = {"title": (7, 2), "content": (1, 4)}
# Bonus for each matched term, regardless of its frequency.
PAGE_TERM_BONUS, SECTION_TERM_BONUS = 8, 4
# Bonuses for matching the query as a phrase. Only the first matching page-level bonus applies.
SECTION_PHRASE_BONUS = 6
PAGE_PHRASE_BONUSES = {"title": 12, "hint": 8, "path": 8}
BEST_SECTION_PHRASE_BONUS = 4

_TOKEN_PATTERN = rf"(?i)(?<!\w)(?!(?:{'|'.join(STOP_WORDS)})(?!\w))\w{{2,}}"
_MAX_PHRASE_BONUS = SECTION_PHRASE_BONUS + max(PAGE_PHRASE_BONUSES.values())
_QUERY_KEYS = ["organization_id", "phrase"]
_PAGE_KEYS = ["organization_id", "file_key"]
_TERM_KEYS = ["organization_id", "term"]
_TIEBREAK_COLUMNS = ["page_order", "file_key"]
# Maximum length of the character n-grams used to find words that contain a term.
_NGRAM_SIZE = 4


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index of tokenized ``pages``, with their ``postings`` and per-term statistics in ``terms``."""

    pages: DataFrame
    postings: DataFrame
    terms: DataFrame


def tokens(text: ColumnOrName) -> Column:
    """Return the searchable tokens of ``text``, lowercased and joined by spaces."""
    return F.lower(
        F.array_join(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), " ")
    )


def tokenize_pages(pages: DataFrame) -> DataFrame:
    """Tokenize every searchable field and section of the catalogue ``pages``."""

    def tokenize_section(section: Column) -> Column:
        return F.struct(
            section["slug"].alias("slug"),
            *(tokens(section[name]).alias(name) for name in SECTION_FIELDS),
        )

    fields = (tokens(F.concat_ws(" ", name)).alias(name) for name in PAGE_FIELDS)
    return pages.select(
        *_PAGE_KEYS,
        "page_order",
        *fields,
        F.transform(parse_sections(), tokenize_section).alias("sections"),
    )


def postings(tokenized_pages: DataFrame) -> DataFrame:
    """Return one row per page and ``term``, with ``page_points`` and the ``section_points`` of matching sections."""

    def build_fields(
        weights: dict[str, tuple[int, int]], record: Column, section_index: Column
    ) -> Column:
        fields = (
            F.struct(
                section_index, F.lit(name), *map(F.lit, weights[name]), record[name]
            )
            for name in weights
        )
        return F.array(*(field.cast(field_schema) for field in fields))

    field_schema = (
        "struct<section: int, field: string, weight: int, cap: int, text: string>"
    )
    section_fields = F.flatten(
        F.transform(
            "sections",
            lambda section, index: build_fields(SECTION_FIELDS, section, index),
        )
    )
    page_columns = [*_PAGE_KEYS, "page_order"]
    in_section = F.isnotnull("section")
    term_bonus = F.when(in_section, SECTION_TERM_BONUS).otherwise(PAGE_TERM_BONUS)
    return (
        # Repartition by page so that all three aggregations share a single shuffle.
        tokenized_pages.repartition("file_key")
        .select(
            *page_columns,
            F.inline(
                F.concat(
                    build_fields(PAGE_FIELDS, F.struct(*PAGE_FIELDS), F.lit(None)),
                    section_fields,
                )
            ),
        )
        .withColumn("term", F.explode(F.array_remove(F.split("text", " "), "")))
        .groupBy(*page_columns, "term", "section", "field", "weight", "cap")
        .count()
        .groupBy(*page_columns, "term", "section")
        .agg(
            (F.sum(F.expr("weight * least(count, cap)")) + term_bonus)
            .cast("int")
            .alias("points")
        )
        .groupBy(*page_columns, "term")
        .agg(
            F.max(F.when(in_section, 0).otherwise(F.col("points"))).alias(
                "page_points"
            ),
            F.max(F.when(in_section, F.col("points")).otherwise(0)).alias(
                "best_section_points"
            ),
            F.collect_list(F.when(in_section, F.struct("section", "points"))).alias(
                "section_points"
            ),
        )
        .withColumn("points", F.col("page_points") + F.col("best_section_points"))
    )


def term_statistics(all_postings: DataFrame) -> DataFrame:
    """Compute each term's ``page_count``, distinct scores (``levels``), upper ``bound`` and top pages (``leaders``)."""
    top_postings = top_per_group(
        all_postings,
        _TERM_KEYS,
        [F.desc("points"), *_TIEBREAK_COLUMNS],
        TOP_PAGES_PER_TERM,
        "place",
    )
    top_pages = top_postings.groupBy(*_TERM_KEYS).agg(
        collect_in_order(F.struct("file_key", "points"), "place").alias("leaders")
    )
    distinct_scores = F.sort_array(F.collect_set("points")).alias("levels")
    stats = all_postings.groupBy(*_TERM_KEYS).agg(
        F.count("*").alias("page_count"),
        F.max("points").alias("bound"),
        distinct_scores,
    )
    return stats.join(top_pages, _TERM_KEYS)


def _terms_with_score_thresholds(
    queries: DataFrame, terms: DataFrame, k: int
) -> DataFrame:
    """Return each query's terms with the minimum score ``needed`` by a page that contains no rarer query term."""
    by_rarity = Window.partitionBy(*_QUERY_KEYS).orderBy(
        F.asc_nulls_first("page_count"), "term"
    )
    all_terms_window = by_rarity.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    more_frequent_window = by_rarity.rowsBetween(1, Window.unboundedFollowing)
    top_k_threshold = fill_null(
        F.max(F.get("leaders.points", k - 1)).over(all_terms_window), 0
    )
    return (
        queries.withColumn("term", F.explode(F.split("phrase", " ")))
        .join(terms, _TERM_KEYS, "left")
        .withColumns(
            {
                "needed": top_k_threshold
                - fill_null(F.sum("bound").over(more_frequent_window), 0),
                "is_rarest": F.isnull(F.lag("term").over(by_rarity)),
                "offers_leaders": F.isnull(F.lead("term").over(by_rarity))
                & F.lit(k <= TOP_PAGES_PER_TERM),
            }
        )
    )


def _expand_rarest_terms(rarest_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Expand each query's rarest term to the longer words in which a phrase match could start or end."""
    boundary_terms = rarest_terms.where(
        ~F.contains("phrase", F.format_string(" %s ", "term"))
    ).selectExpr(*_QUERY_KEYS, "term as part")
    starts = F.sequence(F.lit(1), F.length("term"))
    sizes = F.sequence(F.lit(2), F.lit(_NGRAM_SIZE))
    ngrams = F.transform(
        sizes,
        lambda size: F.transform(
            starts, lambda start: F.substring("term", start, size)
        ),
    )
    vocabulary = (
        terms.select("term")
        .distinct()
        .withColumn("gram", F.explode(F.array_distinct(F.flatten(ngrams))))
    )
    substrings = (
        boundary_terms.select("part")
        .distinct()
        .withColumn("gram", F.left("part", F.lit(_NGRAM_SIZE)))
    )
    matches_boundary = """case when phrase = part then true when startswith(phrase, part || ' ') then endswith(term, part)
        else startswith(term, part) end"""
    expansions = substrings.join(vocabulary, "gram").where(
        "contains(term, part) and term != part"
    )
    return (
        boundary_terms.join(expansions, "part")
        .where(matches_boundary)
        .join(terms, _TERM_KEYS)
    )


def find_candidates(
    queries: DataFrame, index: SearchIndex, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the candidate pages for each query (a tenant and a ``phrase``) after pruning by score bounds."""
    query_terms = materialize(_terms_with_score_thresholds(queries, index.terms, k))
    is_candidate = F.expr("is_rarest or (points >= needed and not offers_leaders)")
    score_columns = [*_QUERY_KEYS, "term", "points"]
    exact_terms = (
        query_terms.withColumn("points", F.explode("levels"))
        .where(is_candidate)
        .select(score_columns)
    )
    expanded_terms = _expand_rarest_terms(
        query_terms.where("is_rarest"), index.terms
    ).withColumn("points", F.explode("levels"))
    matches = exact_terms.union(expanded_terms.select(score_columns)).join(
        index.postings, [*_TERM_KEYS, "points"]
    )
    top_pages = query_terms.where("offers_leaders").select(
        *_QUERY_KEYS, F.explode(F.slice("leaders.file_key", 1, k))
    )
    return matches.select(*_QUERY_KEYS, "file_key").union(top_pages).distinct()


def _top_k_candidates(queries: DataFrame, index: SearchIndex, k: int) -> DataFrame:
    """Return the pages that could rank in each query's top ``k``, with their scores before phrase bonuses."""
    page_score = fill_null(F.sum("page_points"), 0)
    best_section_score = fill_null("best_section_points", 0)
    candidates = materialize(
        find_candidates(queries, index, k)
        .withColumn("term", F.explode(F.split("phrase", " ")))
        .join(index.postings, [*_PAGE_KEYS, "term"], "left")
        .groupBy(*_QUERY_KEYS, "file_key")
        .agg(
            page_score.alias("page_points"),
            F.flatten(F.collect_list("section_points")).alias("section_points"),
            (page_score + F.max(best_section_score)).alias("at_least"),
            (page_score + F.sum(best_section_score) + _MAX_PHRASE_BONUS).alias(
                "at_most"
            ),
        )
    )
    kth_ranked = top_per_group(
        candidates, _QUERY_KEYS, [F.desc("at_least")], k, "place"
    ).where(F.col("place") == k)
    thresholds = kth_ranked.select(*_QUERY_KEYS, F.col("at_least").alias("bar"))
    return join_skewed_aggregate(candidates, thresholds, _QUERY_KEYS, "left").where(
        "bar is null or at_most >= bar"
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Add the final ``score`` and ``section_slug`` to candidates joined to their page text, keeping positive scores."""

    def has_phrase(text: Column) -> Column:
        return text.contains(F.col("phrase"))

    def score_section(section: Column, index: Column) -> Column:
        term_scores = F.filter(
            "section_points", lambda entry: entry["section"] == index
        )["points"]
        phrase_bonus = F.when(
            has_phrase(section["content"]), SECTION_PHRASE_BONUS
        ).otherwise(0)
        section_score = F.aggregate(term_scores, phrase_bonus, lambda acc, x: acc + x)
        return F.struct(section_score.alias("points"), (-index).alias("earliness"))

    best_section = F.get("sections", -F.col("best.earliness"))
    bonuses = [
        F.when(has_phrase(F.col(name)), bonus)
        for name, bonus in PAGE_PHRASE_BONUSES.items()
    ]
    page_bonus = F.coalesce(
        *bonuses,
        F.when(has_phrase(best_section["content"]), BEST_SECTION_PHRASE_BONUS),
        F.lit(0),
    )
    base_score = F.col("page_points") + fill_null("best.points", 0)
    return (
        with_computed(
            candidates, best=F.array_max(F.transform("sections", score_section))
        )
        .where(base_score > 0)
        .withColumn("score", (base_score + page_bonus).cast("int"))
        .withColumn(
            "section_slug", F.when(F.col("best.points") > 0, best_section["slug"])
        )
    )


def search(
    requests: DataFrame, index: SearchIndex, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the tenant's top ``k`` pages for each request, with each page's best-matching section."""
    phrase = F.array_join(F.array_distinct(F.split(tokens("query_text"), " ")), " ")
    queries = requests.select(
        "run_id", "seq", "organization_id", phrase.alias("phrase")
    )
    queries = materialize(queries).where("phrase != ''")
    hits = _score_candidates(
        _top_k_candidates(queries.select(*_QUERY_KEYS).distinct(), index, k).join(
            index.pages, _PAGE_KEYS
        )
    )
    top_hits = top_per_group(
        hits, _QUERY_KEYS, [F.desc("score"), *_TIEBREAK_COLUMNS], k, "rank"
    )
    return join_skewed_aggregate(queries, top_hits, _QUERY_KEYS).select(
        "run_id", "seq", "rank", "file_key", "score", "section_slug"
    )
