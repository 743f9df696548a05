"""Classify URLs against blocklists and allowlists of any size. Built-in functions only.

Each rule is compiled to a regular expression and indexed by one token that every match must contain,
choosing the least frequent among the URLs. A URL's tokens are used to look up candidate rules, and only
those are evaluated. A rule with no required token is indexed by the empty token, which every URL includes.

The index is a hash table probed per row, so pages are never shuffled or joined.
An index that exceeds the size limit is split into shards, which are applied sequentially.

Rules are rows of ``kind``, ``rule`` and ``verdict`` (``allow`` or ``block``):

- A ``site`` rule such as ``example.net/en/`` matches that path prefix on the host and its subdomains.
- A ``pattern`` matches anywhere in the URL, ignoring ASCII case. ``*`` matches any text, and ``^`` matches
  one character other than an ASCII letter or digit, or the start or end of the URL.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.columns import (
    collect_in_order,
    let,
    fill_null,
    fill_null_array,
)
from callweave.llm.frames import create_literal_df, get_unique_column_name
from callweave.llm.text import ascii_lower
from callweave.sources.folders import materialize

# Patterns for adult, gambling, pharmacy, advertising and spam URLs.
UNWANTED_PATTERNS = (
    "^adult-x^",
    "^porn^",
    "^xxx^",
    "^casino^",
    "^free^bets^",
    "^cheap^pills^",
    "^viagra^",
    "^ads^track*",
    "^adserver^",
    "^spam^farm^",
    "^link^farm^",
)

# Size of the index shard a task holds in memory at once: about 150,000 rules.
PART_BYTES = 32 * 1024 * 1024

_BYTES_PER_RULE = 128
_AUTHORITY_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[a-z0-9]+"
# A rule token next to a wildcard or an unanchored end may match only part of a URL token.
_WHOLE_TOKEN = rf"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"


def build_rule_table(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Build a rules DataFrame from mappings of sites and patterns to verdicts."""
    rows = [
        {"kind": kind, "rule": rule, "verdict": verdict}
        for kind, verdicts in (("site", sites), ("pattern", patterns))
        for rule, verdict in verdicts.items()
    ]
    return create_literal_df(spark, rows, "kind string, rule string, verdict string")


def _parse_url(url: Column) -> dict[str, Column]:
    """Extract the ``host`` and ``path`` after the first ``://``. Both are empty if the separator is missing."""
    host, path = (
        F.regexp_extract(fill_null(url, ""), _AUTHORITY_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the deduplicated valid rules with their ``regex`` and the ``tokens`` that any match must contain."""
    site = _parse_url(F.concat(F.lit("://"), "rule"))
    site_path = F.when(site["path"] == "", r"(/|\z)").otherwise(
        _escape_regex(site["path"])
    )
    site_regex = F.concat(
        F.lit(r"\A([^/]*\.)?"), _escape_regex(site["host"]), site_path
    )
    site_literal = F.concat(F.lit("."), site["host"], F.lit("/"), site["path"])

    # Atomic groups commit each segment between wildcards to its first match, which limits backtracking.
    segments = F.replace(
        _escape_regex(ascii_lower("rule")), F.lit(r"\*"), F.lit(")(?>.*?")
    )
    segments = F.replace(segments, F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    pattern_regex = F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))

    is_site = F.col("kind") == "site"
    literal = ascii_lower(F.when(is_site, site_literal).otherwise(F.col("rule")))
    tokens = F.array_distinct(F.regexp_extract_all(literal, F.lit(_WHOLE_TOKEN), 0))
    valid_df = rules.select("kind", "rule", "verdict").where(
        "kind in ('site', 'pattern') and rule != '' and verdict in ('allow', 'block')"
    )
    return valid_df.distinct().withColumns(
        {
            "regex": F.when(is_site, site_regex).otherwise(pattern_regex),
            "tokens": F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))),
        }
    )


def _tokenize_url(lower_url: Column) -> Column:
    return F.array_append(
        F.array_distinct(F.regexp_extract_all(lower_url, F.lit(_TOKEN), 0)), ""
    )


def build_rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index each rule and its ``regex`` by the required ``token`` that occurs in the fewest ``urls``."""
    rule_tokens_df = materialize(
        _compile_rules(rules).withColumn("token", F.explode("tokens")).drop("tokens")
    )
    token_counts_df = (
        urls.select(F.explode(_tokenize_url(ascii_lower("url"))).alias("token"))
        .groupBy("token")
        .count()
    )
    rarest_token = F.min_by(
        "token", F.struct(fill_null("count", 0), -F.length("token"), "token")
    )
    grouped_by_rule = rule_tokens_df.join(
        token_counts_df.hint("merge"), "token", "left"
    ).groupBy("kind", "rule", "verdict", "regex")
    return grouped_by_rule.agg(rarest_token.alias("token"))


def _build_hash_table(index_df: DataFrame, num_slots: int) -> DataFrame:
    """Build one row with an array of ``num_slots`` slots, each holding the rules whose token hashes to it, or null."""
    occupied_slots_df = index_df.groupBy(
        _hash_slot(F.col("token"), num_slots).alias("id")
    ).agg(F.collect_list(F.struct("*")).alias("rules"))
    all_slots_df = index_df.sparkSession.range(num_slots).join(
        occupied_slots_df, "id", "left"
    )
    return materialize(all_slots_df.agg(collect_in_order("rules", "id").alias("slots")))


def _hash_slot(token: Column, num_slots: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(num_slots)).cast("int")


def _matching_rules(hash_table: Column, num_slots: int) -> Column:
    """Return the ``_build_hash_table`` rules matching a row's ``url``, as structs whose maximum takes precedence."""

    def lookup_rules(token: Column) -> Column:
        return F.filter(
            fill_null_array(F.get(hash_table, _hash_slot(token, num_slots))),
            lambda rule: rule["token"] == token,
        )

    def find_matches(url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            return F.regexp_like(
                F.when(rule["kind"] == "site", url["site"]).otherwise(url["lower"]),
                rule["regex"],
            )

        return F.filter(
            F.flatten(F.transform(_tokenize_url(url["lower"]), lookup_rules)),
            matches_url,
        )

    def to_sort_key(rule: Column) -> Column:
        return F.struct(
            F.length(rule["rule"]),
            *(rule[name].alias(name) for name in ("verdict", "rule", "kind")),
        )

    url_variants = F.struct(
        ascii_lower("url").alias("lower"),
        F.concat(*_parse_url(F.col("url")).values()).alias("site"),
    )
    return F.transform(let(url_variants, find_matches), to_sort_key)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add each page's URL ``host`` and ``path``, matching site ``rule`` and ``pattern``, and ``verdict``.

    The verdict comes from the longest matching site rule, then the longest matching pattern, then ``default``.
    Block takes precedence on ties. A null URL matches no rules. Rules that are empty, contain a null or have an
    unknown kind or verdict are ignored. Duplicate rows get the same result. Empty input yields empty output.
    """
    index_df = materialize(build_rule_index(rules, pages))
    num_rules, index_bytes = index_df.agg(
        F.count("*"),
        F.sum(F.octet_length(F.concat(*index_df.columns)) + _BYTES_PER_RULE),
    ).first()
    num_shards = math.ceil((index_bytes or 1) / part_bytes)
    matches_col = get_unique_column_name(pages, "found")
    table_col = get_unique_column_name(pages, "slots")
    num_slots = num_rules // num_shards + 1
    for shard in range(num_shards):
        hash_table_df = _build_hash_table(
            index_df.where(F.pmod(F.hash("rule"), F.lit(num_shards)) == shard),
            num_slots,
        )
        shard_matches = _matching_rules(F.col(table_col), num_slots)
        pages = (materialize(pages) if shard else pages).withColumn(
            table_col, hash_table_df.scalar()
        )
        pages = pages.withColumn(
            matches_col,
            F.concat(matches_col, shard_matches) if shard else shard_matches,
        ).drop(table_col)

    def get_best_match(kind: str) -> Column:
        return F.array_max(F.filter(matches_col, lambda rule: rule["kind"] == kind))

    site = get_best_match("site")
    pattern = get_best_match("pattern")
    verdict = F.coalesce(site["verdict"], pattern["verdict"], F.lit(default))
    output_columns = {
        **_parse_url(F.col("url")),
        "rule": site["rule"],
        "pattern": pattern["rule"],
        "verdict": verdict,
    }
    return pages.withColumns(output_columns).drop(matches_col)
