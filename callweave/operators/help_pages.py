"""Build the catalogue of documentation pages, their sections, and the navigation tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions import jsons, markdown, strings
from callweave.functions.columns import let
from callweave.operators.scaling import with_computed

TREE_DEPTH = 3


def _parse_section(text: Column) -> Column:
    level = markdown.get_heading_level(text)
    title_expr = F.when(level == 0, "Overview").otherwise(
        strings.first_non_empty(markdown.get_heading_title(text), default="Section")
    )
    return let(
        title_expr,
        lambda title: F.struct(
            title.alias("title"),
            markdown.slug(title).alias("slug"),
            F.greatest(level, F.lit(1)).alias("level"),
            strings.trim(text).alias("content"),
        ),
    )


def parse_sections() -> Column:
    """Parse a page's ``content`` into an array of sections. Text before the first heading is titled "Overview"."""
    return F.transform(markdown.sections(markdown.body("content")), _parse_section)


def sections(pages: DataFrame) -> DataFrame:
    """Return one row per section of each page, with its zero-based ``position``."""
    exploded = pages.select(
        "file_key", F.posexplode(parse_sections()).alias("position", "section")
    )
    return exploded.select("file_key", "position", "section.*")


def _navigation_entries(navigation: DataFrame) -> DataFrame:
    """Return the first navigation entry for each page file."""
    path = jsons.string("entry", "path")
    entry = F.struct(
        "page_order",
        "organization_id",
        path.alias("path"),
        jsons.strings("entry", "breadcrumb").alias("breadcrumb"),
    )
    return (
        navigation.select(
            "file_key",
            "organization_id",
            F.posexplode(jsons.elements(jsons.parse("content"), "pages")).alias(
                "page_order", "entry"
            ),
        )
        .groupBy(
            F.concat(
                F.regexp_replace("file_key", r"[^/]+\z", ""), path, F.lit(".md")
            ).alias("file_key")
        )
        .agg(F.min(entry).alias("entry"))
        .select("file_key", "entry.*")
    )


def listed_pages(pages: DataFrame, navigation: DataFrame) -> DataFrame:
    """Return the pages listed in their folder's navigation, with their tenant, path, order and breadcrumb."""
    return pages.select("file_key", "content").join(
        _navigation_entries(navigation), "file_key"
    )


def build_catalogue(pages: DataFrame) -> DataFrame:
    """Add the searchable title, hint and aliases to the output of ``listed_pages``."""
    fallback_title = strings.title_case(
        F.translate(F.substring_index("path", "/", -1), "-", " ")
    )
    heading = markdown.get_heading_title(
        markdown.extract_first_heading(markdown.body("content"))
    )
    aliases = F.transform(
        markdown.get_yaml_strings("yaml", "aliases"), lambda alias: strings.trim(alias)
    )
    return (
        with_computed(pages, yaml=markdown.extract_front_matter("content"))
        .transform(
            with_computed,
            title=strings.trim(markdown.get_yaml_string("yaml", "title")),
            **{
                key: strings.normalize_whitespace(markdown.get_yaml_string("yaml", key))
                for key in ("llm_hint", "description")
            },
        )
        .select(
            "file_key",
            "organization_id",
            "path",
            "page_order",
            "breadcrumb",
            F.coalesce(strings.first_non_empty("title", heading), fallback_title).alias(
                "title"
            ),
            strings.first_non_empty("llm_hint", "description", default="").alias(
                "hint"
            ),
            F.array_remove(aliases, "").alias("aliases"),
            "content",
        )
    )


def tree_counts(pages: DataFrame, max_depth: int = TREE_DEPTH) -> DataFrame:
    """Count direct pages, descendant pages and child sections for each section of a tenant's navigation tree."""
    depth = F.col("depth")
    page_depth = F.size("breadcrumb")
    return (
        pages.where("organization_id is not null")
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(max_depth))))
        .where(depth <= page_depth)
        .groupBy(
            "organization_id",
            "depth",
            F.array_join(F.slice("breadcrumb", 1, depth), " > ").alias("section_path"),
        )
        .agg(
            F.count_if(page_depth == depth).alias("direct_pages"),
            F.count("*").alias("descendant_pages"),
            F.count_distinct(F.get("breadcrumb", depth)).alias("child_sections"),
        )
    )
