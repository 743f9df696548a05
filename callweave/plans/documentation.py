"""Jobs that index and search documentation.

They read the stored pages and navigation files, or the files under ``folder`` if given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators import help_pages, help_search
from callweave.operators.vector_search import extract_search_requests
from callweave.sources.files import load_text_files
from callweave.sources.tables import EVENTS, WORKFLOWS, SnapshotTable
from callweave.sources.warehouse import Warehouse

__all__ = [
    "help_tree_counts",
    "index_help_pages",
    "search_help_pages",
    "split_help_sections",
]

HELP_PAGES = SnapshotTable(
    "help_pages",
    ("file_key",),
    """file_key string, organization_id bigint, path string, page_order int, breadcrumb array<string>,
    title string, hint string, aliases array<string>, content string""",
)
HELP_SECTIONS = SnapshotTable(
    "help_sections",
    ("file_key", "position"),
    "file_key string, position int, title string, slug string, level int, content string",
)
HELP_TOKENS = SnapshotTable(
    "help_page_tokens",
    ("file_key",),
    """organization_id bigint, file_key string, page_order int, path string, title string, breadcrumb string,
    hint string, aliases string, sections array<struct<slug: string, title: string, content: string>>""",
)
HELP_POSTINGS = SnapshotTable(
    "help_postings",
    ("file_key", "term"),
    """organization_id bigint, term string, file_key string, page_order int, points int, page_points int,
    best_section_points int, section_points array<struct<section: int, points: int>>""",
)
HELP_TERMS = SnapshotTable(
    "help_terms",
    ("organization_id", "term"),
    """organization_id bigint, term string, page_count bigint, bound int, levels array<int>,
    leaders array<struct<file_key: string, points: int>>""",
)


def _read_listed_pages(warehouse: Warehouse, folder: str | None) -> DataFrame:
    return help_pages.listed_pages(
        load_text_files(warehouse, "help_page", folder),
        load_text_files(warehouse, "help_nav", folder),
    )


def _write_index(warehouse: Warehouse, pages: DataFrame) -> help_search.SearchIndex:
    """Write the three index tables under one load ID. The terms table is written last and marks the index as complete."""
    load_warehouse = warehouse.for_load()
    tokenized_pages = load_warehouse.replace(
        HELP_TOKENS, help_search.tokenize_pages(pages)
    )
    postings = load_warehouse.replace(
        HELP_POSTINGS, help_search.postings(tokenized_pages)
    )
    return help_search.SearchIndex(
        tokenized_pages,
        postings,
        load_warehouse.replace(HELP_TERMS, help_search.term_statistics(postings)),
    )


def _read_latest_index(warehouse: Warehouse) -> help_search.SearchIndex | None:
    """Return the latest fully written search index, or ``None`` if there is none."""
    load_id = (
        warehouse.loads(HELP_TERMS).agg(F.max("load_id")).first()[0]
        if warehouse.exists(HELP_TERMS)
        else None
    )
    tables = map(warehouse.loads, (HELP_TOKENS, HELP_POSTINGS, HELP_TERMS))
    index_dfs = (
        df.where(F.col("load_id") == load_id).drop("load_id", "withdrawn")
        for df in tables
    )
    return help_search.SearchIndex(*index_dfs) if load_id else None


def index_help_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Index the documentation for search and write the ``help_pages`` and ``help_sections`` tables.

    Only pages listed in the navigation are included, each with the title, hint and aliases from its front
    matter. The search index is written to ``help_page_tokens``, ``help_postings`` and ``help_terms``.
    """
    warehouse = Warehouse(spark, source, target)
    pages = warehouse.replace(
        HELP_PAGES, help_pages.build_catalogue(_read_listed_pages(warehouse, folder))
    )
    warehouse.replace(HELP_SECTIONS, help_pages.sections(pages))
    _write_index(warehouse, pages)
    return pages.drop("content")


def split_help_sections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Split every Markdown page, including unlisted ones, by heading so that answers can link to a specific section."""
    return help_pages.sections(
        load_text_files(Warehouse(spark, source, target), "help_page", folder)
    )


def search_help_pages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
    k: int = help_search.DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` help pages for each query by keyword match, with the best-matching section of each page.

    The index saved under ``target`` is used as is, without reading any pages. If there is no saved index, or
    ``folder`` is given, a temporary index is built for this search.
    """
    warehouse = Warehouse(spark, source, target)
    index = None if folder else _read_latest_index(warehouse)
    index = index or _write_index(
        Warehouse(spark, source),
        help_pages.build_catalogue(_read_listed_pages(warehouse, folder)),
    )
    return help_search.search(
        extract_search_requests(warehouse.read(EVENTS), warehouse.read(WORKFLOWS)),
        index,
        k,
    )


def help_tree_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Count direct pages, descendant pages and submenus for the top three levels of each tenant's navigation tree."""
    return help_pages.tree_counts(
        _read_listed_pages(Warehouse(spark, source, target), folder)
    )
