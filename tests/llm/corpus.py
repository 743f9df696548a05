"""Small synthetic corpora, and pure Python reference implementations of shared operator logic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  two",
    " ",
    "É😀 \x00 é",
    "x" * 3000,
]
# Intermediate and output column names used by the operators, added to inputs to test name collisions.
CONFLICTING_COLUMNS = (
    "node",
    "bucket",
    "count",
    "found",
    "wanted",
    "row",
    "document",
    "line_indexes",
    "label",
    "stream",
)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).repartition(3)


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    sources: Sequence | None = None,
):
    """Create a documents DataFrame from ``texts``, defaulting to sequential IDs from 0 and a single source."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add constant columns named after intermediate and output columns, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys(
            (*CONFLICTING_COLUMNS, "odd.name", *output_columns), F.lit("mine")
        )
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the extra columns from ``with_conflicting_columns`` are unchanged and not duplicated."""
    values = {
        value
        for row in df.select(*CONFLICTING_COLUMNS, "`odd.name`").collect()
        for value in row
    }
    return values == {"mine"} and len(set(df.columns)) == len(df.columns)


class TextGenerator(random.Random):
    """Generates random text in which a few words are common and most are rare."""

    def word(self) -> str:
        if self.random() < 0.3:
            return self.choice(["the", "of", "and", "to", "in"])
        return "".join(
            self.choice("bdfgklmnprstv") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def line(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words)).capitalize() + "."

    def prose(self, num_lines: int = 8) -> str:
        return "\n".join(self.line(self.randint(9, 16)) for _ in range(num_lines))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            words[self.randrange(len(words))] = self.word()
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_component_ids(
    items: Sequence, are_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the lowest index in each item's connected component, using an all-pairs comparison."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and are_linked(items[i], items[j]):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def are_similar(one: set, other: set) -> bool:
    return bool(one) and 100 * len(one & other) >= 80 * len(one | other)


def statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
