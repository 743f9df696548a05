"""RFC 4180 parsing and formatting for CSV files with differing headers.

Spark's CSV reader requires one schema for all files and skips empty lines, which would shift the row
numbers shown to tenants. Its writer likewise uses the same header for all files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions import strings
from callweave.functions.columns import ColumnOrName

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# A quote is special only at the start of a cell, and an unclosed one runs to the end of the file.
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?!\z)({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_records(content: ColumnOrName) -> Column:
    """Split file content into raw records. Empty lines are kept, and quoted line breaks do not end a record."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def extract_first_record(content: ColumnOrName) -> Column:
    """Extract the first record of a file without parsing the rest."""
    return F.regexp_extract(content, _RECORD, 1)


def has_second_record(content: ColumnOrName) -> Column:
    """Check whether any content follows the first record of a file."""
    return F.octet_length(F.regexp_extract(content, _RECORD, 0)) < F.octet_length(
        content
    )


def _unquote_cell(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    after_quote = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, after_quote)).otherwise(
        cell
    )


def cells(record: ColumnOrName) -> Column:
    """Parse a record into an array of cells. An empty line yields an empty array."""
    delimited = strings.null_to_empty(
        F.concat(F.lit(","), strings.first_non_empty(record))
    )
    return F.transform(
        F.regexp_extract_all(delimited, F.lit(rf"\G,({_CELL})"), 1), _unquote_cell
    )


def _encoded(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(
        strings.null_to_empty(cell)
    )


def line(record_cells: ColumnOrName) -> Column:
    """Format an array of strings as a CRLF-terminated record, writing nulls as empty cells."""
    return F.concat(
        F.array_join(F.transform(record_cells, _encoded), ","), F.lit("\r\n")
    )
