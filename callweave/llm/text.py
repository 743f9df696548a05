"""Column expressions for normalizing, splitting and fingerprinting text.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, to_column, fill_null


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make ``text`` safe to pass to Python: null becomes empty and invalid UTF-8 becomes the replacement character."""
    return F.make_valid_utf8(fill_null(text, ""))


def replace_ascii_whitespace(text: ColumnOrName) -> Column:
    """Replace each ASCII whitespace character in ``text`` with a space. Null is treated as empty."""
    result = fill_null(text, "")
    for character in "\t\n\v\f\r":
        result = F.replace(result, F.lit(character), F.lit(" "))
    return result


def lines(text: ColumnOrName) -> Column:
    """Split ``text`` into lines. Joining them with line feeds restores the original."""
    return F.split(text, "\n")


def has_word(text: ColumnOrName) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    # Fast path: the comparison resolves almost all inputs on the first byte, without decoding them for the regex.
    return (to_column(text) >= "!") | to_column(text).rlike(r"[^\x20\x09-\x0D]")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only the ASCII letters A to Z in ``text``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: ColumnOrName) -> dict[str, Column]:
    """Return two independent hashes of ``text``. At 96 bits, collisions are unlikely even among a trillion texts."""
    return {"print_high": F.xxhash64(text), "print_low": F.hash(text)}


FINGERPRINT_COLUMNS = ["print_high", "print_low"]
