"""Unicode-aware string cleaning. Spark's built-in ``trim`` and ``\\s`` only handle ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callweave.functions.columns import ColumnOrName, to_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
VISIBLE_CHARACTERS = 4


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim ``text`` and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def words(text: ColumnOrName) -> Column:
    """Split ``text`` into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), 0)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return null_to_empty(trim(text)) == ""


def first_non_empty(*texts: ColumnOrName, default: str | None = None) -> Column:
    """Return the first of ``texts`` that is neither null nor empty, falling back to ``default``."""
    return F.coalesce(*(F.nullif(text, F.lit("")) for text in texts), F.lit(default))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each run of letters, e.g. ``nick_name`` becomes ``Nick_Name``."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def mask(secret: ColumnOrName, visible: int = VISIBLE_CHARACTERS) -> Column:
    """Mask all but the last ``visible`` characters with '*'. Secrets of that length or shorter are fully masked."""
    length = F.length(secret)
    suffix_length = F.when(length > visible, visible).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - suffix_length),
        F.right(to_column(secret), suffix_length),
    )
