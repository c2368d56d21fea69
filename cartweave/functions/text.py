"""Column helpers for whitespace handling, tokenisation and missing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"

# Whitespace in dump files: Unicode White_Space plus the four ASCII separator control characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    return F.regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def tokens(text: Column | str) -> Column:
    """Split text into tokens on whitespace. Blank text returns an empty array."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def has_text(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def fill_missing(text: Column | str) -> Column:
    """Replace null or empty text with the ``MISSING`` placeholder."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(MISSING))


def missing_to_null(text: Column | str) -> Column:
    """Replace empty text and the ``MISSING`` placeholder with null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(~column.isin("", MISSING), column)


def chart_label(title: Column | str, group: Column | str) -> Column:
    """Format a product label as ``Title (Group)``."""
    return F.concat(title, F.lit(" ("), fill_missing(group), F.lit(")"))
