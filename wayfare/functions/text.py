"""Column expressions for the free-text fields of the raw tables.

All of them are built from Spark's own string functions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "missing" that loaders and spreadsheets leave in text columns.
# A value equal to one of these, exactly, is read as NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "nan", "NaN", "NULL", "null", "None", "<NA>")

# The Unicode white space that Python's str.strip() removes: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.  Written as a Java regex character class.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: str | Column) -> Column:
    """Normalise one raw text value.

    A value that is exactly a missing token becomes NULL.  Anything else loses
    its surrounding Unicode white space and then every backslash, so ``' NA'``
    becomes ``'NA'`` and a blank value becomes ``''``.
    """
    col = _col(c)
    cleaned = F.translate(strip_unicode_space(col), "\\", "")
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cleaned)


def flatten_keywords(c: str | Column) -> Column:
    """Turn a keyword list written as text into plain comma-separated text.

    Deletes every ``[``, ``]`` and apostrophe and keeps commas and spaces:
    ``"['ab', 'c']"`` gives ``'ab, c'`` and ``'[]'`` gives ``''``.
    """
    return F.translate(_col(c), "[]'", "")


def split_items(c: str | Column, separator_regex: str) -> Column:
    """Split text into its trimmed, non-empty items, keeping order and repeats.

    NULL stays NULL and ``''`` gives an empty array.
    """
    parts = F.split(_col(c), separator_regex)
    trimmed = F.transform(parts, strip_unicode_space)
    return F.filter(trimmed, lambda item: F.length(item) > 0)


def tag_list(c: str | Column) -> Column:
    """Tags are joined by ``|``."""
    return split_items(c, "\\|")


def keyword_list(c: str | Column) -> Column:
    """Flattened keyword text is joined by ``,``."""
    return split_items(c, ",")
