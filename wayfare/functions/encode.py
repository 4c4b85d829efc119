"""Scalar encodings of profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A birth decade is written as two digits and the character 后 ("after"):
# 80后 is someone born in the 1980s.
_DECADE = "^([0-9]+)后$"


def parse_age(c: str | Column) -> Column:
    """Birth decade as an integer: ``80后`` → 80, ``00后`` → 0, NULL → -1.

    Any other non-NULL value fails the job rather than being silently guessed.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(col, _DECADE, 1)
    return (
        F.when(col.isNull(), F.lit(-1))
        .when(digits != "", digits.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable birth decade: "), col)).cast("int"))
    )
