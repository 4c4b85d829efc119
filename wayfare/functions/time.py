"""Epoch-second helpers that do not depend on the session time zone.

Each builds a TIMESTAMP_NTZ holding the UTC wall clock of the instant and
converts it to the wall clock of an explicit IANA zone, so the result is the
same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock(seconds: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The wall-clock time in ``zone`` of the instant ``seconds`` after the epoch."""
    utc_wall = F.timestamp_add("SECOND", _col(seconds), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def format_epoch(seconds: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Render epoch seconds as ``yyyyMMdd HH:mm:ss`` local time in ``zone``."""
    return F.date_format(local_wall_clock(seconds, zone), "yyyyMMdd HH:mm:ss")


def local_date(seconds: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """The calendar date in ``zone`` on which the instant falls."""
    return F.to_date(local_wall_clock(seconds, zone))
