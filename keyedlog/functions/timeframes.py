"""Time bucketing that does not depend on the session time zone.

Windows start at whole multiples of their length since the Unix epoch, so
they are computed on epoch microseconds rather than with calendar functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding timestamp ``c``."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(us / F.lit(step)).cast("long") * F.lit(step))


def add_seconds(c: str | Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(c)) + F.lit(seconds * MICROS_PER_SECOND))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
