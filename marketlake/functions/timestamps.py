"""Timestamp parsing and calendar keys as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a space or 'T' and a time of day.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Lenient parse to ``timestamp_ntz``: ISO text becomes the time exactly as
    written (no zone shift); anything else, including impossible days such as
    30 February, becomes null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def unparseable(c: str | Column) -> Column:
    """True for non-null text that :func:`parse_timestamp` turns into null."""
    text = _col(c)
    return text.isNotNull() & parse_timestamp(text).isNull()


def date_key(c: str | Column) -> Column:
    """``YYYYMMDD`` integer day key of a date or timestamp; the time of day is discarded."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole calendar days from the day of ``start`` to the day of ``end``."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed elapsed hours, fractional, from ``start`` to ``end``."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)
