"""Zone-free date and time expressions.

All club timestamps are wall times (``timestamp_ntz``), so every difference here is
computed without a time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default "now" of the reports and jobs: a fixed wall time, never the machine clock.
DEFAULT_AS_OF = _dt.datetime(2024, 11, 20, 12, 0, 0)


def ts_lit(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal. It goes through text, since a datetime literal would be
    shifted by the time zone of the machine that builds it."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: _dt.date | str) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_datetime(value: _dt.datetime | _dt.date | str) -> _dt.datetime:
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime(value.year, value.month, value.day)


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        return value.date()
    return value


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def whole_millis(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MILLISECOND", _c(start), _c(end))


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Calendar months from ``start`` to ``end``; a month counts once day and time are reached."""
    return F.timestamp_diff("MONTH", _c(start), _c(end))


_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_minutes(col: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 wall time (zone-free, floored); a bucketing key."""
    c = _c(col)
    return F.floor(F.timestamp_diff("SECOND", ts_lit(_EPOCH), c) / F.lit(60)).cast("long")


def day_range(col: Column | str, start: _dt.date, end: _dt.date) -> Column:
    """``col``'s date lies in ``[start, end]``, written as a half-open timestamp range.

    A range on the raw column (not on ``to_date(col)``) reaches the Parquet scan as
    pushed filters and lets row groups be skipped.
    """
    lo = _dt.datetime(start.year, start.month, start.day)
    hi = lo + _dt.timedelta(days=(end - start).days + 1)
    c = _c(col)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def hours_minutes_label(seconds: Column) -> Column:
    """Visit-length label: ``'<h>h <m>m'`` with floored hours and minutes, ``'N/A'`` for zero.

    Hours are floored; the remainder keeps the sign of ``seconds`` (truncating
    remainder), and minutes are floored from it.
    """
    h = F.floor(seconds / F.lit(3600))
    r = seconds % F.lit(3600)
    m = F.floor(r / F.lit(60))
    return (F.when(seconds.isNull(), F.lit(None).cast("string"))
            .when(seconds == 0, F.lit("N/A"))
            .otherwise(F.format_string("%dh %dm", h, m)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
