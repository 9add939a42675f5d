"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays JVM-side and inside
whole-stage code generation.  Timestamps are ``TIMESTAMP_NTZ``; no expression
here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from transferwatch.schema import EPSILON

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# A delivered event time: YYYY-MM-DD, 'T' or one space, HH:MM:SS with hours
# 00-23, an optional fraction of 1 to 6 digits, and nothing else.
EVENT_TIME_PATTERN = (
    r"\A(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive datetime, exact to the microsecond.

    Built from text so that neither the Python nor the session time zone can
    shift it; Catalyst folds it, so filters on it reach the Parquet scan.
    """
    if value.tzinfo is not None:
        raise ValueError("expected a naive datetime for a TIMESTAMP_NTZ literal")
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``TIMESTAMP_NTZ`` column.

    The difference of two such timestamps ignores the session time zone, unlike ``timestamp_diff``.
    """
    seconds = (_col(ts) - F.expr(_EPOCH)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def hour_start(ts: Column | str) -> Column:
    """The start of the timestamp's hour, whatever the session time zone."""
    t = _col(ts)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), zero, zero)


def month_start(ts: Column | str) -> Column:
    """The start of the timestamp's month, whatever the session time zone."""
    return F.trunc(F.to_date(_col(ts)), "MM").cast("timestamp_ntz")


def z_score(amount: Column, count: Column, mean: Column, std: Column) -> Column:
    """How many (profile) standard deviations the amount lies from the profile mean.

    0 when the profile is empty.  A profile with a single row has std 0, so the
    score is ``(amount - mean) * 1e6``; it is deliberately not clipped.
    """
    return F.when(count > 0, (amount - mean) / (std + F.lit(EPSILON))).otherwise(F.lit(0.0))


def amount_ratio(amount: Column, count: Column, mean: Column) -> Column:
    """Amount relative to the profile mean; 0 for an empty profile or a zero denominator."""
    denominator = mean + F.lit(EPSILON)
    return F.when((count > 0) & (denominator != 0), amount / denominator).otherwise(F.lit(0.0))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Hour (0-23), weekday (Monday 0 .. Sunday 6), month (1-12) and weekend flag."""
    t = _col(ts)
    weekday = F.weekday(t)
    return {
        "hour": F.hour(t).cast("int"),
        "dayofweek": weekday.cast("int"),
        "month": F.month(t).cast("int"),
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0).cast("int"),
    }


def parse_event_time_text(text: Column | str) -> Column:
    """Parse delivered event-time text into ``TIMESTAMP_NTZ``; null when it is not valid.

    Valid text is a real calendar date-time matching ``EVENT_TIME_PATTERN``.  The
    fraction is a decimal part of a second ('.5' is 500000 microseconds).  Dates
    such as February 30 are rejected by ``try_make_timestamp_ntz``.
    """
    t = _col(text)
    ok = t.rlike(EVENT_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, EVENT_TIME_PATTERN, i)

    fraction = part(7)
    seconds = F.concat(part(6), F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
    return F.when(t.isNotNull() & ok, parsed).otherwise(F.lit(None).cast("timestamp_ntz"))
