"""Day arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def plus_one_day(ts: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(1))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Built from the calendar date and the time of day, so no session time
    zone (and no daylight-saving shift) enters the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * F.lit(MICROS_PER_DAY) + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000) + (seconds * 1_000_000).cast("bigint"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (23:00 to 01:00 is 0)."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A zone-less timestamp literal for an ``as_of`` parameter."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, as a double."""
    return epoch_micros(ts) / F.lit(1_000_000.0)
