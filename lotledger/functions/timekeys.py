"""Time keys computed from naive (UTC) timestamps without the session time zone.

Ledger times are ``timestamp_ntz`` values read as UTC. Spark's epoch and
interval helpers pass through ``spark.sql.session.timeZone`` (and its daylight
saving gaps), so the helpers here work on the timestamp's own calendar fields:
days since 1970-01-01 plus the time of day. They give the same answer in every
session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)
_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(time: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp."""
    days = F.datediff(time.cast("date"), F.lit(_EPOCH.date())).cast("long")
    minutes_of_day = F.hour(time).cast("long") * F.lit(60) + F.minute(time).cast("long")
    second_micros = (F.date_part(F.lit("SECOND"), time) * F.lit(1_000_000)).cast("long")
    return (days * F.lit(1440) + minutes_of_day) * F.lit(60_000_000) + second_micros


def epoch_seconds(time: Column) -> Column:
    """Whole epoch seconds of a naive timestamp, fractional part floored."""
    us = epoch_micros(time)
    return ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def minute_key(time: Column) -> Column:
    """Epoch seconds of the time floored to the whole minute (a multiple of 60)."""
    us = epoch_micros(time)
    return ((us - F.pmod(us, F.lit(_MICROS_PER_MINUTE))) / F.lit(1_000_000)).cast("long")


def epoch_to_time(seconds: Column) -> Column:
    """Naive UTC timestamp of whole epoch seconds.

    Built from the calendar date and the time of day, because adding seconds to
    a naive timestamp can pass through the session time zone (and its daylight
    saving gaps).
    """
    s = seconds.cast("long")
    days = F.floor(s / F.lit(86400)).cast("long")
    of_day = s - days * F.lit(86400)
    date = F.date_add(F.lit(_EPOCH.date()), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(of_day / F.lit(3600)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / F.lit(60)).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("decimal(8,6)"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    us = epoch_micros(end) - epoch_micros(start)
    return F.when(us >= 0, F.floor(us / F.lit(1_000_000))).otherwise(
        -F.floor(-us / F.lit(1_000_000))
    ).cast("long")
