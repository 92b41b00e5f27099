"""Column expressions used across the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def tens(c: Column) -> Column:
    """Round to the nearest multiple of ten, halves away from zero, as a long."""
    return F.round(c.cast("long"), -1).cast("long")


def age_bin(age: Column) -> Column:
    """Ten-year age band label such as '50-60'.

    The band is offset from its label: '50-60' holds ages 46 to 55, because
    the bounds are tens(age - 1) and tens(age + 9). NULL age gives NULL.
    """
    return F.concat(tens(age - 1).cast("string"), F.lit("-"), tens(age + 9).cast("string"))


def stay_bin(stay: Column) -> Column:
    """Length-of-stay bin: tens(stay - 3) + 5, so bin 15 holds 8 to 17 minutes."""
    return tens(stay - 3) + 5


def minute_boundaries(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed from start to end (09:00:59 to 09:01:00 is 1).

    Taken from the fields of wall-clock times, so that no time zone or change
    of clocks has a say in it.
    """
    def minute_of_day(c: Column) -> Column:
        return F.hour(c) * 60 + F.minute(c)

    return F.date_diff(end, start).cast("long") * 1440 + minute_of_day(end) - minute_of_day(start)


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock time as a literal that doesn't depend on the machine's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A repeatable 60-bit hash of the seed and the values, joined by '|'.

    The first 15 hex digits of the MD5 of the joined string, read as an
    integer, so the same draw can be reproduced in any engine with MD5.
    """
    parts = [F.lit(str(seed))] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("long")


HASH_BITS = 60


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL where den is 0 (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
