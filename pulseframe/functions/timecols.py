"""Time arithmetic on timestamp columns at microsecond precision.

All bucketing is done on ``unix_micros`` with integer arithmetic, so results
do not depend on the session time zone and a row exactly on a boundary
starts its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(col_of(c))


def bucket_index(c: str | Column, seconds: float, origin_micros: int = 0) -> Column:
    """floor((t - origin) / width) as a long, exact for any sign."""
    width = int(round(seconds * MICROS_PER_SECOND))
    shifted = micros(c) - F.lit(origin_micros)
    return ((shifted - F.pmod(shifted, F.lit(width))) / F.lit(width)).cast("long")


def bucket_start(c: str | Column, seconds: float) -> Column:
    """Start of the tumbling window [k*width, (k+1)*width) holding t."""
    width = int(round(seconds * MICROS_PER_SECOND))
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def add_micros(c: str | Column, amount: Column | int) -> Column:
    return F.timestamp_micros(micros(c) + amount)


def utc_text(c: str | Column) -> Column:
    """An instant as UTC wall time with six decimals, whatever the session zone is."""
    m = micros(c)
    second = F.pmod(F.floor(m / F.lit(MICROS_PER_SECOND)), F.lit(86_400))
    day = F.date_from_unix_date(F.floor(m / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
    return F.format_string("%s %02d:%02d:%02d.%06d", day.cast("string"), F.floor(second / 3600), F.floor(second / 60) % 60,
                           second % 60, F.pmod(m, F.lit(MICROS_PER_SECOND)))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(1000.0)
