"""Money and time-zone column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def minor_to_major(col: Column | str, scale: int = 2, precision: int = 16) -> Column:
    """Integer minor units (cents) to an exact ``decimal(precision, scale)``.

    Division happens in decimal arithmetic, never in floating point.
    """
    c = F.col(col) if isinstance(col, str) else col
    divisor = F.lit(10**scale).cast("decimal(18,0)")
    return (c.cast("decimal(20,0)") / divisor).cast(f"decimal({precision},{scale})")


def local_to_utc(col: Column | str, tz: str = "UTC") -> Column:
    """Read a wall-clock ``timestamp_ntz`` as local time in ``tz``; give UTC wall-clock.

    Ambiguous local times (the repeated autumn hour) and non-existent ones
    (the skipped spring hour) both take the offset in force before the
    transition's later side, i.e. standard time, giving the later instant for
    a repeated hour. This is done by converting ``t + 3h`` (which lies safely
    after any transition) and stepping back, and falling back to the direct
    conversion when that round trip does not land on ``t``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if tz.upper() == "UTC":
        return c
    src, dst = F.lit(tz), F.lit("UTC")
    shift = F.expr("INTERVAL 3 HOURS")
    later = F.convert_timezone(src, dst, c + shift) - shift
    back = F.convert_timezone(dst, src, later)
    # Otherwise (no ambiguity, or the skipped spring hour, which the direct
    # conversion already reads with the pre-change standard offset).
    direct = F.convert_timezone(src, dst, c)
    return F.when(back == c, later).otherwise(direct)


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal that means the same wall-clock time in every session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds_to_ntz(col: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_start(col: Column | str) -> Column:
    """The first moment of a timestamp's month, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month").cast("timestamp_ntz")
