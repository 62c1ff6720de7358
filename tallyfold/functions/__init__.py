"""Column-level helpers: money, time zones, and text-to-type parsing."""

from tallyfold.functions.money import local_to_utc, minor_to_major
from tallyfold.functions.parsing import (
    decimal_text,
    lenient_timestamp,
    strict_int,
    time_of_day,
    token_bool,
    exact_flag,
)

__all__ = [
    "decimal_text",
    "exact_flag",
    "lenient_timestamp",
    "local_to_utc",
    "minor_to_major",
    "strict_int",
    "time_of_day",
    "token_bool",
]
