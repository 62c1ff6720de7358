"""Text-to-type parsing for landed answers and feed values.

All parsers are lenient in the sense that unreadable text becomes NULL
instead of failing the job; callers that must report such text compare the
typed result with the original (see the diary parse-reject job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as boolean true / false (after trimming, case-insensitive).
TRUE_TOKENS = ["t", "true", "y", "yes", "on", "1"]
FALSE_TOKENS = ["f", "false", "n", "no", "off", "0"]

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A date with an optional time. What follows is looked at, not taken: a time can carry any zone offset, a bare date only "Z".
_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:(?=Z?\r?\n?\z)|[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?=(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\r?\n?\z)))"
)
_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str) -> Column:
    """Integer from text that is, after trimming, an optional sign and digits."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def token_bool(col: Column | str) -> Column:
    """Boolean from the token lists above; anything else (or NULL) is NULL."""
    t = F.lower(F.trim(_c(col)))
    return F.when(t.isin(TRUE_TOKENS), F.lit(True)).when(t.isin(FALSE_TOKENS), F.lit(False))


def exact_flag(col: Column | str, token: str) -> Column:
    """True only on an exact, case-sensitive match of ``token``; NULL is false."""
    return _c(col).eqNullSafe(F.lit(token))


def lenient_timestamp(col: Column | str) -> Column:
    """``timestamp_ntz`` from ``YYYY-MM-DD HH:MM:SS`` or ISO text with ``T``.

    A trailing zone offset (``Z``, ``+03:00``, ``-0500``) is ignored: the
    wall-clock reading is kept, as the answers were entered locally.
    """
    return F.regexp_extract(F.trim(_c(col)), _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def time_of_day(col: Column | str) -> Column:
    """Time of day normalised to ``HH:MM:SS`` text; NULL unless a valid time."""
    t = F.trim(_c(col))
    ok = t.rlike(_TIME_PATTERN)
    h = F.regexp_extract(t, _TIME_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, _TIME_PATTERN, 2).try_cast("int")
    s = F.coalesce(F.nullif(F.regexp_extract(t, _TIME_PATTERN, 4), F.lit("")).try_cast("int"), F.lit(0))
    valid = ok & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s))


def decimal_text(col: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Decimal from text, rounded half away from zero to ``scale`` places."""
    t = F.trim(_c(col))
    wide = t.try_cast("decimal(38,12)")
    return F.when(t.rlike(_DECIMAL_PATTERN), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))
