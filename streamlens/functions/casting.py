"""Tolerant conversions of raw text to typed values.

ANSI mode makes a plain CAST of bad text fail the job, so every conversion
here is a regex gate plus TRY_CAST: text outside the accepted form gives
NULL and the job goes on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ZONELESS_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ZONELESS_SPACE_OR_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
ZONELESS_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
ZONED_ISO = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def to_int_truncated(col: Column | str) -> Column:
    """Text to INT: a plain integer or decimal number, truncated toward zero.

    Surrounding blanks are ignored. Exponents, thousands separators, commas
    as decimal marks, words and out-of-range values give NULL.
    """
    t = strip_blanks(col)
    whole = F.regexp_replace(t, r"\..*$", "")
    return F.when(t.rlike(PLAIN_NUMBER), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int")))


def _as_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_time(
    col: Column | str,
    zoneless: str | None = ZONELESS_SPACE,
    zoned: bool = False,
    date_only: bool = False,
) -> Column:
    """Text to TIMESTAMP, accepting only the chosen forms; others give NULL.

    zoneless: regex of zoneless forms, read as UTC (None accepts none).
    zoned: also accept ISO-8601 with ``Z`` or an offset.
    date_only: accept ``yyyy-MM-dd`` as midnight UTC.
    Impossible dates (such as February 30) give NULL.
    """
    t = _c(col)
    out = F.lit(None).cast("timestamp")
    if date_only:
        out = F.when(t.rlike(DATE_TEXT), _as_utc(F.concat(t, F.lit(" 00:00:00")))).otherwise(out)
    if zoned:
        out = F.when(t.rlike(ZONED_ISO), t.try_cast("timestamp")).otherwise(out)
    if zoneless:
        out = F.when(t.rlike(zoneless), _as_utc(t)).otherwise(out)
    return out


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as DOUBLE, keeping microseconds."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)
