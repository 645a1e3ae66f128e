"""Parsing of the raw text values the results API delivers.

All functions return Spark ``Column`` expressions built from regular expressions
and ``try_cast``, so they stay inside whole-stage code generation and never raise
on bad input (the session may run in ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Unsigned number text, used for the seconds part of a clock duration.
UNSIGNED_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Optionally signed integer, used for the hour and minute parts.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+$"
# Calendar date text in ISO order.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Race statuses that mean the car did not finish (matched case-insensitively).
DNF_PATTERN = "retired|accident|disqualified|dnf"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def number_text(c) -> Column:
    """Text -> double when it is decimal number text after trimming, else null.

    Empty text, letters, ``\\N``, ``nan`` and ``inf`` are null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number(c, dtype: str = "int") -> Column:
    """Text -> integer when it is number text with a whole value, else null."""
    v = number_text(c)
    return F.when(v == F.floor(v), v.try_cast(dtype))


def duration_seconds(c) -> Column:
    """Duration text -> seconds.

    Trims white space and drops one leading ``+``, then splits on ``:``.  One part
    is number text; ``m:s`` gives ``m*60+s`` and ``h:m:s`` gives ``h*3600+m*60+s``
    where ``h`` and ``m`` are optionally signed integers and ``s`` is unsigned
    number text.  Every other shape is null.
    """
    t = F.regexp_replace(strip_ws(c), r"^\+", "")
    parts = F.split(t, ":")
    n = F.size(parts)

    def part(i: int) -> Column:
        return strip_ws(F.get(parts, i))

    def int_part(i: int) -> Column:
        p = part(i)
        return F.when(p.rlike(SIGNED_INT_PATTERN), p.try_cast("double"))

    def sec_part(i: int) -> Column:
        p = part(i)
        return F.when(p.rlike(UNSIGNED_NUMBER_PATTERN), p.try_cast("double"))

    one = F.when(part(0).rlike(NUMBER_PATTERN), part(0).try_cast("double"))
    return (
        F.when(c_is_null(c), F.lit(None).cast("double"))
        .when(n == 1, one)
        .when(n == 2, int_part(0) * 60 + sec_part(1))
        .when(n == 3, int_part(0) * 3600 + int_part(1) * 60 + sec_part(2))
    )


def c_is_null(c) -> Column:
    return _col(c).isNull()


def iso_date(c) -> Column:
    """``yyyy-mm-dd`` text -> date; other text or impossible dates are null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def is_classified(position_text) -> Column:
    """1 when the classification text is all ASCII digits, else 0 (null gives 0)."""
    return F.when(_col(position_text).rlike(r"^[0-9]+$"), 1).otherwise(0)


def is_dnf(status, pattern: str = DNF_PATTERN) -> Column:
    """1 when the status mentions a retirement, accident, disqualification or DNF."""
    return F.when(F.lower(_col(status)).rlike(pattern), 1).otherwise(0)


def ms_to_seconds(c) -> Column:
    """Whole milliseconds -> fractional seconds."""
    return _col(c).cast("double") / 1000.0


def nan_to_null(c) -> Column:
    """NaN -> null, so that it cannot poison ``avg`` or ``max``."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def event_date_text(c) -> Column:
    """Render an event timestamp as ``yyyy-MM-dd HH:mm:ss``; missing gives ``''``."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
