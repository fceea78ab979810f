"""Deterministic surrogate keys and safe calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_text(c: Column) -> Column:
    """One field as unambiguous text: its byte length, ':', the value; '~' for null.

    The length prefix makes the joined tuple parseable, so no two different
    tuples (null included) serialise to the same text.
    """
    s = c.cast("string")
    return F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("~"))


def surrogate_key(*cols: Column | str) -> Column:
    """Non-negative 60-bit key fixed by the tuple alone: the first 15 hex digits of an MD5.

    Equal tuples (null equal to null) give equal keys in every run and on every
    executor; the key needs no lookup table, so facts compute their dimension
    keys from their own attributes. Collision odds are about n^2 / 2^61, i.e.
    below 1e-6 for a million members.
    """
    parts = [_field_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    digest = F.md5(F.concat_ws(",", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def safe_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three parts, or null when a part is missing or the date does not exist.

    Spark's make_date raises on 30 February under ANSI mode, so the parts are
    range-checked first; the nested conditions keep make_date from ever seeing
    invalid input.
    """
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    first_of_month = F.make_date(y, m, F.lit(1))
    return F.when(
        y.between(1, 9999) & m.between(1, 12),
        F.when(d.between(1, F.dayofmonth(F.last_day(first_of_month))), F.make_date(y, m, d)),
    )


def date_parts_complete(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when none of the three date parts is null."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return y.isNotNull() & m.isNotNull() & d.isNotNull()


def impossible_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when all three parts are present but form no calendar date (30 February, month 13)."""
    return date_parts_complete(year, month, day) & safe_date(year, month, day).isNull()


def required_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of complete parts; null when a part is missing; the task fails on an impossible date."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.when(
        impossible_date(y, m, d),
        F.raise_error(
            F.concat(
                F.lit("impossible incident date: "),
                F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string")),
            )
        ).cast("date"),
    ).otherwise(safe_date(y, m, d))
