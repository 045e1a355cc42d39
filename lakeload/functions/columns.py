"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: str | Column) -> Column:
    """'yyyy-MM' month of a date or timestamp, the month partition value."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def cents(amount: str | Column) -> Column:
    """Money as whole cents: amount times 100, rounded half away from zero."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * F.lit(100)).cast("bigint")


def trimmed_upper(c: str | Column) -> Column:
    """Text with leading and trailing blanks removed, upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def blank_to_null(c: Column) -> Column:
    return F.when(F.length(c) == 0, F.lit(None).cast("string")).otherwise(c)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down; null when either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_blank(c: str | Column) -> Column:
    """True for null or only-blank text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.length(F.trim(col)) == 0)
