"""Column expressions shared by several jobs.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text (null stays null)."""
    return F.lower(F.trim(col_of(c)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed days between two timestamps as a fraction, never wrapped."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / 86_400_000_000.0


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / 3_600_000_000.0


def utc_instant(text: str) -> Column:
    """A UTC timestamp literal from ISO text such as '2026-03-30' or
    '2026-03-30 12:00:00'."""
    return F.to_timestamp(F.lit(text))


def md5_hex(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the value's text."""
    return F.md5(col_of(c).cast("string"))


def surrogate_key(*cols: str | Column) -> Column:
    """A deterministic key from several columns: MD5 of their texts joined by
    '-', nulls written as empty text, so equal inputs always get equal keys."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def array_mean(c: str | Column) -> Column:
    """The mean of an array's non-null values; null without any."""
    values = F.filter(col_of(c), lambda x: x.isNotNull())
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values))


def money(c: str | Column) -> Column:
    """A money sum in the exact decimal type of a sum of decimal(14,2)."""
    return col_of(c).cast("decimal(24,2)")
