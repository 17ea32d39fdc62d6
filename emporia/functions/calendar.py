"""Scalar Column helpers: calendar attributes, bands, tiers, keys and sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_ts(id_col: str = "_id") -> Column:
    """Arrival time of a document: its first 8 hex digits are Unix seconds."""
    secs = F.conv(F.substring(F.col(id_col), 1, 8), 16, 10).cast("bigint")
    return F.timestamp_seconds(secs)


def arrival_seconds(id_col: str = "_id") -> Column:
    return F.conv(F.substring(F.col(id_col), 1, 8), 16, 10).cast("bigint")


def arrival_date(id_col: str = "_id") -> Column:
    return F.to_date(arrival_ts(id_col))


def date_sk(date: Column) -> Column:
    """Calendar key yyyyMMdd as an int."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def day_of_week(date: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(date) - 1).cast("int")


def padded_name(date: Column, pattern: str) -> Column:
    """Month or day name blank-padded to 9 characters, as in a fixed-width report."""
    return F.rpad(F.date_format(date, pattern), 9, " ")


def age_group(age: Column) -> Column:
    return (F.when(age < 25, "18-24").when(age < 35, "25-34").when(age < 50, "35-49").otherwise("50+"))


def price_category(price: Column) -> Column:
    return F.when(price < 50, "budget").when(price < 200, "medium").otherwise("premium")


def to_money(c: Column) -> Column:
    """Double to decimal(10,2), rounding half away from zero on the decimal value."""
    return c.cast("decimal(10,2)")


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic 64-bit surrogate key from natural key columns."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def calendar_bounds(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """1 January of last year to 1 January two years ahead of the run date, inclusive."""
    return dt.date(run_date.year - 1, 1, 1), dt.date(run_date.year + 2, 1, 1)


def readable_size(b: Column) -> Column:
    """Bytes with two decimals in the largest unit of B..TiB keeping the number >= 1."""
    units = [("TiB", 1024 ** 4), ("GiB", 1024 ** 3), ("MiB", 1024 ** 2), ("KiB", 1024)]
    x = b.cast("double")
    expr = None
    for name, size in units:
        cond = x >= size
        val = F.format_string(f"%.2f {name}", x / size)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(F.format_string("%.2f B", x))
