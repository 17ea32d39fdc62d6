"""Calendar, product (type 1) and user (type 2) dimensions.

Surrogate keys are deterministic hashes of natural keys (``xxhash64(product_id)``,
``xxhash64(user_id, version)``) and ``yyyyMMdd`` for dates, so a key never depends
on load order, partitioning or a sequence service, and a rebuilt table keeps its
keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import calendar as C

# Columns whose change opens a new user version.
TRACKED = ["first_name", "last_name", "email", "phone", "country", "age", "lifetime_value"]
DIM_USER_COLUMNS = ["user_sk", "user_id", "version", *TRACKED[:6], "age_group", "lifetime_value",
                    "valid_from", "valid_to", "is_current"]


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    d = F.col("date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date"))
    return days.select(
        C.date_sk(d).alias("date_sk"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        C.padded_name(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        C.day_of_week(d).alias("day_of_week"), C.padded_name(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), C.day_of_week(d).isin(0, 6).alias("is_weekend"),
    )


def calendar_for(spark: SparkSession, run_date: dt.date) -> DataFrame:
    lo, hi = C.calendar_bounds(run_date)
    return dim_date(spark, lo, hi)


def missing_days(existing: DataFrame | None, days: DataFrame) -> DataFrame:
    """The days that the calendar lacks; it is small whatever the data volume."""
    return days if existing is None else days.join(F.broadcast(existing.select("date")), "date", "left_anti")


def dim_products(staged_products: DataFrame) -> DataFrame:
    """Type 1 product dimension: staged attributes, stable key and price tier."""
    return staged_products.select(
        C.surrogate_key("product_id").alias("product_sk"), "product_id", "name", "category", "price",
        C.price_category(F.col("price")).alias("price_category"))


def _version_row(staged: DataFrame, version: Column, run_date: dt.date) -> DataFrame:
    return staged.select(
        C.surrogate_key(F.col("user_id"), version).alias("user_sk"), "user_id", version.alias("version"),
        *TRACKED[:6], C.age_group(F.col("age")).alias("age_group"), "lifetime_value",
        F.lit(run_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def _differs(a: str, b: str) -> Column:
    out = F.lit(False)
    for c in TRACKED:
        out = out | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return out


def changed_user_versions(existing: DataFrame | None, staged_users: DataFrame, run_date: dt.date,
                          mode: str = "changes") -> DataFrame:
    """The rows that one run adds to the type 2 user dimension, with ``_change``: opened (insert) and closed (update) ones.

    ``existing`` needs to hold the versions of the staged users only. ``mode="changes"`` closes a current version
    only when a tracked column changed (nulls equal nulls) and opens the next one. ``mode="snapshot"`` closes every
    staged user's version and opens another, changed or not.
    """
    if mode not in ("changes", "snapshot"):
        raise ValueError(f"unknown mode {mode!r}")
    staged = staged_users.select("user_id", *TRACKED)
    if existing is None:
        return _version_row(staged, F.lit(1), run_date).withColumn("_change", F.lit("insert"))
    top = existing.groupBy("user_id").agg(F.max_by(F.struct(*DIM_USER_COLUMNS), "version").alias("c"))
    j = staged.alias("s").join(top, "user_id", "left")
    is_current = F.coalesce(F.col("c.is_current"), F.lit(False))
    if mode == "changes":
        j = j.where(~is_current | _differs("s", "c"))
    closed = j.where(is_current).select("c.*").withColumns(
        {"valid_to": F.lit(run_date), "is_current": F.lit(False), "_change": F.lit("update")})
    opened = j.select("user_id", *[F.col(f"s.{c}").alias(c) for c in TRACKED],
                      (F.coalesce(F.col("c.version"), F.lit(0)) + 1).cast("int").alias("next_version"))
    return closed.unionByName(_version_row(opened, F.col("next_version"), run_date).withColumn("_change", F.lit("insert")))


def user_versions_from_states(states: DataFrame) -> DataFrame:
    """Type 2 history from a user's staged state after each run that touched it.

    ``states`` has one row per (user_id, run_date, run_seq) with the tracked columns
    as staged after that run. A version opens at the first state and at every state
    whose tracked columns differ from the previous one; it closes at the next
    version's run. This replays any number of scheduled runs in one pass: one shuffle
    by user and a window ordered by run.
    """
    w = Window.partitionBy("user_id").orderBy("run_seq")
    opens_here = F.lag("run_seq").over(w).isNull()
    for c in TRACKED:
        opens_here = opens_here | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    changed = states.withColumn("_opens", opens_here)
    opens = changed.where("_opens")
    wv = Window.partitionBy("user_id").orderBy("run_seq")
    versions = (opens.withColumn("version", F.row_number().over(wv).cast("int"))
                .withColumn("valid_to", F.lead("run_date").over(wv)))
    return versions.select(
        C.surrogate_key(F.col("user_id"), F.col("version")).alias("user_sk"), "user_id", "version",
        *TRACKED[:6], C.age_group(F.col("age")).alias("age_group"), "lifetime_value",
        F.col("run_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "run_seq")
