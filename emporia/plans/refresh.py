"""Mart refresh: compute all five marts first, then publish them in one commit.

Write modes follow the marts' use: the two daily marts replace their trailing
range and keep older dates, the category mart is appended to and read through its
newest-row-per-category view, and user behaviour and top products are replaced.
A refresh that fails before its commit leaves the previous marts readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators import marts as M
from emporia.plans.warehouse import Warehouse
from emporia.session import at_once

MARTS = ["dm_daily_sales", "dm_category_performance", "dm_user_behavior", "dm_top_products",
         "dm_daily_active_users"]
# Key of each mart whose readers take the newest row per key.
LATEST_VIEW_KEYS = {"dm_category_performance": ["category"], "dm_user_behavior": ["user_id"]}


def stamp(df: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn("refreshed_on", F.lit(run_date)).withColumn(
        "loaded_at", F.lit(run_ts).cast("timestamp"))


def replace_range(old: DataFrame | None, new: DataFrame, date_col: str, start: dt.date) -> DataFrame:
    """Older rows stay; every row dated on or after ``start`` is replaced by ``new``."""
    if old is None:
        return new
    return old.where(F.col(date_col) < F.lit(start)).unionByName(new)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "loaded_at") -> DataFrame:
    """The row with the newest ``order_col`` for each key (planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_mart(wh: Warehouse, mart: str) -> DataFrame:
    """A mart as its readers see it: newest row per key where the mart is appended to."""
    df = wh.read(mart)
    keys = LATEST_VIEW_KEYS.get(mart)
    return latest_per_key(df, keys) if keys else df


def refresh_marts(wh: Warehouse, run_date: dt.date, run_ts: dt.datetime, commit: bool = True,
                  tables: dict[str, DataFrame] | None = None, marts: list[str] = MARTS) -> None:
    """Refresh ``marts`` from the warehouse, or from ``tables`` of the star schema that are not stored there."""
    if tables is None:
        # Read what this run staged, so a refresh can share the commit of the ingest before it.
        names = ("dds_fact_sales", "dds_fact_events", "dds_dim_products", "stg_shop_users")
        tables = {t: wh.read(t, pending=True) for t in names}
    sales, events = tables["dds_fact_sales"], tables["dds_fact_events"]
    products, users = tables["dds_dim_products"], tables["stg_shop_users"]

    def ranged(mart: str, rows: DataFrame, date_col: str) -> None:
        rows = replace_range(wh.read_or_none(mart), stamp(rows, run_date, run_ts), date_col, M.window_start(run_date))
        wh.stage_replace(mart, rows, sort_by=[date_col])

    def whole(mart: str, rows: DataFrame, key: str) -> None:
        wh.stage_replace(mart, stamp(rows, run_date, run_ts), sort_by=[key])

    steps = {
        "dm_daily_sales": lambda m: ranged(m, M.daily_sales(sales, run_date), "sale_date"),
        "dm_category_performance": lambda m: wh.stage_append(
            m, stamp(M.category_performance(sales, products, run_date), run_date, run_ts).sort("category")),
        "dm_user_behavior": lambda m: whole(m, M.user_behavior(events, sales, run_date), "user_id"),
        "dm_top_products": lambda m: whole(m, M.top_products(sales, products, run_date), "rank"),
        "dm_daily_active_users": lambda m: ranged(m, M.daily_active_users(events, users, run_date), "date"),
    }
    at_once(*[lambda m=m: steps[m](m) for m in marts])
    if commit:
        wh.commit()


def mart_counts(wh: Warehouse) -> DataFrame:
    out = None
    for m in MARTS:
        part = read_mart(wh, m).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(m).alias("mart_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
