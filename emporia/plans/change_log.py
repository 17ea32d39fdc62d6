"""What each daily ingest run inserted and changed, per warehouse table.

``run_changes`` reads it from the rows that a run's commit appended. ``change_log`` gives the
same figures for a whole schedule of daily runs in one plan: a keyed table changes at every run
whose staged values differ from those of the run before, which a lag over each key's states shows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions.calendar import to_money
from emporia.operators import merge
from emporia.operators import validation as V
from emporia.plans.replay import DailyRuns, calendar_cover, read_rows, replay
from emporia.plans.warehouse import Warehouse


def _counts(rows: DataFrame, table: str) -> DataFrame:
    """Inserted and updated rows per run of ``rows`` (run_date, change); runs without either are left out."""
    per_run = rows.where(F.col("change") != "same").groupBy("run_date").agg(
        F.count_if(F.col("change") == "insert").alias("inserted"), F.count_if(F.col("change") == "update").alias("updated"))
    return per_run.select("run_date", F.lit(table).alias("table_name"), "inserted", "updated")


def run_changes(wh: Warehouse, version: int, run_date: dt.date) -> DataFrame:
    """Inserted and updated rows per table of the run that committed ``version``."""
    return reduce(DataFrame.unionByName, [
        _counts(wh.changes(t, version).select(F.lit(run_date).alias("run_date"), F.col("_change").alias("change")), t)
        for t in schemas.INGEST_TABLES])


def _state_changes(rows: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """For each key and run that read it: whether its values are new, differ from those of its run before, or stay."""
    states = rows.groupBy(*keys, F.to_date("_first").alias("run_date")).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*keys).orderBy("run_date"))
    return states.select("run_date", F.when(before.isNull(), "insert").when(~F.col("now").eqNullSafe(before), "update")
                         .otherwise("same").alias("change"))


def change_log(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Inserted and updated rows per table and daily run over the arrival dates of ``frames``."""
    schedule = DailyRuns()
    read = read_rows(frames, schedule)
    valid = {c: V.valid_rows(df, c) for c, df in read.items()}
    users = valid["users"].withColumn("lifetime_value", to_money(F.col("lifetime_value")))
    products = valid["products"].withColumns({"price": to_money(F.col("price")), "rating": F.col("rating").cast("decimal(3,1)")})
    orders = valid["orders"].withColumn("total_amount", to_money(F.col("total_amount")))
    items = merge.flatten_items(valid["orders"]).withColumns({c: to_money(F.col(c)) for c in ("price", "total")})
    items = schedule.assign(items, "orders")
    tables = replay(spark, frames, schedule)
    versions = tables["dds_dim_users"]
    opened = versions.select(F.col("valid_from").alias("run_date"), F.lit("insert").alias("change"))
    closed = versions.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("run_date"), F.lit("update").alias("change"))
    _, days = calendar_cover(spark, schedule.run_times(spark, frames))

    def once(rows: DataFrame, day: str) -> DataFrame:
        return rows.select(F.to_date(day).alias("run_date"), F.lit("insert").alias("change"))

    found = {
        "stg_shop_users": _state_changes(users, ["user_id"], merge.USER_LATEST, ["_id"]),
        "stg_shop_products": _state_changes(products, ["product_id"], ["name", "category", "price", "stock", "rating"], ["_id"]),
        "stg_shop_orders": _state_changes(orders, ["order_id"], ["total_amount", "status", "payment_method"], ["_id"]),
        "stg_shop_order_items": _state_changes(items, ["order_id", "product_id"], ["quantity", "price", "total"], ["_id", "position"]),
        "stg_shop_events": once(tables["stg_shop_events"], "loaded_at"),
        "dds_dim_date": once(days, "cover_run"),
        "dds_dim_users": opened.unionByName(closed),
        "dds_dim_products": _state_changes(products, ["product_id"], ["name", "category", "price"], ["_id"]),
        "dds_fact_sales": once(tables["dds_fact_sales"], "load_date"),
        "dds_fact_events": once(tables["dds_fact_events"], "load_date"),
        "quarantine": once(tables["quarantine"], "loaded_at"),
    }
    return reduce(DataFrame.unionByName, [_counts(rows, t) for t, rows in found.items()])
