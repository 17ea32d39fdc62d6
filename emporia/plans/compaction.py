"""Mart history over a schedule of daily runs, and the nightly compaction.

When marts are refreshed after every daily run, the range-replaced daily marts end
up holding, for each date d, the values computed by the last run whose window
covered d (the latest run on or before d + 30), over the facts loaded by then. The
category mart is appended to at every run: a fact row contributes to every run
from its load date up to its sale date + 30, a fan-out bounded by the window
length. Both follow here from the replayed facts without running the refreshes
one by one. Category and price come from the final product dimension.

Compaction then rewrites each appended mart with only the newest row per key,
range-partitioned and sorted by the key, and publishes it in one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.calendar import to_money
from emporia.functions.ids import pack
from emporia.operators import marts as M
from emporia.plans.refresh import LATEST_VIEW_KEYS, latest_per_key


def deciding_runs(dates: DataFrame, runs: DataFrame, date_col: str, days: int = M.WINDOW_DAYS) -> DataFrame:
    """For each date, the last run whose trailing window covers it.

    Both inputs hold one row per calendar day, so the range join stays small
    whatever the data volume.
    """
    d = dates.select(F.col(date_col).alias("d")).distinct()
    j = d.join(F.broadcast(runs), F.col("run_date") <= F.date_add("d", days))
    return j.groupBy("d").agg(F.max("run_date").alias("decided_by"))


def daily_sales_history(sales: DataFrame, runs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    r = deciding_runs(sales, runs, "sale_date")
    f = sales.join(r, F.col("sale_date") == F.col("d")).where(F.col("load_date") <= F.col("decided_by"))
    return f.groupBy("sale_date").agg(
        F.sum("amount").cast("double").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_order_value"),
        F.max("decided_by").alias("refreshed_on")).withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))


def active_users_history(events: DataFrame, users: DataFrame, runs: DataFrame, run_ts: dt.datetime,
                         week: int = M.WEEK_DAYS) -> DataFrame:
    ud = events.groupBy(pack("user_id"), "event_date").agg(F.min("load_date").alias("load_date"))
    r = deciding_runs(ud, runs, "event_date")
    dau = (ud.join(r, F.col("event_date") == F.col("d")).where(F.col("load_date") <= F.col("decided_by"))
           .groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("dau"),
                                                          F.max("decided_by").alias("refreshed_on")))
    spread = ud.select("user_id", "load_date",
                       F.explode(F.sequence("event_date", F.date_add("event_date", week - 1))).alias("date"))
    wau = (spread.join(r, F.col("date") == F.col("d")).where(F.col("load_date") <= F.col("decided_by"))
           .groupBy("date").agg(F.count_distinct("user_id").alias("wau")))
    new = users.groupBy(F.to_date("first_arrival_at").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    return (dau.join(wau, "date").join(new, "date", "left").select(
        "date", F.col("dau").cast("bigint").alias("dau"), F.col("wau").cast("bigint").alias("wau"),
        (F.col("dau") / F.col("wau")).cast("double").alias("dau_wau_ratio"),
        F.coalesce(F.col("new_users").cast("bigint"), F.lit(0).cast("bigint")).alias("new_users"),
        "refreshed_on").withColumn("loaded_at", F.lit(run_ts).cast("timestamp")))


def product_versions(products: DataFrame) -> DataFrame:
    """Category and price of each product from one daily run to the next that changes them.

    ``products`` are valid rows with the run that reads them in ``_first``; the last arrival of a run counts.
    """
    by_run = products.groupBy("product_id", F.to_date("_first").alias("since")).agg(
        F.max_by(F.struct("category", "price"), "_id").alias("p"))
    following = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    return by_run.select("product_id", "since", following.alias("until"), "p.category",
                         to_money(F.col("p.price")).alias("price"))


def category_history(sales: DataFrame, versions: DataFrame, runs: DataFrame,
                     days: int = M.WINDOW_DAYS) -> DataFrame:
    """The rows every run appends to the category mart, with each product as it was staged at that run."""
    # a line loaded after its sale has left the window is in no run
    seen = sales.where(F.col("load_date") <= F.date_add("sale_date", days))
    f = seen.select("order_id", "product_id", "quantity", "amount", "load_date", F.explode(
        F.sequence("load_date", F.date_add("sale_date", days))).alias("run_date"))
    f = f.join(F.broadcast(runs), "run_date").join(versions, "product_id")
    f = f.where((F.col("run_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("run_date") < F.col("until"))))
    return f.groupBy("run_date", "category").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("amount").cast("double").alias("total_revenue"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
        F.count_distinct("order_id").alias("total_orders")).select(
        "category", "total_units_sold", "total_revenue", "avg_price", "total_orders",
        F.col("run_date").alias("refreshed_on"),
        (F.col("run_date").cast("timestamp") + F.expr("interval 1 day") - F.expr("interval 1 second"))
        .alias("loaded_at"))


def compact(wh, marts=tuple(LATEST_VIEW_KEYS)) -> None:
    """Rewrites appended marts with the newest row per key, sorted by key, in one commit."""
    for m in marts:
        keys = LATEST_VIEW_KEYS[m]
        wh.stage_replace(m, latest_per_key(wh.read(m), keys), sort_by=keys)
    wh.commit()
