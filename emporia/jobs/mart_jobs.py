"""Mart maintenance jobs: two successive refreshes, sketches and table sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions.calendar import readable_size
from emporia.jobs.common import RUN_DATE, RUN_TS, UTC, loaded_warehouse, new_warehouse, refreshed_warehouse, sources
from emporia.operators import marts as M
from emporia.plans.ingest import ingest
from emporia.plans.refresh import MARTS, latest_per_key, replace_range, stamp
from emporia.sources.readers import arrived_by

# The first of two refreshes sees the rows that arrived by this time.
FIRST_CUTOFF = dt.datetime(2026, 12, 15, 23, 59, 59, tzinfo=UTC)
FIRST_RUN_DATE = dt.date(2026, 12, 15)
FIRST_RUN_TS = dt.datetime(2026, 12, 16, tzinfo=UTC)


def _two_loads(spark: SparkSession, folder: str):
    """Warehouses of the rows arrived by the first cutoff, and of all rows."""
    frames = sources(spark, folder)
    early = {c: arrived_by(df, FIRST_CUTOFF) for c, df in frames.items()}
    wh1 = new_warehouse(spark, "refresh-1")
    ingest(wh1, early, FIRST_RUN_TS, FIRST_RUN_DATE)
    wh2 = new_warehouse(spark, "refresh-2")
    ingest(wh2, frames, RUN_TS, RUN_DATE)
    return wh1, wh2


def daily_sales_range_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The daily sales mart after two refreshes; the second replaces its trailing range."""
    wh1, wh2 = _two_loads(spark, folder)
    marts = new_warehouse(spark, "range-replace")
    first = stamp(M.daily_sales(wh1.read("dds_fact_sales"), FIRST_RUN_DATE), FIRST_RUN_DATE, FIRST_RUN_TS)
    marts.replace("dm_daily_sales", first, sort_by=["sale_date"])
    second = stamp(M.daily_sales(wh2.read("dds_fact_sales"), RUN_DATE), RUN_DATE, RUN_TS)
    marts.replace("dm_daily_sales", replace_range(marts.read("dm_daily_sales"), second, "sale_date",
                                                  M.window_start(RUN_DATE)), sort_by=["sale_date"])
    return marts.read("dm_daily_sales").select("sale_date", "total_revenue", "total_orders", "unique_customers",
                                               "avg_order_value", "refreshed_on")


def category_latest_view(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only category mart read through its newest-row-per-category view."""
    wh1, wh2 = _two_loads(spark, folder)
    marts = new_warehouse(spark, "category-view")
    for wh, run_date, run_ts in ((wh1, FIRST_RUN_DATE, FIRST_RUN_TS), (wh2, RUN_DATE, RUN_TS)):
        rows = M.category_performance(wh.read("dds_fact_sales"), wh.read("dds_dim_products"), run_date)
        marts.stage_append("dm_category_performance", stamp(rows, run_date, run_ts))
        marts.commit()
    return latest_per_key(marts.read("dm_category_performance"), ["category"]).select(
        "category", "total_units_sold", "total_revenue", "avg_price", "total_orders", "refreshed_on")


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "approx-dau")
    return M.approx_active_users(wh.read("dds_fact_events"), RUN_DATE)


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Live bytes of every warehouse table after an ingest and a mart refresh."""
    wh = refreshed_warehouse(spark, folder, "sizes")
    rows = [(t, wh.live_bytes(t)) for t in [*schemas.INGEST_TABLES, *MARTS]]
    df = spark.createDataFrame(rows, "table_name string, bytes bigint")
    return df.withColumn("readable", readable_size(F.col("bytes")))
