"""Jobs over a schedule of ingest runs: daily runs per arrival date, or five-minute polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia import schemas
from emporia.jobs.common import RUN_DATE, RUN_TS, UTC, new_warehouse, sources
from emporia.operators import marts as M
from emporia.operators import validation as V
from emporia.operators.corrections import restate_sales
from emporia.plans.change_log import change_log
from emporia.plans.ingest import table_counts
from emporia.plans.replay import DailyRuns, PollRuns, read_rows, replay
from emporia.plans.warehouse import Warehouse
from emporia.session import at_once

# The five-minute polling schedule over the export's arrival period.
POLL_START = dt.datetime(2026, 4, 1, tzinfo=UTC)
POLL_END = dt.datetime(2027, 1, 6, tzinfo=UTC)


def store(spark: SparkSession, tables: dict[str, DataFrame], name: str) -> Warehouse:
    """Writes the replayed tables as one commit of a new warehouse."""
    wh = new_warehouse(spark, name)
    at_once(*[lambda t=t: wh.stage_append(t, tables[t]) for t in schemas.INGEST_TABLES])
    wh.commit()
    return wh


def daily_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    return store(spark, replay(spark, sources(spark, folder), DailyRuns()), name)


def incremental_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse after one insert-only ingest per arrival date, in date order."""
    return table_counts(daily_warehouse(spark, folder, "daily"), schemas.INGEST_TABLES)


def ingest_by_polls(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse after a poll every five minutes that reads only a five-minute lookback."""
    schedule = PollRuns(POLL_START, POLL_END)
    wh = store(spark, replay(spark, sources(spark, folder), schedule), "polls")
    return table_counts(wh, schemas.INGEST_TABLES)


def dim_users_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Full user version history over daily runs, versioning only real changes."""
    wh = daily_warehouse(spark, folder, "scd2")
    return wh.read("dds_dim_users").select(
        "user_id", "version", "first_name", "last_name", "email", "phone", "country", "age", "age_group",
        "lifetime_value", "valid_from", "valid_to", "is_current")


def dim_users_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of a user dimension that closes and reopens every staged user on every run.

    At run D every user staged by D gets a new version, so the versions opened at a
    run equal the users staged by then, and the total is their running sum. The runs
    table has one row per arrival date, so its running sums are computed on a single
    small partition.
    """
    frames = sources(spark, folder)
    schedule = DailyRuns()
    runs = schedule.run_times(spark, {"users": frames["users"]}).select(F.to_date("run_ts").alias("run_date"))
    valid = V.valid_rows(read_rows(frames, schedule)["users"], "users")
    firsts = valid.groupBy("user_id").agg(F.min(F.to_date("_first")).alias("run_date"))
    new_per_run = firsts.groupBy("run_date").agg(F.count(F.lit(1)).alias("new"))
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_run = runs.join(new_per_run, "run_date", "left").withColumn("new", F.coalesce("new", F.lit(0)))
    opened = per_run.withColumn("opened", F.sum("new").over(w).cast("bigint"))
    return opened.select(
        "run_date", "opened", F.col("opened").alias("current_versions"),
        F.sum("opened").over(w).cast("bigint").alias("total_versions"))


def fact_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    wh = daily_warehouse(spark, folder, "fact-incremental")
    return wh.read("dds_fact_sales").select("order_id", "product_id", "user_id", "sale_date", "quantity",
                                            "amount", "load_date")


def stream_late_dimension_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that waited for a late user or product before entering the fact."""
    t = replay(spark, sources(spark, folder), DailyRuns())["dds_fact_sales"]
    return (t.select("order_id", "product_id", F.to_date("staged_run").alias("staged_date"),
                     F.col("load_date").alias("loaded_date"))
            .where(F.col("loaded_date") > F.col("staged_date")))


def user_behavior_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """User behaviour counting only facts tied to each user's still-current version."""
    wh = daily_warehouse(spark, folder, "by-version")
    current = wh.read("dds_dim_users").where(F.coalesce("is_current", F.lit(False))).select("user_sk")
    sales = wh.read("dds_fact_sales").join(current, "user_sk", "left_semi")
    events = wh.read("dds_fact_events").join(current, "user_sk", "left_semi")
    return M.user_behavior(events, sales, RUN_DATE)


def lookback_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that five-minute lookback polling would never read, per collection."""
    frames = sources(spark, folder)
    schedule = PollRuns(POLL_START, POLL_END)
    out = None
    for c in ("users", "products", "orders", "events"):
        read = schedule.assign(frames[c], c).agg(F.count(F.lit(1)).alias("read_rows"))
        total = frames[c].agg(F.count(F.lit(1)).alias("total_rows"))
        part = total.unionByName(read, allowMissingColumns=True).agg(
            F.max("total_rows").cast("bigint").alias("total_rows"),
            F.coalesce(F.max("read_rows"), F.lit(0)).cast("bigint").alias("read_rows"))
        part = part.select(F.lit(f"shop_{c}").alias("collection"), "total_rows", "read_rows",
                           (F.col("total_rows") - F.col("read_rows")).alias("missed_rows"))
        part = part.withColumn("missed_share", F.try_divide(F.col("missed_rows").cast("double"),
                                                            F.col("total_rows").cast("double")))
        out = part if out is None else out.unionByName(part)
    return out


def ingest_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and updated per table and daily run."""
    return change_log(spark, sources(spark, folder))


def restate_corrected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded sales lines that a later order version corrects, after writing the corrected values to the fact."""
    wh = daily_warehouse(spark, folder, "restate")
    return restate_sales(wh, V.valid_rows(sources(spark, folder)["orders"], "orders"), RUN_TS)


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that the mart refresh of each daily run appended to the category mart."""
    from emporia.plans import compaction as K
    frames = sources(spark, folder)
    runs = DailyRuns().run_times(spark, frames).select(F.to_date("run_ts").alias("run_date"))
    versions = K.product_versions(V.valid_rows(read_rows(frames, DailyRuns())["products"], "products"))
    wh = new_warehouse(spark, "category-history")
    wh.stage_append("dm_category_performance", K.category_history(replay(spark, frames, DailyRuns())["dds_fact_sales"], versions, runs))
    wh.commit()
    return wh.read("dm_category_performance").select(
        F.col("refreshed_on").alias("run_date"), "category", "total_units_sold", "total_revenue", "avg_price", "total_orders")


def nightly_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs each followed by a mart refresh, then compaction; rows and live bytes per table."""
    from emporia.plans import compaction as K
    from emporia.plans.refresh import MARTS, stamp
    wh = daily_warehouse(spark, folder, "compaction")
    frames = sources(spark, folder)
    runs = DailyRuns().run_times(spark, frames).select(F.to_date("run_ts").alias("run_date"))
    versions = K.product_versions(V.valid_rows(read_rows(frames, DailyRuns())["products"], "products"))
    last_run = dt.datetime.combine(RUN_DATE, dt.time(23, 59, 59), UTC)
    sales, events = wh.read("dds_fact_sales"), wh.read("dds_fact_events")
    products, users = wh.read("dds_dim_products"), wh.read("stg_shop_users")
    wh.stage_replace("dm_daily_sales", K.daily_sales_history(sales, runs, last_run), sort_by=["sale_date"])
    wh.stage_replace("dm_daily_active_users", K.active_users_history(events, users, runs, last_run),
                     sort_by=["date"])
    wh.stage_append("dm_category_performance", K.category_history(sales, versions, runs))
    wh.stage_replace("dm_user_behavior", stamp(M.user_behavior(events, sales, RUN_DATE), RUN_DATE, last_run),
                     sort_by=["user_id"])
    wh.stage_replace("dm_top_products", stamp(M.top_products(sales, products, RUN_DATE), RUN_DATE, last_run),
                     sort_by=["rank"])
    wh.commit()
    K.compact(wh)
    tables = [*schemas.INGEST_TABLES, *MARTS]
    counts = {r["table_name"]: r["row_count"] for r in table_counts(wh, tables).collect()}
    rows = [(t, int(counts[t]), wh.live_bytes(t)) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, bytes bigint")
