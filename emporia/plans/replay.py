"""Replay a schedule of ingest runs as one plan.

A scheduler runs the ingest once per arrival day (or every five minutes, reading
a lookback). Running those N jobs one after another rewrites every staging table N
times. Here each source row instead carries the first and last run that reads it,
and the warehouse left by the last run follows from per-key aggregates ordered by
``(run, _id)``:

* staging keeps, per key, the first values by (first run, ``_id``) and the latest
  values by (last run, ``_id``), exactly what N successive merges leave;
* a user version opens at every run whose staged values differ from the previous
  run's (a lag window over each user's per-run states);
* a fact line is loaded, insert-only, at the first run where its line, order, user
  and product are all staged and its date is in the calendar, with the values and
  the user version current at that run.

Each step is a grouped aggregate or an equi-join, so the whole replay costs a few
shuffles by key whatever the number of runs. ``emporia.plans.ingest.ingest`` is the
step-by-step counterpart; tests check that both leave the same warehouse.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions import calendar as C
from emporia.functions.calendar import arrival_seconds, arrival_ts, surrogate_key, to_money
from emporia.operators import dimensions as dims
from emporia.operators import merge
from emporia.operators import validation as V
from emporia.plans.ingest import COLLECTIONS

POLL_SECONDS = 300


@dataclass(frozen=True)
class DailyRuns:
    """One run per UTC arrival date, at the end of that date."""

    def assign(self, df: DataFrame, collection: str) -> DataFrame:
        end_of_day = F.timestamp_seconds(
            F.unix_timestamp(F.date_add(F.to_date(arrival_ts()), 1).cast("timestamp")) - 1)
        return df.withColumn("_first", end_of_day).withColumn("_last", end_of_day)

    def run_times(self, spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
        ids = None
        for c in (c for c in COLLECTIONS if c in frames):
            part = frames[c].select("_id")
            ids = part if ids is None else ids.unionByName(part)
        return self.assign(ids, "users").select(F.col("_first").alias("run_ts")).distinct()


@dataclass(frozen=True)
class PollRuns:
    """A poll every ``every`` seconds from ``start`` to ``end`` inclusive.

    A poll at P reads rows that arrived by P whose business time is at least
    P - lookback, with no upper bound and no stored cursor.
    """

    start: dt.datetime
    end: dt.datetime
    every: int = POLL_SECONDS
    lookback: int = POLL_SECONDS

    def assign(self, df: DataFrame, collection: str) -> DataFrame:
        """Adds the first and last poll reading each row; drops rows no poll reads."""
        t0, t1, step = int(self.start.timestamp()), int(self.end.timestamp()), self.every
        arr = arrival_seconds()
        ft = F.col(schemas.BUSINESS_TIME[collection]).cast("double")
        # Polls are the grid points t0 + k*step; first: the earliest at or after arrival.
        k_first = F.greatest(F.ceil((arr - t0) / step), F.lit(0))
        k_last = F.least(F.floor((ft + self.lookback - t0) / step), F.lit((t1 - t0) // step))
        first = F.lit(t0) + k_first * step
        last = F.lit(t0) + k_last * step
        out = df.withColumn("_k_first", k_first).withColumn("_k_last", k_last)
        # ``least`` skips nulls, so a row without a business time needs its own test
        out = out.where(ft.isNotNull() & (F.col("_k_first") <= F.col("_k_last")))
        return (out.withColumn("_first", F.timestamp_seconds(first)).withColumn("_last", F.timestamp_seconds(last))
                .drop("_k_first", "_k_last"))

    def polls_of(self, df: DataFrame) -> DataFrame:
        """One row per (row, poll that reads it)."""
        return df.withColumn("_run", F.explode(F.sequence("_first", "_last", F.expr(
            f"make_dt_interval(0, 0, 0, {self.every})"))))

    def run_times(self, spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
        t0, t1 = int(self.start.timestamp()), int(self.end.timestamp())
        return spark.range(t0, t1 + 1, self.every).select(F.timestamp_seconds("id").alias("run_ts"))


def _run_date(c: str) -> Column:
    return F.to_date(F.col(c))


def read_rows(frames: dict[str, DataFrame], schedule) -> dict[str, DataFrame]:
    """The rows some run reads, each with its first and last run."""
    return {c: schedule.assign(frames[c], c) for c in COLLECTIONS}


def calendar_cover(spark: SparkSession, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The final calendar and, per date, the first run whose calendar includes it.

    A run dated in year Y adds 1 January Y-1 .. 1 January Y+2. Runs are grouped by
    year first, so the expansion is a few years of days whatever the number of runs.
    """
    by_year = runs.groupBy(F.year("run_ts").alias("y")).agg(F.min("run_ts").alias("first_run"))
    days = by_year.select("first_run", F.explode(F.sequence(
        F.make_date(F.col("y") - 1, F.lit(1), F.lit(1)), F.make_date(F.col("y") + 2, F.lit(1), F.lit(1)),
        F.expr("interval 1 day"))).alias("date"))
    cover = days.groupBy("date").agg(F.min("first_run").alias("cover_run"))
    d = F.col("date")
    cal = cover.select(
        C.date_sk(d).alias("date_sk"), d, F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), C.padded_name(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        C.day_of_week(d).alias("day_of_week"), C.padded_name(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"), C.day_of_week(d).isin(0, 6).alias("is_weekend"))
    return cal, cover


def replay(spark: SparkSession, frames: dict[str, DataFrame], schedule) -> dict[str, DataFrame]:
    """The warehouse tables left by running ``ingest`` once per run of ``schedule``."""
    rows = read_rows(frames, schedule)
    valid = {c: V.valid_rows(rows[c], c) for c in COLLECTIONS}
    order = ["_last", "_id"]
    first_order = ["_first", "_id"]
    kw = {"first_order": first_order, "loaded_at": F.col("_last")}
    out: dict[str, DataFrame] = {}

    q = None
    for c in COLLECTIONS:
        part = V.rejected(rows[c], c, "_last")
        q = part if q is None else q.unionByName(part)
    out["quarantine"] = q.withColumn("loaded_at", F.col("_last")).drop("_last")

    users = merge.stage_users(valid["users"], None, None, order=order, **kw)
    products = merge.stage_products(valid["products"], None, None, order=order, **kw)
    orders = merge.stage_orders(valid["orders"], None, None, order=order, **kw)
    out["stg_shop_users"], out["stg_shop_products"], out["stg_shop_orders"] = users, products, orders

    occ = (valid["orders"].select("_id", "order_id", "_first", "_last", F.posexplode("items").alias("position", "it"))
           .select("_id", "order_id", "_first", "_last", "position", "it.product_id",
                   "it.quantity", to_money(F.col("it.price")).alias("price"),
                   to_money(F.col("it.total")).alias("total")))
    items = occ.groupBy("order_id", "product_id").agg(
        F.max_by(F.struct("quantity", "price", "total", F.col("_last").alias("loaded_at")),
                 F.struct("_last", "_id", "position")).alias("v"),
        F.min("_first").alias("line_first"))
    out["stg_shop_order_items"] = items.select("order_id", "product_id", "v.quantity", "v.price", "v.total",
                                               "v.loaded_at")

    ev_cols = [c for c in merge.EVENT_COLUMNS if c != "event_id"]
    events = merge.first_rows(valid["events"].select("event_id", *ev_cols, "_first", "_id"), "event_id", ["_first", "_id"])
    out["stg_shop_events"] = events.select("event_id", *ev_cols, F.col("_first").alias("loaded_at"))

    runs = schedule.run_times(spark, frames)
    calendar, cover = calendar_cover(spark, runs)
    out["dds_dim_date"] = calendar
    out["dds_dim_products"] = dims.dim_products(products)

    # User versions from the staged state after each run that read the user.
    vu = valid["users"].withColumn("lifetime_value", to_money(F.col("lifetime_value")))
    if isinstance(schedule, PollRuns):
        vu = schedule.polls_of(vu)
    else:
        vu = vu.withColumn("_run", F.col("_first"))
    states = vu.groupBy("user_id", "_run").agg(
        F.max_by(F.struct(*dims.TRACKED), "_id").alias("s")).select(
        "user_id", F.col("_run").alias("run_seq"), _run_date("_run").alias("run_date"),
        *[F.col(f"s.{c}").alias(c) for c in dims.TRACKED])
    versions = dims.user_versions_from_states(states)
    out["dds_dim_users"] = versions.drop("run_seq")

    # a user has one entry per version, which are few
    history = versions.groupBy("user_id").agg(
        F.min("run_seq").alias("user_first"), F.collect_list(F.struct("run_seq", "user_sk")).alias("versions"))
    product_first = valid["products"].groupBy("product_id").agg(F.min("_first").alias("product_first"))
    cov = F.broadcast(cover)

    # Sales lines: loaded at the first run where everything they need is known.
    heads = orders.select("order_id", "user_id", F.to_date("created_at").alias("sale_date"))
    lines = (items.select("order_id", "product_id", "line_first").join(heads, "order_id")
             .join(history, "user_id").join(product_first, "product_id")
             .join(cov.withColumnRenamed("date", "sale_date"), "sale_date")
             .withColumn("load_run", F.greatest("line_first", "user_first", "product_first", "cover_run"))
             .withColumn("user_sk", _version_at("load_run")).drop("versions"))
    at_load = (occ.join(lines.select("order_id", "product_id", "load_run"), ["order_id", "product_id"])
               .where(F.col("_first") <= F.col("load_run"))
               .groupBy("order_id", "product_id")
               .agg(F.max_by(F.struct("quantity", "total"),
                             F.struct(F.least("_last", "load_run"), "_id", "position")).alias("v")))
    sales = lines.join(at_load, ["order_id", "product_id"])
    out["dds_fact_sales"] = sales.select(
        surrogate_key("order_id", "product_id").alias("sale_sk"), "user_sk",
        surrogate_key("product_id").alias("product_sk"), "order_id", "product_id", "user_id", "sale_date",
        F.col("v.quantity").alias("quantity"), F.col("v.total").alias("amount"),
        _run_date("load_run").alias("load_date"), F.col("load_run").alias("loaded_at"),
        F.date_format("sale_date", "yyyyMMdd").cast("int").alias("date_sk"),
        F.col("line_first").alias("staged_run"))

    ev = (events.withColumn("event_date", F.to_date("timestamp"))
          .join(cov.withColumnRenamed("date", "event_date"), "event_date")
          .join(history, "user_id")
          .withColumn("load_run", F.greatest("_first", "user_first", "cover_run"))
          .withColumn("user_sk", _version_at("load_run")))
    out["dds_fact_events"] = ev.select(
        surrogate_key("event_id").alias("event_sk"), "user_sk", "event_id", "user_id", "event_date",
        "event_type", "session_id", "page", "device", "browser", "referrer",
        _run_date("load_run").alias("load_date"), F.col("load_run").alias("loaded_at"),
        F.date_format("event_date", "yyyyMMdd").cast("int").alias("date_sk"))
    return out


def _version_at(run: str) -> Column:
    """The user_sk of the newest of a user's ``versions`` that was open at the run."""
    return F.array_max(F.filter("versions", lambda v: v["run_seq"] <= F.col(run)))["user_sk"]
