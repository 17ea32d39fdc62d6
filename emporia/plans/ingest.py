"""One ingest run: validate a batch, quarantine rejects, merge staging, build the star.

``ingest`` works against whatever the warehouse already holds, so the same code
serves a first load, a scheduled daily run and a streaming micro-batch. What a run reads
and writes follows its batch: each step stores the rows that the batch changes, looks up
only the keys that it names, and hands those rows on to the next step. No table is
rewritten, and of a large table only matching rows are shuffled. Nothing is visible until
the single commit at the end, so a run that fails part-way can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia import schemas
from emporia.operators import dimensions as dims
from emporia.operators import facts
from emporia.operators import merge
from emporia.operators import validation as V
from emporia.plans.warehouse import Warehouse
from emporia.session import at_once

COLLECTIONS = ("users", "products", "orders", "events")


def quarantine_rows(frames: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """One row per rejected input row, with its failed fields."""
    out = None
    for c in COLLECTIONS:
        part = V.rejected(frames[c], c)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))


def append_new(wh: Warehouse, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Appends the rows whose keys the table lacks; returns those rows."""
    if wh.exists(table):
        rows = wh.keep(rows)
        rows = merge.absent_rows(rows, wh.read(table), keys, wh.keep)
    wh.stage_append(table, rows)
    return wh.staged(table)


def append_events(wh: Warehouse, valid_events: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stages the first arrival of each event id that the warehouse lacks; returns those rows."""
    known = {"known": wh.read("stg_shop_events"), "keep": wh.keep} if wh.exists("stg_shop_events") else {}
    wh.stage_append("stg_shop_events", merge.new_events(valid_events, run_ts, **known))
    return wh.staged("stg_shop_events")


def _merge(wh: Warehouse, table: str, batch: DataFrame, first: tuple = ()) -> DataFrame:
    """Merges a batch with one row per key into the table; returns the rows it touched, with ``_change``."""
    keys = wh.tables[table][1]
    if wh.exists(table):
        batch = wh.keep(batch)
        known = wh.read_matching(table, batch.select(*keys))
        batch = merge.onto_known(batch, known, keys, list(first))
    wh.stage_append(table, batch)
    return wh.staged(table)


def _inserted(rows: DataFrame, *columns) -> DataFrame:
    return rows.where(F.col("_change") == "insert").select(*columns)


def _released(wh: Warehouse, waiting: str, fact: str, staged: DataFrame, news: list[DataFrame]) -> DataFrame:
    """Waiting rows to look at again. A warehouse that was filled without the list of waiting rows gets it now."""
    keys = wh.tables[waiting][1]
    if wh.exists(waiting):
        return wh.keep(facts.released_by(wh.read(waiting), *news))
    columns = [c for c in wh.schema(waiting).fieldNames() if c != "waiting"]
    return wh.keep(staged.join(wh.read(fact).select(*keys), keys, "left_anti").select(*columns))


def _load_sales(wh: Warehouse, items: DataFrame, orders: DataFrame, news: list[DataFrame], run_date: dt.date,
                run_ts: dt.datetime) -> None:
    """Loads the run's new lines and those that its new users, products and days release; the others wait."""
    keys = ["order_id", "product_id"]
    lines = facts.order_lines(_inserted(items, *keys, "quantity", "total"), orders).withColumn("waited", F.lit(False))
    if wh.exists("dds_fact_sales"):
        earlier = facts.order_lines(wh.read("stg_shop_order_items"), wh.read("stg_shop_orders"))
        freed = _released(wh, "waiting_sales", "dds_fact_sales", earlier, news)
        staged = wh.read_matching("stg_shop_order_items", freed.select(*keys), pending=True)
        released = staged.select(*keys, "quantity", "total").join(freed, keys).withColumn("waited", F.lit(True))
        lines = wh.keep(lines.unionByName(released))
        users = wh.read_matching("dds_dim_users", lines.select("user_id").distinct(), pending=True)
        products = wh.read_matching("dds_dim_products", lines.select("product_id").distinct(), pending=True)
    else:
        users, products = (wh.read(t, pending=True) for t in ("dds_dim_users", "dds_dim_products"))
    located = wh.keep(facts.locate_sales(lines, users, products, wh.read("dds_dim_date", pending=True)))
    at_once(lambda: wh.stage_append("dds_fact_sales", facts.sales_rows(located, run_date, run_ts)),
            lambda: wh.stage_append("waiting_sales", facts.waiting_rows(located, *keys, "user_id", "sale_date")))


def _load_events(wh: Warehouse, events: DataFrame, news: list[DataFrame], run_date: dt.date, run_ts: dt.datetime) -> None:
    """Loads the run's new events and those that its new users and days release; the others wait."""
    events = events.select(*merge.EVENT_COLUMNS, F.lit(False).alias("waited"))
    if wh.exists("dds_fact_events"):
        earlier = wh.read("stg_shop_events").withColumn("event_date", F.to_date("timestamp"))
        freed = _released(wh, "waiting_events", "dds_fact_events", earlier, news)
        released = wh.read_matching("stg_shop_events", freed.select("event_id"))
        # the run's own events are stored already
        events = events.unionByName(wh.keep(released.select(*merge.EVENT_COLUMNS, F.lit(True).alias("waited"))))
        users = wh.read_matching("dds_dim_users", events.select("user_id").distinct(), pending=True)
        users = wh.keep(users.select("user_id", "version", "user_sk", "is_current"))
    else:
        users = wh.read("dds_dim_users", pending=True)
    located = facts.locate_events(events, users, wh.read("dds_dim_date", pending=True), wh.keep)
    at_once(lambda: wh.stage_append("dds_fact_events", facts.event_rows(located, run_date, run_ts)),
            lambda: wh.stage_append("waiting_events", facts.waiting_rows(located, "event_id", "user_id", "event_date")))


def ingest(wh: Warehouse, frames: dict[str, DataFrame], run_ts: dt.datetime, run_date: dt.date,
           user_mode: str = "changes", meta: dict | None = None, commit: bool = True,
           rejects: DataFrame | None = None) -> None:
    """Load one batch of the four raw collections into the warehouse.

    ``rejects`` are quarantine rows of what was rejected before it became a row of a collection.
    """
    valid = {c: V.valid_rows(frames[c], c) for c in COLLECTIONS}

    refused = quarantine_rows(frames, run_ts)
    days = wh.read("dds_dim_date") if wh.exists("dds_dim_date") else None
    users, products, orders, items, events, *_ = at_once(
        lambda: _merge(wh, "stg_shop_users", merge.stage_users(valid["users"], None, run_ts), merge.USER_FIRST),
        lambda: _merge(wh, "stg_shop_products", merge.stage_products(valid["products"], None, run_ts), ("created_at",)),
        lambda: _merge(wh, "stg_shop_orders", merge.stage_orders(valid["orders"], None, run_ts), ("user_id", "created_at")),
        lambda: _merge(wh, "stg_shop_order_items",
                       merge.stage_order_items(merge.flatten_items(valid["orders"]), None, run_ts)),
        lambda: append_events(wh, valid["events"], run_ts),
        lambda: append_new(wh, "quarantine", refused if rejects is None else refused.unionByName(rejects), ["collection", "_id"]),
        lambda: wh.stage_append("dds_dim_date", dims.missing_days(days, dims.calendar_for(wh.spark, run_date))))

    touched = users if user_mode == "changes" else wh.read("stg_shop_users", pending=True)
    known = wh.read_matching("dds_dim_users", touched.select("user_id")) if wh.exists("dds_dim_users") else None
    at_once(lambda: _merge(wh, "dds_dim_products", dims.dim_products(products)),
            lambda: wh.stage_append("dds_dim_users", dims.changed_user_versions(known, touched, run_date, user_mode)))

    new_users, new_products = _inserted(users, "user_id"), _inserted(products, "product_id")
    new_days = wh.staged("dds_dim_date").select("date")
    at_once(lambda: _load_sales(wh, items, orders, [new_users, new_products, new_days.toDF("sale_date")], run_date, run_ts),
            lambda: _load_events(wh, events, [new_users, new_days.toDF("event_date")], run_date, run_ts))
    if meta:
        wh.stage_meta(**meta)
    if commit:
        wh.commit()


def table_counts(wh: Warehouse, tables) -> DataFrame:
    """(table_name, row_count) for each table, as one frame of stacked counts."""
    out = None
    for t in tables:
        part = wh.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
