"""Keyed merges of validated batches into staging tables.

A merge is one aggregation per key over ``target UNION batch``: rows carry an
arrival order (target rows first, then the batch by ``_id`` and item position), and
each column is taken from the latest or the earliest row with ``max_by`` /
``min_by``. Both have partial aggregation, so the shuffle carries at most one row
per key and map task, and the result does not depend on partitioning or on the
physical order of the input. Exact copies share ``_id`` and are identical, so ties
cannot change the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import arrival_ts, to_money


def _ordered(df: DataFrame, source: int, order: list[Column]) -> DataFrame:
    return df.withColumn("_ord", F.struct(F.lit(source).alias("src"), *order))


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], latest: list[str],
           first: list[str], order: list[str], run_ts, first_order: list[str] | None = None,
           loaded_at: Column | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    ``latest`` columns come from the newest row of each key and ``first`` columns
    from the oldest; ``order`` names the batch columns that give arrival order.
    ``loaded_at`` becomes ``run_ts`` for every key the batch touches and stays for
    the others. Both frames must already hold the target's column types.

    When a batch holds several scheduled runs at once, ``first_order`` orders rows
    for the ``first`` columns separately (by the first run that read them), and
    ``loaded_at`` gives each row the time of its run.
    """
    if first_order is not None and first:
        return _replay_merge(batch, keys, latest, first, order, first_order, loaded_at)
    cols = keys + first + latest
    b = batch.select(*cols, *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    b = b.withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))
    b = _ordered(b, 1, [F.col(f"_o{i}") for i in range(len(order))])
    parts = b.select(*cols, "loaded_at", "_ord")
    if target is not None:
        # Target rows sort before any batch row; their order fields are null.
        nulls = [F.lit(None).cast(b.schema[f"_o{i}"].dataType) for i in range(len(order))]
        t = target.select(*cols, "loaded_at")
        t = t.withColumn("_ord", F.struct(F.lit(0).alias("src"),
                                          *[n.alias(f"_o{i}") for i, n in enumerate(nulls)]))
        parts = t.unionByName(parts)
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*first), "_ord").alias("_first"))
    aggs.append(F.max_by(F.struct(*latest, "loaded_at"), "_ord").alias("_latest"))
    merged = parts.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_first.{c}").alias(c) for c in first]
    out += [F.col(f"_latest.{c}").alias(c) for c in latest]
    out.append(F.col("_latest.loaded_at").alias("loaded_at"))
    return merged.select(*out)


def _replay_merge(batch: DataFrame, keys, latest, first, order, first_order, loaded_at) -> DataFrame:
    b = batch.withColumn("loaded_at", loaded_at)
    merged = b.groupBy(*keys).agg(
        F.min_by(F.struct(*first), F.struct(*first_order)).alias("_first"),
        F.max_by(F.struct(*latest, "loaded_at"), F.struct(*order)).alias("_latest"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_first.{c}").alias(c) for c in first]
    out += [F.col(f"_latest.{c}").alias(c) for c in latest]
    out.append(F.col("_latest.loaded_at").alias("loaded_at"))
    return merged.select(*out)


def onto_known(batch: DataFrame, known: DataFrame, keys: list[str], first: list[str]) -> DataFrame:
    """The new state of the rows that a merged batch touches, and in ``_change`` what it did to them.

    ``known`` holds the current rows of the batch's keys. ``first`` columns keep their known values, the others take
    those of the batch. A row is updated only if a value other than ``loaded_at`` differs; nulls equal nulls.
    """
    rest = [c for c in batch.columns if c not in keys]
    j = batch.join(known.select(*keys, F.struct(*rest).alias("_known")), keys, "left")
    is_new = F.col("_known").isNull()
    differs = F.lit(False)
    for c in rest:
        if c not in first and c != "loaded_at":
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_known.{c}"))
    values = [F.when(is_new, F.col(c)).otherwise(F.col(f"_known.{c}")).alias(c) if c in first else F.col(c)
              for c in batch.columns]
    return j.select(*values, F.when(is_new, "insert").when(differs, "update").otherwise("same").alias("_change"))


USER_LATEST = ["first_name", "last_name", "email", "phone", "country", "age", "is_active", "lifetime_value"]
USER_FIRST = ["registration_date", "created_at", "first_arrival_at"]
USER_COLUMNS = ["user_id", *USER_LATEST[:6], "registration_date", "is_active", "lifetime_value", "created_at",
                "first_arrival_at"]


def stage_users(valid_users: DataFrame, target: DataFrame | None, run_ts: dt.datetime | None,
                order: list[str] = ("_id",), **kw) -> DataFrame:
    """Users keyed by user_id; registration and creation times keep their first values.

    ``first_arrival_at`` records when the user's earliest valid row arrived, which
    dates the user as new.
    """
    b = (valid_users.withColumn("lifetime_value", to_money(F.col("lifetime_value")))
         .withColumn("first_arrival_at", arrival_ts()))
    m = upsert(target, b, ["user_id"], USER_LATEST, USER_FIRST, list(order), run_ts, **kw)
    return m.select(*USER_COLUMNS, "loaded_at")


def stage_products(valid_products: DataFrame, target: DataFrame | None, run_ts: dt.datetime | None,
                   order: list[str] = ("_id",), **kw) -> DataFrame:
    """Products keyed by product_id (type 1); the creation time keeps its first value."""
    b = (valid_products.withColumn("price", to_money(F.col("price")))
         .withColumn("rating", F.col("rating").cast("decimal(3,1)")))
    m = upsert(target, b, ["product_id"], ["name", "category", "price", "stock", "rating"],
               ["created_at"], list(order), run_ts, **kw)
    return m.select("product_id", "name", "category", "price", "stock", "rating", "created_at", "loaded_at")


def stage_orders(valid_orders: DataFrame, target: DataFrame | None, run_ts: dt.datetime | None,
                 order: list[str] = ("_id",), **kw) -> DataFrame:
    """Order headers; only status, payment method and total change after the first arrival."""
    b = valid_orders.withColumn("total_amount", to_money(F.col("total_amount")))
    m = upsert(target, b, ["order_id"], ["total_amount", "status", "payment_method"],
               ["user_id", "created_at"], list(order), run_ts, **kw)
    return m.select("order_id", "user_id", "total_amount", "status", "payment_method", "created_at", "loaded_at")


def flatten_items(valid_orders: DataFrame) -> DataFrame:
    """One row per element of ``items``, with the order row's _id and the position."""
    return (valid_orders.select("_id", "order_id", F.posexplode("items").alias("position", "item"))
            .select("_id", "order_id", F.col("position").cast("int").alias("position"),
                    "item.product_id", "item.quantity", "item.price", "item.total"))


def stage_order_items(flat_items: DataFrame, target: DataFrame | None, run_ts: dt.datetime) -> DataFrame:
    """Items keyed by (order_id, product_id); the last occurrence by (_id, position) wins.

    A line missing from a later resend of its order is left as it was.
    """
    b = (flat_items.withColumn("price", to_money(F.col("price")))
         .withColumn("total", to_money(F.col("total"))))
    m = upsert(target, b, ["order_id", "product_id"], ["quantity", "price", "total"], [],
               ["_id", "position"], run_ts)
    return m.select("order_id", "product_id", "quantity", "price", "total", "loaded_at")


EVENT_COLUMNS = ["event_id", "user_id", "event_type", "session_id", "timestamp", "page", "device",
                 "browser", "referrer"]


#: Binary logarithm of the bits in a filter of keys, which is broadcast (8 MB at most).
FILTER_BITS = 26


def _bit() -> Column:
    return F.shiftrightunsigned("_hash", 64 - FILTER_BITS)


def key_filter(hashes: DataFrame) -> DataFrame:
    """The keys of these hashes (``_hash``) as bits of a filter whose size is bounded."""
    return hashes.groupBy(F.shiftright(_bit(), 15).alias("_part")).agg(F.bitmap_construct_agg(_bit() % 32_768).alias("_bits"))


def mark(rows: DataFrame, keys: list[str], bits: DataFrame) -> DataFrame:
    """``rows`` with ``_marked``: true for every key in the filter and for a few others."""
    placed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_bit", _bit())
    found = placed.join(F.broadcast(bits), F.shiftright("_bit", 15) == F.col("_part"), "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_bit % 32768 div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return found.withColumn("_marked", F.coalesce(marked, F.lit(False))).drop("_hash", "_bit", "_part", "_bits")


def first_rows(rows: DataFrame, key: str, order: list[str], known: DataFrame | None = None,
               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The row of each key that comes first by ``order``; keys that ``known`` has are left out.

    Of most rows only a hash of the key is shuffled; whole rows are where the key may stand in several rows or in ``known``.
    ``keep`` stores a small frame.
    """
    hashes = rows.select(F.xxhash64(key).alias("_hash"), F.lit(1).alias("new"))
    if known is not None:
        hashes = hashes.union(known.select(F.xxhash64(key), F.lit(0)))
    counts = hashes.groupBy("_hash").agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("n"))
    bits = keep(key_filter(counts.where("new > 0 AND n > 1")))
    marked = mark(rows, [key], bits)
    rest = [c for c in rows.columns if c != key]
    firsts = marked.where("_marked").groupBy(key).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    if known is not None:
        firsts = firsts.join(mark(known.select(key), [key], bits).where("_marked").select(key), key, "left_anti")
    return marked.where("NOT _marked").select(key, *rest).unionByName(
        firsts.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def absent_rows(rows: DataFrame, known: DataFrame, keys: list[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows whose keys ``known`` lacks. Whole keys are compared only where hashes are equal; ``keep`` stores a small frame."""
    sides = [df.select(F.xxhash64(*keys).alias("_hash"), F.lit(side).alias("side")) for side, df in enumerate((rows, known))]
    both = sides[0].union(sides[1]).groupBy("_hash").agg(F.min("side").alias("low"), F.max("side").alias("high"))
    bits = keep(key_filter(both.where("low < high")))
    marked, there = mark(rows, keys, bits), mark(known.select(*keys), keys, bits).where("_marked").select(*keys).distinct()
    return marked.where("NOT _marked").unionByName(marked.where("_marked").join(there, keys, "left_anti")).select(*rows.columns)


def first_arrivals(valid_events: DataFrame, **known) -> DataFrame:
    """The earliest valid row (smallest _id) of each event_id."""
    return first_rows(valid_events.select(*EVENT_COLUMNS, "_id"), "event_id", ["_id"], **known)


def new_events(valid_events: DataFrame, run_ts: dt.datetime, **known) -> DataFrame:
    """One staged row for each event id of a batch, its first arrival winning. ``known`` events can be left out, as by ``first_rows``."""
    return first_arrivals(valid_events, **known).select(*EVENT_COLUMNS, F.lit(run_ts).cast("timestamp").alias("loaded_at"))
