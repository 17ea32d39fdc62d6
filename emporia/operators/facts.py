"""Sales and event facts, built insert-only from staging and the dimensions.

A staged order line enters the sales fact once its order, the order's user, its
product and its date are all known. Until then it stands on a stored list of waiting
lines, and only a new user, product or calendar day that it waits for releases it, so a
run looks at its own lines and at released ones, never at all staged lines or at the
fact. Events wait for their user and day alike. Loaded rows are never updated. Joins against the calendar broadcast it: the
calendar has one row per day over a few years, so its size is fixed by
construction. The other dimension joins are left to adaptive execution, which
broadcasts a side only when its measured size is under the threshold and otherwise
uses a sort-merge join with skew splitting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import date_sk, surrogate_key
from emporia.functions.ids import packed, unpacked
from emporia.operators.merge import key_filter, mark

SALES_COLUMNS = ["sale_sk", "user_sk", "product_sk", "order_id", "product_id", "user_id", "sale_date",
                 "quantity", "amount", "load_date", "loaded_at", "date_sk"]
EVENT_COLUMNS = ["event_sk", "user_sk", "event_id", "user_id", "event_date", "event_type", "session_id",
                 "page", "device", "browser", "referrer", "load_date", "loaded_at", "date_sk"]


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged items with their order's user and UTC sale date."""
    heads = orders.select("order_id", "user_id", F.to_date("created_at").alias("sale_date"))
    return unpacked(items.select("order_id", "product_id", "quantity", "total").join(packed(heads), "order_id"))


def current_users(dim_users: DataFrame) -> DataFrame:
    return dim_users.where(F.coalesce(F.col("is_current"), F.lit(False))).select("user_id", "user_sk")


def locate_sales(lines: DataFrame, dim_users: DataFrame, dim_products: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Order lines with the keys of their user's current version, product and day; null where one is missing."""
    cal = F.broadcast(dim_date.select(F.col("date").alias("sale_date"), "date_sk"))
    located = (packed(lines).join(cal, "sale_date", "left")
               .join(packed(current_users(dim_users)), "user_id", "left")
               .join(dim_products.select("product_id", "product_sk"), "product_id", "left"))
    return (unpacked(located)
            .withColumn("complete", F.col("date_sk").isNotNull() & F.col("user_sk").isNotNull() & F.col("product_sk").isNotNull()))


def sales_rows(located: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The rows of the sales fact for the lines whose keys are all known."""
    return located.where("complete").select(
        surrogate_key("order_id", "product_id").alias("sale_sk"), "user_sk", "product_sk", "order_id",
        "product_id", "user_id", "sale_date", "quantity", F.col("total").alias("amount"),
        F.lit(run_date).alias("load_date"), F.lit(run_ts).cast("timestamp").alias("loaded_at"), "date_sk")


def waiting_rows(located: DataFrame, *columns: str) -> DataFrame:
    """What a run changes on the list of waiting rows: those that begin to wait, and those that ``waited`` and no longer do."""
    return located.where(~F.col("complete") | F.col("waited")).select(*columns, (~F.col("complete")).alias("waiting"))


def released_by(waiting: DataFrame, *news: DataFrame) -> DataFrame:
    """Waiting rows that may be complete now: those that name a new user, product or day."""
    rows, out = waiting.where("waiting"), None
    for new in news:
        part = rows.join(new, new.columns, "left_semi")
        out = part if out is None else out.unionByName(part)
    return out.drop("waiting").distinct()


def pending_sales(items: DataFrame, orders: DataFrame, staged_users: DataFrame, staged_products: DataFrame,
                  fact: DataFrame) -> DataFrame:
    """Staged lines not in the fact, with what they are waiting for."""
    waiting = items.select("order_id", "product_id").join(
        fact.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    heads = orders.select("order_id", "user_id", F.lit(True).alias("_order"))
    users = staged_users.select("user_id", F.lit(True).alias("_user"))
    prods = staged_products.select("product_id", F.lit(True).alias("_product"))
    j = (waiting.join(heads, "order_id", "left")
         .join(users, "user_id", "left")
         .join(prods, "product_id", "left"))
    has_order = F.coalesce(F.col("_order"), F.lit(False))
    return j.select(
        "order_id", "product_id",
        (~has_order).alias("missing_order"),
        (has_order & ~F.coalesce(F.col("_user"), F.lit(False))).alias("missing_user"),
        (~F.coalesce(F.col("_product"), F.lit(False))).alias("missing_product"))


def with_user_keys(events: DataFrame, dim_users: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Events with the key of their user's current version, null where the user is unknown.

    The key of a first version follows from the user_id. So only events of users that are unknown or have had other
    versions are joined with the dimension, and most events are not shuffled. ``keep`` stores a small frame.
    """
    firsts = dim_users.where(F.coalesce("is_current", F.lit(False)) & (F.col("version") == 1)).select("user_id")
    others = events.select("user_id").distinct().join(firsts, "user_id", "left_anti")
    marked = mark(events, ["user_id"], keep(key_filter(others.select(F.xxhash64("user_id").alias("_hash")))))
    plain = marked.where("NOT _marked").withColumn("user_sk", surrogate_key(F.col("user_id"), F.lit(1)))
    joined = packed(marked.where("_marked")).join(packed(current_users(dim_users)), "user_id", "left")
    return plain.unionByName(unpacked(joined)).drop("_marked")


def locate_events(events: DataFrame, dim_users: DataFrame, dim_date: DataFrame,
                  keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Events with the keys of their user's current version and day; null where one is missing. The time of day is dropped."""
    keyed = with_user_keys(events, dim_users, keep) if keep else events.join(current_users(dim_users), "user_id", "left")
    cal = F.broadcast(dim_date.select(F.col("date").alias("event_date"), "date_sk"))
    return (keyed.withColumn("event_date", F.to_date("timestamp"))
            .join(cal, "event_date", "left")
            .withColumn("complete", F.col("date_sk").isNotNull() & F.col("user_sk").isNotNull()))


def event_rows(located: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The rows of the event fact for the events whose keys are all known."""
    return located.where("complete").select(
        surrogate_key("event_id").alias("event_sk"), "user_sk", "event_id", "user_id", "event_date",
        "event_type", "session_id", "page", "device", "browser", "referrer",
        F.lit(run_date).alias("load_date"), F.lit(run_ts).cast("timestamp").alias("loaded_at"), "date_sk")


def pending_events(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged events not in the event fact."""
    return (events.join(fact.select("event_id"), "event_id", "left_anti")
            .select("event_id", "user_id", F.to_date("timestamp").alias("event_date")))


def sale_date_sk(col: str = "sale_date"):
    return date_sk(F.col(col))
