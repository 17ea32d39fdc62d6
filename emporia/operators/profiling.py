"""Delivery profiles of the raw collections: counts, arrival lag and repeated ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions.calendar import arrival_seconds

COLLECTIONS = ("users", "products", "orders", "events")
# Lag buckets: name and exclusive upper bound in seconds (the last is open).
LAG_BUCKETS = [("under_1m", 60), ("1m_5m", 300), ("5m_1h", 3_600), ("1h_1d", 86_400), ("over_1d", None)]


def collection_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per collection, copies and invalid rows included; 0 for an empty one."""
    parts = [frames[c].agg(F.count(F.lit(1)).cast("bigint").alias("documents"))
             .select(F.lit(c).alias("collection"), "documents") for c in COLLECTIONS]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _bucket(lag):
    expr = None
    for name, hi in LAG_BUCKETS:
        if hi is None:
            return expr.otherwise(F.lit(name))
        expr = F.when(lag < hi, F.lit(name)) if expr is None else expr.when(lag < hi, F.lit(name))
    return expr


def arrival_lag_histogram(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows and the largest lag per collection and lag bucket.

    Lag is the arrival second (from ``_id``) minus the business time, fractions kept.
    """
    parts = []
    for c in COLLECTIONS:
        t = F.col(schemas.BUSINESS_TIME[c])
        lag = arrival_seconds().cast("double") - F.unix_micros(t).cast("double") / 1e6
        parts.append(frames[c].where(t.isNotNull()).select(F.lit(c).alias("collection"), lag.alias("lag")))
    lags = reduce(lambda a, b: a.unionByName(b), parts)
    return lags.groupBy("collection", _bucket(F.col("lag")).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("lag").alias("max_lag_seconds"))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether the deliveries disagree.

    Rows that agree on every column but ``_id`` hash alike, so a conflict shows as
    more than one distinct content hash; the hash treats nulls as equal values.
    Grouping is a partial aggregation, so a hot id costs one row per map task.
    """
    content = [c for c in schemas.EVENTS.fieldNames() if c != "_id"]
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in content],
                   *[F.col(c).isNull() for c in content])
    g = events.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("_id").alias("distinct_ids"),
        F.min(h).alias("_hmin"), F.max(h).alias("_hmax"),
        F.min("_id").alias("first_arrival"), F.max("_id").alias("last_arrival"))
    return g.where("deliveries > 1").select(
        "event_id", "deliveries", "distinct_ids", (F.col("_hmin") != F.col("_hmax")).alias("conflicting"),
        "first_arrival", "last_arrival")
