"""Split raw collections into accepted and rejected rows and report on them.

All rules are Column expressions (``emporia.functions.rules``), so validation is a
projection and a filter: no shuffle, no Python per row. The report is one global
aggregate per collection with one ``count_if`` per field, so it reads each
collection once and needs no explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions import rules as R

COLLECTIONS = ("users", "products", "orders", "events")


def valid_rows(df: DataFrame, collection: str) -> DataFrame:
    """Rows that pass every rule of the collection, all columns unchanged."""
    return df.where(R.all_pass(collection))


def with_failures(df: DataFrame, collection: str, name: str = "failed_fields") -> DataFrame:
    """Adds the array of failed field names (empty for an accepted row)."""
    return df.withColumn(name, R.failed_fields(collection))


def rejected(df: DataFrame, collection: str, *others: str) -> DataFrame:
    """Rejected rows of one collection: collection, _id, entity_key, failed_fields, and ``others`` of its columns."""
    key = schemas.KEYS[collection]
    return (df.select(F.lit(collection).alias("collection"), "_id",
                      F.col(key).alias("entity_key"), R.failed_fields(collection).alias("failed_fields"), *others)
            .where(F.size("failed_fields") > 0))


def rejected_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected source row and failed field."""
    out = None
    for c in COLLECTIONS:
        if c not in frames:
            continue
        part = rejected(frames[c], c).select("collection", "_id", "entity_key",
                                             F.explode("failed_fields").alias("field"))
        out = part if out is None else out.unionByName(part)
    return out


def report(df: DataFrame, collection: str) -> DataFrame:
    """total, valid, invalid and failures per field for one collection, in one pass."""
    rules = R.RULES[collection]()
    fields = [f for f in R.FIELD_ORDER[collection] if f in rules]
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(R.all_pass(collection, rules)).alias("valid")]
    aggs += [F.count_if(~F.coalesce(rules[f], F.lit(False))).alias(f"n_{f}") for f in fields]
    counts = df.agg(*aggs)
    by_field = F.map_filter(
        F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f"n_{f}"))]),
        lambda k, v: v > 0,
    )
    return counts.select(
        F.lit(collection).alias("collection"),
        F.col("total").cast("bigint").alias("total"),
        F.col("valid").cast("bigint").alias("valid"),
        (F.col("total") - F.col("valid")).cast("bigint").alias("invalid"),
        by_field.alias("invalid_by_field"),
    )


def validation_report(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for c in COLLECTIONS:
        part = report(frames[c], c)
        out = part if out is None else out.unionByName(part)
    return out
