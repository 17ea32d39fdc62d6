"""Bounded, repeatable samples of labelled rows for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, parts: int) -> Column:
    """The cross-validation fold of a key: CRC-32 of its text modulo `parts`; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def balanced_sample(labelled: DataFrame, label: str, per_class: int, *keys: str) -> DataFrame:
    """About `per_class` rows of each label value, chosen by a hash of `keys`, so repeated runs agree.

    Two passes over narrow columns: a count per label, then a filter on the hash. No class is gathered in one task.
    A column `weight` tells how many rows each sampled row stands for.
    """
    counts = labelled.groupBy(label).agg(F.count("*").alias("rows")).filter(F.col(label).isNotNull())
    shares = {row[0]: min(1.0, per_class / row["rows"]) for row in counts.collect()}
    if not shares:
        return labelled.limit(0).withColumn("weight", F.lit(1.0))
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(part)) for value, part in shares.items()], F.lit(0.0))
    draw = F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.filter(draw < share).withColumn("weight", 1 / share)
