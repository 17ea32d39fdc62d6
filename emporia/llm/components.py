"""Connected components of links between keys, by repeated spreading of the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """`links` holds a and b (long). Returns key and label, the smallest key reachable, for every linked key.

    Each round takes the smallest label among a key's neighbours and then the label of that label, so the number of
    rounds grows with the logarithm of the longest chain. Every round's labels are written to `folder`, a new shared one,
    which cuts the lineage and survives lost executors.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links")
    labels, step = both.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("label")), 0
    while True:
        labels.write.parquet(f"{folder}/{step}")
        labels = spark.read.schema("key bigint, label bigint").parquet(f"{folder}/{step}")
        near = both.join(labels, F.col("b") == F.col("key")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("key") == F.col("a")).select("key", F.least("label", "near").alias("to"), "label")
        onward = labels.select(F.col("key").alias("to"), F.col("label").alias("onward"))
        moved = spread.join(onward, "to").select("key", F.least("to", "onward").alias("new"), "label")
        step += 1
        moved.write.parquet(f"{folder}/{step}-moved")
        moved = spark.read.schema("key bigint, new bigint, label bigint").parquet(f"{folder}/{step}-moved")
        if moved.filter("new != label").isEmpty():
            return labels
        labels = moved.select("key", F.col("new").alias("label"))
