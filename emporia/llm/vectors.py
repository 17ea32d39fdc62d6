"""Columns of equally long vectors as numpy matrices, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sound(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def of_common_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has the length that most have, the shorter one of equally common lengths."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.filter(F.size(column) == (sizes[0] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of part(matrix) over all blocks of the one column of `vectors`; `kind` is its SQL type.

    Each task adds up its own blocks, so what is shuffled grows with the tasks and the result's size, not with the rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                one = part(matrix(batch[0]))
                sums = one if sums is None else sums + one
        if sums is not None:
            yield pa.record_batch({"place": pa.array(np.arange(len(sums))), "value": pa.array(sums)})

    found = vectors.mapInArrow(add, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return found.orderBy("place").toPandas()["value"].to_numpy()
