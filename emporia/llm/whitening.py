"""Whitening of embeddings: uncorrelated components of equal variance, ordered by the variance that they had.

The covariance is taken over distinct vectors, so copies do not bend it. Sums and products are sums of whole numbers, which
come out the same whatever the partitioning; the small covariance matrix is split into its components on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.spectral import eigenpairs
from emporia.llm.vectors import matrix, of_common_length, sound, total

#: Directions with less than this share of the variance are rounding noise and cannot be scaled to one.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """n distinct vectors with component sums `sums`; the columns of `axes` are the kept components' unit vectors."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    variance: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        # whole numbers near the mean are subtracted first, so that nothing is rounded before the small remainder
        near = self.sums // self.n
        return ((vectors - near) - (self.sums - near * self.n) / self.n) @ self.axes / np.sqrt(self.variances)


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """vec_id and `vector`: components times `scale`, rounded down, plus `offset`. Leaves out rows with null or non-finite ones."""
    parts = F.col("embedding").cast("array<double>")
    whole = F.transform(parts, lambda x: F.floor(x * scale) + offset)
    return vectors.filter(sound(parts)).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def fit_whitening(vectors: DataFrame, folder: str, components: int = 16) -> Whitening | None:
    """Fit up to `components` components on the distinct values of `vector` (whole numbers); None without any vector.

    `folder` is a new one that all executors share. The driver holds one matrix of the vectors' length squared.
    """
    vectors.select("vector").distinct().write.parquet(folder)
    distinct = vectors.sparkSession.read.schema("vector array<bigint>").parquet(folder)
    counted = total(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if len(counted) == 0:
        return None
    sums, n = counted[:-1], int(counted[-1])
    near = sums // n
    width = len(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return (centred.T @ centred).reshape(-1)

    rest = (sums - near * n) / n
    covariance = total(distinct, products).reshape(width, width) / n - np.outer(rest, rest)
    variances, axes = eigenpairs(covariance)
    variance = float(np.trace(covariance))
    kept = min(components, int((variances > LEAST_SHARE * variance).sum()) if variance > 0 else 0)
    found = Whitening(n, sums, axes[:, :kept], variances[:kept], variance, 0.0)
    if kept:

        def moments(x: np.ndarray) -> np.ndarray:
            white = found.apply(x)
            return np.concatenate([white.sum(axis=0), (white.T @ white).reshape(-1)])

        measured = total(distinct, moments) / n
        means, squares = measured[:kept], measured[kept:].reshape(kept, kept)
        found.identity_error = float(np.abs(squares - np.outer(means, means) - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """vec_id, `whitened` (one number for each component) and `deviation`, n squared times the squared distance from the mean.

    `deviation` is exact; null where it does not fit 64 bits. Without a fit there are no rows.
    """
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, whitened array<double>, deviation long")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            x = matrix(batch["vector"])
            away = x * fitted.n - fitted.sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = fitted.apply(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.reshape(-1))
            yield pa.record_batch({"vec_id": batch["vec_id"], "whitened": lists, "deviation": pa.array((away**2).sum(axis=1), mask=~fits)})

    return vectors.select("vec_id", "vector").mapInArrow(apply, "vec_id bigint, whitened array<double>, deviation bigint")


def whitened_components(vectors: DataFrame, folder: str, components: int = 16) -> DataFrame:
    """Fit and apply: a row for each vector and component, with the component's share of all variance as `explained`.

    Vectors (vec_id, vector) of another length than most have are left out. Repeated rows give repeated results. Directions
    in which the distinct vectors do not differ are no components, so a single distinct vector gives no rows.
    """
    vectors = of_common_length(vectors, "vector")
    fitted = fit_whitening(vectors, folder, components)
    shares = F.array(*[F.lit(float(one / fitted.variance)) for one in fitted.variances]) if fitted else F.lit(None).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )
