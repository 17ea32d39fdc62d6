"""Exact search for the vectors of highest inner product through an index of distances to pivots.

Vectors get one more coordinate that makes all of them equally long, so the highest inner product is the smallest
distance. Each vector is keyed by its nearest pivot and its distance from it; the sorted keys are cut into annuli of
bounded size. A query first visits its nearest annulus, which gives a score to beat. By the triangle inequality the
distances to the pivots bound the scores in every other annulus, and only those that can reach it are visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import work_dir

PIVOTS = 32
PIVOT_SAMPLE = 1_024
ANNULUS_ROWS = 2_048
MOST_ANNULI = 1 << 16
QUERY_ROWS = 256
_PACKED = "pivot bigint, low double, high double, ids binary, vectors binary"
_PART = "number bigint, " + _PACKED


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and `vector`, the components times `scale` rounded down. Rows with null or non-finite parts are left out."""
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & sound & (F.size(parts) > 0)).select(F.col("vec_id").cast("long"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Distances to all pivots, whose last coordinate is the added one; `level` is that of the vectors."""
    squares = (vectors**2).sum(axis=1) + level**2
    inner = vectors @ pivots[:, :-1].T + level[:, None] * pivots[:, -1]
    return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(axis=1) - 2 * inner, 0))


def _choose_pivots(sample: np.ndarray, longest: float) -> np.ndarray:
    """Pivots far from one another: each the sampled vector farthest from those before it."""
    points = np.hstack([sample, np.sqrt(np.maximum(longest - (sample**2).sum(axis=1), 0))[:, None]])
    chosen, away = [0], np.full(len(points), np.inf)
    while len(chosen) < min(PIVOTS, len(points)):
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(away.argmax()))
    return points[chosen]


def _annuli(rows: DataFrame, pivots: np.ndarray, longest: float, most: int) -> DataFrame:
    """Vectors sorted by nearest pivot and distance, up to `most` of them in a row with their ids."""

    @F.arrow_udf("struct<pivot: int, distance: double>")
    def key(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        away = _to_pivots(x, pivots, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0)))
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))], names=["pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            for group in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(pivot)) + 1) if len(batch) else []:
                for k in range(0, len(group), most):
                    one = group[k : k + most]
                    yield pa.RecordBatch.from_pylist([{"pivot": int(pivot[one[0]]), "low": float(distance[one].min()), "high": float(distance[one].max()), "ids": ids[one].tobytes(), "vectors": vectors[one].tobytes()}])

    keyed = rows.withColumn("_key", key("vector")).select("vec_id", "vector", "_key.*")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    return ordered.mapInArrow(pack, _PACKED).select(F.monotonically_increasing_id().alias("number"), "*")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores, equal ones by the smaller id."""
    some = np.flatnonzero(scores > -np.inf)
    if len(some) > k:
        some = some[scores[some] >= np.partition(scores[some], len(some) - k)[len(some) - k]]
    return some[np.lexsort([ids[some], -scores[some]])][:k]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its k highest inner products: query_id, rank from 1, vec_id, score; ties go to the smaller vec_id.

    Both tables hold vec_id (long) and vector (array of whole numbers), all of one length. A query never finds rows of its
    own vec_id; fewer than k other rows give fewer results. Repeated query rows count once, repeated vectors each time. An
    empty table gives no rows. Scores are exact; vectors so long that a score could pass 2**53 raise an error.
    """
    spark = vectors.sparkSession
    square = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    rows, longest, asked = vectors.select(square.alias("n")).agg(F.count("*"), F.max("n")).first() + queries.select(square.alias("n")).agg(F.max("n")).first()
    if not rows or asked is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest * asked >= 2.0**106:
        raise ValueError("inner products of these vectors do not fit a double exactly")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(PIVOT_SAMPLE).toArrow()["vector"].combine_chunks()
    pivots = _choose_pivots(_matrix(sample), longest)
    folder = work_dir(spark, "annuli")
    _annuli(vectors, pivots, longest, max(ANNULUS_ROWS, rows // MOST_ANNULI + 1)).write.parquet(folder)
    annuli = spark.read.schema(_PART).parquet(folder)
    # at most MOST_ANNULI annuli and one more for each pivot and partition
    rings = annuli.select("number", "pivot", "low", "high").toPandas()
    number, of_pivot, low, high = (rings[name].to_numpy() for name in ("number", "pivot", "low", "high"))
    width = pivots.shape[1] - 1

    def bounds(x: np.ndarray) -> np.ndarray:
        """The highest score each query can have in each annulus."""
        away = _to_pivots(x, pivots, np.zeros(len(x)))[:, of_pivot]
        nearest = np.maximum(0, np.maximum(low - away, away - high) - 1e-6 * (1 + away))
        return ((x**2).sum(axis=1)[:, None] + longest - nearest**2) / 2

    def visits(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            x, ids = np.frombuffer(row["vectors"]).reshape(-1, width), np.frombuffer(row["ids"], np.int64)
            best = bounds(x)
            if first:
                nearest = best.argmax(axis=1)
                reach = np.arange(len(number)) == nearest[:, None]
            else:
                reach = best * (1 + 1e-9) + 1 >= np.frombuffer(row["beat"])[:, None]
            for ring in np.flatnonzero(reach.any(axis=0)):
                some = reach[:, ring]
                yield pa.RecordBatch.from_pylist([{"ring": int(number[ring]), "asked": ids[some].tobytes(), "asking": x[some].tobytes()}])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked, ids = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["ids"], np.int64)
            scores = np.frombuffer(row["asking"]).reshape(-1, width) @ np.frombuffer(row["vectors"]).reshape(-1, width).T
            scores[asked[:, None] == ids] = -np.inf
            found = [_best(one, ids, k) for one in scores]
            places = np.concatenate(found)
            whose = np.repeat(np.arange(len(asked)), [len(one) for one in found])
            yield pa.record_batch({"query_id": asked[whose], "vec_id": ids[places], "score": scores[whose, places].astype(np.int64)})

    def visit(asking: DataFrame, first: bool) -> DataFrame:
        pairs = asking.mapInArrow(lambda batches: visits(batches, first), "ring bigint, asked binary, asking binary")
        met = pairs.join(annuli.select("number", "ids", "vectors"), F.col("ring") == F.col("number")).select("asked", "asking", "ids", "vectors")
        found = met.mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).filter(F.col("rank") <= k)

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, beat = _matrix(batch["vector"]), batch["vec_id"].to_numpy(), batch["beat"].to_numpy()
            for k in range(0, len(batch), QUERY_ROWS):
                part = slice(k, k + QUERY_ROWS)
                yield pa.RecordBatch.from_pylist([{"ids": ids[part].tobytes(), "vectors": x[part].tobytes(), "beat": beat[part].tobytes()}])

    def search(asking: DataFrame, first: bool) -> DataFrame:
        return visit(asking.select("vec_id", "vector", "beat").mapInArrow(in_blocks, "ids binary, vectors binary, beat binary"), first)

    once = queries.dropDuplicates(["vec_id", "vector"])
    nothing = F.lit(float("-inf"))
    lowest = search(once.withColumn("beat", nothing), True).filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("beat"))
    told = once.join(lowest, F.col("vec_id") == F.col("query_id"), "left").withColumn("beat", F.coalesce("beat", nothing))
    return search(told, False).select("query_id", "rank", "vec_id", "score")
