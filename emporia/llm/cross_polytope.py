"""Approximate nearest neighbours by cosine, through cross-polytope hashing with many probes.

A pseudo-rotation turns a unit vector by random signs and fast Hadamard transforms, three times over. The signed axis
nearest to the result is its hash; two rotations give a vector's cell in a table. A query looks into every cell whose two
axes lie near enough to its own rotated vectors, and ranks what it finds there by the exact cosine. How near is enough is
measured: the true neighbours of some sampled queries tell which cells hold the wanted part of all neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.vectors import matrix, of_common_length, sound

TABLES = 4
#: Cells are made so fine that about so many vectors share one.
CELL_ROWS = 64
SAMPLED_QUERIES = 128
#: This part of the sampled queries' neighbours lies in cells that are visited.
WANTED_RECALL = 0.97
BLOCK_ROWS = 4_096
MOST_BLOCKS = 1 << 16
QUERY_ROWS = 256
_ROUNDING = 1e-9
_FOUND = "query_id bigint, vec_id bigint, score double"
_BLOCK = "number bigint, tab bigint, low bigint, high bigint, ids binary, vectors binary, cells binary"


class Rotations:
    """Two pseudo-rotations for each table. The first gives one of all signed axes, the second one of the first `fine` ones."""

    def __init__(self, width: int, rows: int, seed: int):
        self.width, self.padded = width, 1 << max(0, width - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 2, 3, self.padded))
        wanted = rows // (2 * self.padded * CELL_ROWS)
        self.fine = min(2 * self.padded, 1 << max(0, wanted.bit_length() - 1))

    def _turn(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        x = np.zeros((len(vectors), self.padded))
        x[:, : self.width] = vectors
        for flip in signs:
            x *= flip
            step = 1
            while step < self.padded:
                pairs = x.reshape(len(x), -1, 2, step)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
                step *= 2
            x /= np.sqrt(self.padded)
        return x

    def nearness(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """How near each unit vector is to the signed axes of both rotations; without a second axis that part is 0."""
        first, second = (self._turn(vectors, signs) for signs in self.signs[table])
        second = second[:, : self.fine // 2]
        return np.hstack([first, -first]), np.hstack([second, -second]) if self.fine > 1 else np.zeros((len(vectors), 1))

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        first, second = self.nearness(vectors, table)
        return first.argmax(axis=1) * self.fine + second.argmax(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, computed alike wherever the rows stand, so that equal vectors tie."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class _Best:
    """The k nearest vectors found so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.unit, self.k = ids, vectors, _unit(vectors), k
        self.beat = np.full(len(ids), -np.inf)
        self.whose, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, unit: np.ndarray) -> None:
        near = self.unit[queries] @ unit.T
        near[self.ids[queries][:, None] == ids] = -np.inf
        least = self.beat[queries]
        if len(ids) > self.k and np.isneginf(least).any():
            # only this block's own k nearest matter, so few pairs are compared exactly
            least = np.maximum(least, np.partition(near, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        one, other = np.nonzero(near >= np.maximum(least - _ROUNDING, -2)[:, None])
        if len(one) == 0:
            return
        whose = np.concatenate([self.whose, queries[one]])
        found = np.concatenate([self.found, ids[other]])
        scores = np.concatenate([self.scores, _cosines(self.vectors[queries[one]], vectors[other])])
        order = np.lexsort([found, -scores, whose])
        whose, found, scores = whose[order], found[order], scores[order]
        place = np.arange(len(whose)) - np.searchsorted(whose, whose)
        best = place < self.k
        last = place == self.k - 1
        self.beat[whose[last]] = scores[last]
        self.whose, self.found, self.scores = whose[best], found[best], scores[best]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"query_id": pa.array(self.ids[self.whose]), "vec_id": pa.array(self.found), "score": pa.array(self.scores)})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", place).filter(F.col("rank") <= k)


def _compare_with_all(vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int) -> DataFrame:
    """The k nearest of all vectors for a bounded set of queries."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(ids, asked, k)
        for batch in batches:
            x, found = matrix(batch["vector"]).astype(float), batch["vec_id"].to_numpy()
            for at in range(0, len(x), BLOCK_ROWS):
                part = x[at : at + BLOCK_ROWS]
                best.meet(np.arange(len(ids)), found[at : at + BLOCK_ROWS], part, _unit(part))
        yield best.result()

    return _ranked(vectors.mapInArrow(compare, _FOUND), k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and `vector` of the rows with a vector of finite numbers, not all zero."""
    parts = F.col("embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & sound(parts) & F.exists(parts, lambda x: x != 0)).select(F.col("vec_id").cast("long"), parts.alias("vector"))


def _measured_reach(rotations: Rotations, queries: np.ndarray, neighbours: np.ndarray) -> float:
    """The nearness at which the wanted part of these pairs of unit vectors meets in a cell of at least one table."""
    best = np.full(len(queries), -np.inf)
    every = np.arange(len(queries))
    for table in range(TABLES):
        first, second = rotations.nearness(queries, table)
        cells = rotations.cells(neighbours, table)
        best = np.maximum(best, first[every, cells // rotations.fine] + second[every, cells % rotations.fine])
    return float(np.quantile(best, 1 - WANTED_RECALL, method="lower"))


def _in_blocks(vectors: DataFrame, rotations: Rotations, most: int) -> DataFrame:
    """Every vector once for each table, sorted by cell and packed in blocks of up to `most` rows."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = _unit(matrix(batch["vector"]).astype(float))
                for table in range(TABLES):
                    cells = pa.array(rotations.cells(unit, table), pa.int32())
                    yield pa.record_batch({"tab": pa.array(np.full(len(batch), table, np.int32)), "cell": cells, "vec_id": batch["vec_id"], "vector": batch["vector"]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, cells, ids = (batch[name].to_numpy() for name in ("tab", "cell", "vec_id"))
            x = matrix(batch["vector"])
            for group in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(tables)) + 1) if len(batch) else []:
                for at in range(0, len(group), most):
                    one = group[at : at + most]
                    yield pa.RecordBatch.from_pylist([{"tab": int(tables[one[0]]), "low": int(cells[one[0]]), "high": int(cells[one[-1]]), "ids": ids[one].tobytes(), "vectors": x[one].tobytes(), "cells": cells[one].tobytes()}])

    kind = vectors.schema["vector"].dataType.simpleString()
    hashed = vectors.mapInArrow(hash_rows, f"tab int, cell int, vec_id bigint, vector {kind}")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = hashed.repartitionByRange(parts, "tab", "cell", "vec_id").sortWithinPartitions("tab", "cell", "vec_id")
    return ordered.mapInArrow(pack, _BLOCK.split(", ", 1)[1]).select(F.monotonically_increasing_id().alias("number"), "*")


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """For each query about its k nearest vectors by cosine: query_id, rank from 1, vec_id, score; ties go to the smaller vec_id.

    Both tables hold vec_id (long, each once) and `vector` (array of numbers) as `usable_vectors` gives them; vectors of
    another length than most have are left out. A query never finds its own vec_id. Scores are exact, and some
    neighbours are missed; a query that finds fewer than k is compared with all vectors, so only a table with fewer other
    rows gives fewer results. `folder` is a new one that all executors share. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = of_common_length(vectors.select("vec_id", "vector"), "vector")
    # of equal vectors only those of the k + 1 smallest ids can be among the nearest k
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    schema = vectors.schema
    vectors.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("vec_id", "vector").write.parquet(f"{folder}/distinct")
    vectors = spark.read.schema(schema).parquet(f"{folder}/distinct")
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    queries = queries.select("vec_id", "vector").filter(F.size("vector") == (width or 0))
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).toArrow().combine_chunks()
    if not rows or not len(sample):
        return nothing
    ids, asked = sample["vec_id"].to_numpy(), matrix(sample["vector"].chunk(0)).astype(float)
    pairs = _compare_with_all(vectors, ids, asked, k).join(vectors, "vec_id").select("query_id", "vector").toArrow().combine_chunks()
    if not len(pairs):
        return nothing
    rotations = Rotations(width, rows, seed)
    place = {one: k for k, one in enumerate(ids.tolist())}
    whose = [place[one] for one in pairs["query_id"].to_pylist()]
    reach = _measured_reach(rotations, _unit(asked)[whose], _unit(matrix(pairs["vector"].chunk(0)).astype(float)))

    _in_blocks(vectors, rotations, max(BLOCK_ROWS, rows * TABLES // MOST_BLOCKS + 1)).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    # at most MOST_BLOCKS rows, and one more for each table and partition
    rings = blocks.select("number", "tab", "low", "high").orderBy("tab", "low", "high").toPandas()
    kind = np.float32 if schema["vector"].dataType.elementType.simpleString() == "float" else np.float64

    def visit(batches: Iterator[pa.RecordBatch], least: float, tables: range) -> Iterator[pa.RecordBatch]:
        """For each block the queries that look into one of its cells."""
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                ids, x = batch["vec_id"].to_numpy()[at : at + QUERY_ROWS], matrix(batch["vector"])[at : at + QUERY_ROWS]
                for table in tables:
                    first, second = rotations.nearness(_unit(x.astype(float)), table)
                    near = (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)
                    for number, low, high in rings.loc[rings["tab"] == table, ["number", "low", "high"]].itertuples(index=False):
                        some = near[:, low : high + 1].max(axis=1) >= least
                        if some.any():
                            yield pa.RecordBatch.from_pylist([{"block": int(number), "asked": ids[some].tobytes(), "asking": x[some].tobytes()}])

    def compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked, ids = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["ids"], np.int64)
            asking, x = (np.frombuffer(row[name], kind).reshape(-1, width).astype(float) for name in ("asking", "vectors"))
            cells, unit, best = np.frombuffer(row["cells"], np.int32), _unit(x), _Best(asked, asking, k)
            first, second = rotations.nearness(best.unit, row["tab"])
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(cells)) + 1):
                cell = cells[part[0]]
                some = np.flatnonzero(first[:, cell // rotations.fine] + second[:, cell % rotations.fine] >= least)
                part = slice(part[0], part[-1] + 1)
                best.meet(some, ids[part], x[part], unit[part])
            yield best.result()

    def search(asking: DataFrame, least: float, tables: range) -> DataFrame:
        visits = asking.mapInArrow(lambda batches: visit(batches, least, tables), "block bigint, asked binary, asking binary")
        met = visits.join(blocks, F.col("block") == F.col("number")).select("tab", "asked", "asking", "ids", "vectors", "cells")
        return _ranked(met.mapInArrow(lambda batches: compare(batches, least), _FOUND), k)

    search(queries, reach, range(TABLES)).write.parquet(f"{folder}/found")
    found = spark.read.schema(f"{_FOUND}, rank int").parquet(f"{folder}/found")
    full = found.filter(F.col("rank") == min(k, rows - 1)).select(F.col("query_id").alias("vec_id"))
    rest = search(queries.join(full, "vec_id", "left_anti"), -np.inf, range(1))
    return found.join(full, F.col("query_id") == full["vec_id"], "left_semi").unionByName(rest).select("query_id", "rank", "vec_id", "score")
