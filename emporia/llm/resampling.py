"""Draws the documents that look most like a target corpus, by importance resampling on hashed word n-grams.

Texts are cut into lines. The n-grams inside a line are hashed once for each distinct line of the corpus and count as
often as the line occurs; only n-grams that run across lines are hashed document by document. Buckets that are commoner in
the target than in the corpus speak for a document, and a repeatable random draw favours documents with high weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.ngram_crc import ngram_crcs
from emporia.llm.words import text_blocks, word_bounds

BUCKETS = 10_000
LONGEST = 3
#: Lines that make up more than this part of all lines are at most so many, and are broadcast.
COMMON_PART = 1_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACE_BITS = 33


def _hash_block(data: np.ndarray, offsets: np.ndarray, crossing: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the texts' n-grams, how many each text has, and its words; `crossing` keeps n-grams that span lines."""
    data = _LOWER[data]
    _, begin, end, first = word_bounds(data, offsets, plain=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    last = first[1:][text] - 1
    starts, line = np.arange(len(begin)), np.zeros(len(begin), np.int64)
    if crossing:
        line = np.searchsorted(np.flatnonzero(data == 10), begin)
        starts = np.flatnonzero(line[np.minimum(starts + LONGEST - 1, last)] != line)
    buckets, texts = [], []
    for n, (places, crcs) in enumerate(ngram_crcs(data, begin, end, last, starts, LONGEST)):
        if crossing:
            some = line[places] != line[places + n]
            places, crcs = places[some], crcs[some]
        buckets.append((crcs % BUCKETS).astype("<u2"))
        texts.append(text[places])
    owner = np.concatenate(texts)
    return np.concatenate(buckets)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(offsets) - 1), np.diff(first)


def _hasher(crossing: bool):
    @F.arrow_udf("struct<buckets: binary, words: bigint>")
    def hashed(texts: pa.Array) -> pa.Array:
        found, words = [], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_blocks(texts):
            buckets, sizes, counts = _hash_block(data, offsets, crossing)
            found += [part.tobytes() for part in np.split(buckets, np.cumsum(sizes)[:-1])]
            words.append(counts)
        return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(np.concatenate(words), pa.int64())], names=["buckets", "words"])

    return hashed


@dataclass
class HashedCorpus:
    """A corpus in two stored tables, and how many n-grams of it fall in each bucket.

    `documents` holds row (a number), doc_id, words, the buckets that cross lines, and the keys of its lines. `lines` holds
    each distinct line's key, how often it occurs, and its buckets.
    """

    documents: DataFrame
    lines: DataFrame
    counts: np.ndarray


def hash_corpus(documents: DataFrame, folder: str) -> HashedCorpus:
    """Hash the n-grams of `documents` (doc_id, text) into stored tables under `folder`, a new shared one."""
    spark = documents.sparkSession
    cut = F.filter(F.split("text", "\n"), lambda line: line != "")
    rows = documents.select("doc_id", _hasher(True)("text").alias("across"), F.transform(cut, lambda line: F.unhex(F.md5(line.cast("binary")))).alias("keys"))
    rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "across.*", "keys").write.parquet(f"{folder}/documents")
    lines = documents.select(F.explode(cut).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    lines.select(F.unhex(F.md5(F.col("line").cast("binary"))).alias("key"), "times", _hasher(False)("line").alias("inside")).select("key", "times", "inside.buckets").write.parquet(f"{folder}/lines")
    stored, distinct = (spark.read.parquet(f"{folder}/{name}") for name in ("documents", "lines"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            buckets, ends = _joined(batch["buckets"])
            total += np.bincount(buckets, np.repeat(batch["times"].to_numpy(), np.diff(ends)), BUCKETS).astype(np.int64)
        yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "n": pa.array(total)})

    parts = distinct.select("times", "buckets").union(stored.select(F.lit(1).cast("long"), "buckets"))
    found = parts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return HashedCorpus(stored, distinct, counts)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows of a column one after another, and where each row's end, after a zero."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) // 2)]).astype(np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), "<u2"), ends


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one n-gram of each bucket adds to a weight: 1000 times the logarithm of its smoothed odds, rounded down."""
    s, t = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)])


def rank_by_resemblance(documents: DataFrame, target: DataFrame, folder: str, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document and rank the `percent` of the sufficiently long ones that are drawn.

    `documents` holds doc_id and text, `target` text; other columns are ignored. `folder` is a new one that all executors
    share. Returns a row for each row of `documents`: doc_id, n_features (n-grams of one to three words), weight (the sum of
    their gains), score (weight and a random part fixed by `seed` and doc_id) and rank from 1 by falling score, equal ones
    by the smaller doc_id; null for documents that are not drawn. Null texts have no n-grams and weigh nothing. Rows
    without a doc_id share one random part. An empty target leaves all buckets to the corpus' own odds.
    """
    spark = documents.sparkSession
    corpus = hash_corpus(documents, f"{folder}/corpus")
    aim = hash_corpus(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), f"{folder}/target")
    gains = bucket_gains(corpus.counts, aim.counts)

    @F.arrow_udf("bigint")
    def gain(column: pa.Array) -> pa.Array:
        buckets, ends = _joined(column)
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(gains[buckets])])[ends]))

    lines = corpus.lines.select("key", "times", gain("buckets").alias("weight"))
    lines.write.parquet(f"{folder}/weights")
    lines = spark.read.schema("key binary, times bigint, weight bigint").parquet(f"{folder}/weights")
    most = (lines.agg(F.sum("times")).first()[0] or 0) // COMMON_PART
    common, rare = F.broadcast(lines.filter(F.col("times") > most).select("key", "weight")), lines.filter(F.col("times") <= most)
    uses = corpus.documents.select("row", F.explode("keys").alias("key")).join(common.withColumnRenamed("weight", "known"), "key", "left")
    own = corpus.documents.select("row", "doc_id", "words", gain("buckets").alias("weight"))
    nothing = [F.lit(None).cast("long").alias(name) for name in ("doc_id", "words")]
    parts = own.union(uses.filter("known IS NOT NULL").select("row", *nothing, "known"))
    parts = parts.union(uses.filter("known IS NULL").join(rare, "key").select("row", *nothing, "weight"))
    summed = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("words").alias("words"), F.sum("weight").alias("weight"))

    u = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((u + 0.5) / 4294967296)))
    features = sum(F.greatest(F.col("words") - n, F.lit(0)) for n in range(LONGEST))
    scored = summed.select("doc_id", "words", features.cast("long").alias("n_features"), "weight", (F.col("weight") + luck).alias("score"))
    order = [F.col("words") < least_words, F.desc("score"), F.col("doc_id"), F.col("n_features")]
    # numbers rise along the sorted partitions: a partition's number, then the row's place in it
    scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    ranked = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("place", _PLACE_BITS))
    sizes = ranked.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(F.col("words") >= least_words).alias("long_enough")).toPandas().sort_values("part")
    drawn = int(sizes["long_enough"].sum()) * percent // 100
    # one row for each sorted partition
    before = spark.createDataFrame([(int(part), int(rows)) for part, rows in zip(sizes["part"], sizes["rows"].cumsum() - sizes["rows"], strict=True)], "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    return ranked.join(F.broadcast(before), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def draw_documents(documents: DataFrame, target: DataFrame, folder: str, **options) -> DataFrame:
    """The whole rows of `documents` that are drawn; takes the options of `rank_by_resemblance`. doc_id must tell rows apart."""
    ranks = rank_by_resemblance(documents, target, folder, **options)
    return documents.join(ranks.filter("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi").select(documents.columns)
