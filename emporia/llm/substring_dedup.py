"""Removal of passages that repeat across documents, found with full-text indexes over shards of the corpus.

Each run of `min_words` words has an anchor, the smallest hash among the six-word sequences in it, so equal runs share it. Stretches
of runs with one anchor form segments, and the anchor decides the shard: all places where a passage stands meet in one
shard, each distinct segment once. An index of the shard is searched for every run of its segments, and tells the
first document that holds it. Segments are compared by hash first: their text is read again, from the first document
that holds it, only where an anchor has several different ones. Segments whose anchor occurs in a single document are never moved.

A line that many documents share gives one anchor a different segment in each of them. Where these are too many for one
index, their runs are spread by the hash of the whole run, which equal runs share too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.fm_index import FmIndex
from emporia.llm.words import all_words, gather, mix, sequence_hashes, split_words, text_blocks

#: Bits of the filters of repeated anchors and of texts to read, 16 MB. When one fills up, more is moved; nothing is lost.
FILTER_BITS = 27
#: Words in an anchor. Shorter sequences recur by chance, longer ones make more segments.
ANCHOR_WORDS = 6
#: Bytes of text at which an index is closed. Anchors with more go by single runs, so no index has twice as much.
INDEX_BYTES = 12_000_000
_NONE = np.iinfo(np.int64).max


def _segments(first: np.ndarray, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Anchor, text, first run and number of runs of all segments."""
    size = min(ANCHOR_WORDS, min_words)
    lowest = sequence_hashes(hashes, size)
    reach, width = min_words - size + 1, 1
    while width < reach:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(lowest)]
    run = np.flatnonzero(np.arange(len(lowest)) + min_words <= first[text + 1]) if len(lowest) else np.zeros(0, int)
    new = np.ones(len(run), bool)
    new[1:] = (np.diff(run) != 1) | (text[run[1:]] != text[run[:-1]]) | (lowest[run[1:]] != lowest[run[:-1]])
    begin = np.flatnonzero(new)
    return lowest[run[begin]], text[run[begin]], run[begin], np.diff(np.append(begin, len(run)))


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash in the only column, at the place that its highest FILTER_BITS bits name."""
    bit = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
    rows = hashes.select(F.shiftright(bit, 15).alias("row"), (bit % 32_768).alias("bit"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row["row"] * 4096 : (row["row"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes whose bit is set."""
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1)


def _repeated_anchors(documents: DataFrame, min_words: int) -> np.ndarray:
    """The filter of anchors found in more than one document."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for low, _, data, offsets in text_blocks(batch["text"], 8 << 20):
                words = split_words(data, offsets)
                anchor, text, _, _ = _segments(words.first, words.hashes, min_words)
                doc = ids[low + text]
                order = np.argsort(anchor, kind="stable")
                anchor, doc = anchor[order], doc[order]
                begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
                if len(begin):
                    lowest, highest = np.minimum.reduceat(doc, begin), np.maximum.reduceat(doc, begin)
                    yield pa.record_batch({"anchor": anchor[begin].view(np.int64), "low": lowest, "high": highest})

    found = documents.select("doc_id", "text").mapInArrow(anchors, "anchor bigint, low bigint, high bigint")
    return _filter(found.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("anchor"))


def _first_documents(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment, sorted by anchor, segment and document, the first document that holds each of its runs."""

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        words = all_words(table["words"].combine_chunks().view(pa.string()))
        sizes = np.diff(words.first)
        place = np.unique(words.hashes, return_inverse=True)[1]
        ends = np.cumsum(sizes + 1) - 1
        symbols = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
        inner = np.ones(len(symbols), bool)
        inner[ends] = False
        symbols[inner] = place + 1
        index = FmIndex(symbols, min_words)
        document = np.repeat(table["first_doc"].to_numpy(), sizes + 1)[index.order]
        runs = sizes - min_words + 1
        starts = gather(np.arange(len(symbols)), ends - sizes, runs)
        first = np.empty(len(starts), np.int64)
        for k in range(0, len(starts), 1 << 17):
            part = slice(k, k + (1 << 17))
            matched, low, high = index.matching_statistics(starts[part], min_words)
            held = np.flatnonzero(matched == min_words)
            intervals, which = np.unique(low[held], return_index=True)
            bounds = np.stack([intervals, high[held][which]], axis=1).ravel()
            lowest = np.minimum.reduceat(np.append(document, _NONE), bounds)[::2]
            first[part] = _NONE
            first[k + held] = lowest[np.searchsorted(intervals, low[held])]
        parts = [one.tobytes() for one in np.split(first, np.cumsum(runs)[:-1])]
        return pa.record_batch({"segment": table["segment"].combine_chunks(), "first_doc": table["first_doc"].combine_chunks(), "firsts": pa.array(parts, pa.binary())})

    held, length, last, latest = [], 0, None, None
    for batch in batches:
        segments = batch["segment"].to_numpy()
        again = np.concatenate([[segments[0] == latest], segments[1:] == segments[:-1]]) if len(batch) else np.zeros(0, bool)
        latest = segments[-1] if len(batch) else latest
        batch = batch.filter(pa.array(~again))
        anchors = batch["anchor"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(batch)] if len(batch) else [0]
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch["words"]).to_numpy())]) if len(batch) else [0]
        begin = 0
        for cut in cuts[:-1]:
            if length + sizes[cut] - sizes[begin] >= INDEX_BYTES and (cut or anchors[0] != last):
                held.append(batch.slice(begin, cut - begin))
                yield search(held)
                held, length, begin = [], 0, cut
        if len(batch):
            held.append(batch.slice(begin))
            length, last = length + sizes[-1] - sizes[begin], anchors[-1]
    if sum(map(len, held)):
        yield search(held)


def _single_runs(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each run of the segments, its place in the segment, and the first document of the segment."""
    for batch in batches:
        segment, first_doc = batch["segment"].to_numpy(), batch["first_doc"].to_numpy()
        for low, high, data, offsets in text_blocks(batch["words"].view(pa.string())):
            words = split_words(data, offsets)
            begin, runs = words.first[:-1], np.diff(words.first) - min_words + 1
            at = gather(np.arange(len(words.hashes)), begin, runs)
            yield pa.record_batch({
                "run": sequence_hashes(words.hashes, min_words)[at].view(np.int64), "segment": np.repeat(segment[low:high], runs),
                "at": at - np.repeat(begin, runs), "first_doc": np.repeat(first_doc[low:high], runs),
            })


def _first_documents_by_run(segments: DataFrame, min_words: int) -> DataFrame:
    """What `_first_documents` returns, found without an index: no task needs all segments of an anchor."""

    @F.arrow_udf("binary")
    def packed(firsts: pa.Array) -> pa.Array:
        return pa.array([one.values.to_numpy().tobytes() for one in firsts], pa.binary())

    runs = segments.mapInArrow(lambda batches: _single_runs(min_words, batches), "run bigint, segment bigint, at bigint, first_doc bigint")
    lowest = runs.groupBy("run").agg(F.min("first_doc").alias("first"))
    found = runs.join(lowest, "run").groupBy("segment", "first_doc").agg(F.sort_array(F.collect_list(F.struct("at", "first"))).alias("runs"))
    return found.select("segment", "first_doc", packed("runs.first").alias("firsts"))


def find_repeated_passages(documents: DataFrame, folder: str, min_words: int = 50) -> DataFrame:
    """The stretches of each text whose runs of `min_words` words also stand in a document of smaller doc_id.

    Returns doc_id, text_hash (xxhash64 of the text) and `passages`, an array of (first word, word after the last).
    Texts without any have no row. `folder` is a new shared one for the segments. Null texts and documents with a null
    doc_id neither repeat nor count as earlier ones; rows of one doc_id are one document.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    repeated = spark.sparkContext.broadcast(_repeated_anchors(keyed, min_words))

    def found_in(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Block by block: its first row, its words, and the segments with a repeated anchor."""
        for low, _, data, offsets in text_blocks(batch["text"]):
            words = split_words(data, offsets)
            anchor, text, begin, runs = _segments(words.first, words.hashes, min_words)
            some = _marked(repeated.value, anchor)
            if len(some):
                sizes = runs[some] + min_words - 1
                order = mix(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
                starts = np.cumsum(sizes) - sizes
                flat = gather(words.hashes, begin[some], sizes) * order[np.arange(int(sizes.sum())) - np.repeat(starts, sizes)]
                yield low, words, anchor[some], text[some], begin[some], sizes, mix(np.add.reduceat(flat, starts) + sizes.astype(np.uint64))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_hash = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for low, words, anchor, text, begin, sizes, segment in found_in(batch):
                yield pa.record_batch({
                    "anchor": anchor.view(np.int64), "segment": segment.view(np.int64), "doc_id": ids[low + text], "text_hash": text_hash[low + text],
                    "start": begin - words.first[text], "size": sizes, "octets": words.end[begin + sizes - 1] - words.begin[begin],
                })

    columns = "anchor bigint, segment bigint, doc_id bigint, text_hash bigint, start bigint, size bigint, octets bigint"
    keyed.withColumn("text_hash", F.xxhash64("text")).mapInArrow(places, columns).write.parquet(f"{folder}/places", compression="zstd")
    stored = spark.read.schema(columns).parquet(f"{folder}/places")
    distinct = stored.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.max("octets").alias("octets"))
    distinct.write.parquet(f"{folder}/segments", compression="zstd")
    distinct = spark.read.schema("anchor bigint, segment bigint, first_doc bigint, last_doc bigint, octets bigint").parquet(f"{folder}/segments")
    anchors = distinct.groupBy("anchor").agg(
        F.min("segment").alias("low"), F.max("segment").alias("high"), F.min("first_doc").alias("first"), F.max("last_doc").alias("last"), F.sum("octets").alias("octets"))
    varied = anchors.filter("low != high AND first != last")
    wanted = distinct.join(varied.select("anchor"), "anchor", "left_semi").select("segment", "first_doc")
    # the document is part of the hash, so that a text comes from one document only
    first_places = spark.sparkContext.broadcast(_filter(wanted.select(F.col("segment").bitwiseXOR(F.shiftleft("first_doc", 64 - FILTER_BITS)).alias("place"))))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for low, words, anchor, text, begin, sizes, segment in found_in(batch):
                doc = ids[low + text]
                some = _marked(first_places.value, segment ^ (doc.view(np.uint64) << np.uint64(64 - FILTER_BITS)))
                raw, ends = words.data.tobytes(), words.end[begin + sizes - 1]
                parts = [raw[a:b] for a, b in zip(words.begin[begin[some]].tolist(), ends[some].tolist(), strict=True)]
                yield pa.record_batch({"anchor": anchor[some].view(np.int64), "segment": segment[some].view(np.int64), "first_doc": doc[some], "words": pa.array(parts, pa.binary())})

    indexed = keyed.mapInArrow(texts, "anchor bigint, segment bigint, first_doc bigint, words binary")
    # few: each stands for INDEX_BYTES of different text
    large = varied.filter(F.col("octets") > INDEX_BYTES).select("anchor").collect()
    if large:
        spread = F.broadcast(spark.createDataFrame(large, "anchor bigint"))
        indexed.join(spread, "anchor", "left_semi").write.parquet(f"{folder}/large", compression="zstd")
        indexed = indexed.join(spread, "anchor", "left_anti")
    shards = indexed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "anchor").sortWithinPartitions("anchor", "segment", "first_doc")
    firsts = shards.mapInArrow(lambda batches: _first_documents(min_words, batches), "segment bigint, first_doc bigint, firsts binary")
    if large:
        apart = spark.read.schema("anchor bigint, segment bigint, first_doc bigint, words binary").parquet(f"{folder}/large")
        apart = apart.groupBy("segment").agg(F.min("first_doc").alias("first_doc"), F.min("words").alias("words"))
        firsts = firsts.union(_first_documents_by_run(apart, min_words))

    @F.arrow_udf("array<struct<begin: bigint, end: bigint>>")
    def earlier(doc_id: pa.Array, start: pa.Array, firsts: pa.Array) -> pa.Array:
        found = []
        for doc, begin, blob in zip(doc_id.to_pylist(), start.to_pylist(), firsts, strict=True):
            runs = np.flatnonzero(np.frombuffer(blob.as_buffer(), np.int64) < doc)
            cuts = np.flatnonzero(np.diff(runs) > 1)
            found.append([{"begin": begin + int(runs[a]), "end": begin + int(runs[b]) + min_words} for a, b in zip([0, *(cuts + 1)], [*cuts, -1], strict=True)] if len(runs) else None)
        return pa.array(found, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))

    held = stored.select("segment", "doc_id", "text_hash", "start", "size")
    searched = held.join(firsts, "segment").filter("doc_id = first_doc").select("doc_id", "text_hash", earlier("doc_id", "start", "firsts").alias("found")).filter("found IS NOT NULL")
    # a later document with an equal segment repeats it as a whole
    copied = held.join(distinct.filter("first_doc != last_doc").select("segment", "first_doc"), "segment").filter("doc_id > first_doc")
    whole = F.array(F.struct(F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")))
    passages = searched.union(copied.select("doc_id", "text_hash", whole.alias("found")))
    return passages.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_set("found")).alias("passages"))


def remove_repeated_passages(documents: DataFrame, folder: str, min_words: int = 50) -> DataFrame:
    """`documents` with passages cut from `text` that stand in a document of smaller doc_id, plus n_words and n_removed.

    Every word covered by a repeated run of `min_words` words goes, with the white space before it; runs are judged on the
    texts as they came. Other text stays as it is. All rows come back; null texts stay null and have 0 words.
    """
    found = find_repeated_passages(documents, folder, min_words).withColumnRenamed("doc_id", "_doc").withColumnRenamed("text_hash", "_hash").withColumnRenamed("passages", "_passages")
    joined = documents.join(found, (F.col("doc_id").cast("long") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
        kept, counts, removed = texts.to_pylist(), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for low, high, data, offsets in text_blocks(texts):
            words = split_words(data, offsets)
            counts[low:high] = np.diff(words.first)
            for row in range(low, high):
                if not passages[row].is_valid:
                    continue
                first, last = words.first[row - low], words.first[row - low + 1]
                gone = np.zeros(last - first + 1, np.int64)
                for one in passages[row].as_py():
                    gone[one["begin"]] += 1
                    gone[one["end"]] -= 1
                stays = np.cumsum(gone)[:-1] == 0
                removed[row] = len(stays) - stays.sum()
                ends = np.append(offsets[row - low], words.end[first:last])
                ends[-1] = offsets[row - low + 1] if stays[-1] else ends[-1]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], stays, [0]])))
                text = b"".join(data[ends[a] : ends[b]].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
                kept[row] = (text if stays[0] else text.lstrip()).decode()
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts), pa.array(removed)], names=["text", "n_words", "n_removed"])

    done = joined.withColumn("_cut", cut("text", "_passages"))
    return done.select(*[F.col("_cut.text").alias("text") if name == "text" else name for name in documents.columns if name not in ("n_words", "n_removed")], "_cut.n_words", "_cut.n_removed")
