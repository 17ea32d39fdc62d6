"""Groups of texts whose sets of word n-grams have a high Jaccard similarity, without comparing all pairs.

Equal sets count as one. Sets are cut into parts by the hashes of their n-grams, into more parts than similar sets can
differ in, so that two similar sets have a whole part in common. The sets that share a part with the smallest set of
that part are its fan, and two similar sets always stand in one fan. A first round links each set to the smallest one it
shares most parts with, which joins large groups of near copies at once. A second round compares the sets of a fan that
are still in different groups. Both rounds look at sketches first, a few bits for each n-gram, which tell most different
sets apart without a doubt; whole sets are moved only where sketches are alike. What is stored and shuffled follows the
texts, not the pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.words import mix, sequence_hashes, split_words, text_blocks, whole_hash

#: Sets of a fan are compared in blocks of about this many n-grams (8 MB).
BLOCK_GRAMS = 1 << 20
#: Whole sets leave a Python worker in batches of about this many bytes.
BATCH_BYTES = 1 << 24
FILTER_BITS = 24


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row and sorted distinct n-gram hashes of each text; A-Z count as a-z. A shorter text is one n-gram."""
    for low, high, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True)
        grams = sequence_hashes(words.hashes, n)
        bounds = words.first.tolist()
        for row, first, last in zip(range(low, high), bounds[:-1], bounds[1:], strict=True):
            if last - first >= n:
                yield row, np.unique(grams[first : last - n + 1])
            else:
                yield row, np.array([whole_hash(words.hashes[first:last])] if last > first else [], np.uint64)


def _set_hash(grams: np.ndarray) -> int:
    return int(mix(np.array([grams.sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def sketch(grams: np.ndarray) -> bytes:
    """For each of 2 to 4 times as many bits as n-grams whether an odd number of n-grams falls on it.

    Each n-gram that only one of two sets has changes one bit, so the sets differ in at least as many n-grams as bits.
    """
    bits = max(64, 1 << (2 * len(grams) - 1).bit_length()) if len(grams) else 64
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches (the last axis holds their 64-bit words) as they would be with only `width` words."""
    while sketches.shape[-1] > width:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def _once(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hash and n-grams of the distinct sets of two n-grams or more. A smaller set is similar to none but its equals."""
    seen = set()
    for _, grams in shingle_sets(texts, n):
        if len(grams) > 1 and (key := _set_hash(grams)) not in seen:
            seen.add(key)
            yield key, grams


def _summaries(documents: DataFrame, n: int) -> DataFrame:
    """A row (doc_id, text_hash, size, set, sketch) for each document."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), _set_hash(grams), sketch(grams)) for _, grams in shingle_sets(batch["text"], n)]
            columns = [pa.array([one[k] for one in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], *columns], names=["doc_id", "text_hash", "size", "set", "sketch"])

    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(summarise, "doc_id bigint, text_hash bigint, size bigint, set bigint, sketch binary")


def size_classes(percent: int) -> tuple[list[int], list[tuple[int, int]]]:
    """The least size of each class, and for each class into how many parts it cuts a set and how many of them may be empty.

    Similar sets are of the same or of neighbouring classes. They differ in a bounded number of n-grams, so of one part more
    than that, and as many again as may be empty, one that is not empty is equal. No parts are needed where only equal
    sets are similar. One part stands for each n-gram by itself, where sets are too small for their differences.
    """
    least = [2]
    while least[-1] < 1 << 40:
        least.append(100 * least[-1] // percent + 1)
    parts = []
    for k, after in enumerate(least[1:]):
        differences = 2 * (after - 1) * (100 - percent) // (100 + percent)
        empty = 1 + differences // 8
        enough = 2.8 * (differences + 1) <= least[max(k - 1, 0)] + 4
        parts.append((0 if differences == 0 else differences + 1 + empty if enough else 1, empty))
    return least, parts


def part_hashes(grams: np.ndarray, parts: int, empty: int) -> np.ndarray:
    """A hash of each part of a sorted set. A set with more than `empty` empty parts is also cut in other ways, until one has fewer."""
    if parts < 2:
        return grams[: parts * len(grams)]
    starts, found = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts), []
    while True:
        at = np.searchsorted(grams, starts)
        full = np.diff(at, append=len(grams)) > 0
        found.append(np.add.reduceat(grams, at[full]))
        if parts - len(found[-1]) <= empty:
            return np.concatenate(found)
        grams = np.sort(mix(grams + np.uint64(1)))


def _parts(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The parts of each set, cut as in its own class of sizes and as in the next one."""
    least, classes = size_classes(percent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], [np.zeros(0, np.uint64)]
            for key, grams in _once(batch["text"], n):
                own = bisect_right(least, len(grams)) - 1
                for k in (own, own + 1):
                    keys.append(key)
                    found.append(part_hashes(grams, *classes[k]) + np.uint64(k))
            counts = np.fromiter(map(len, found[1:]), np.int64, len(keys))
            yield pa.record_batch({"part": mix(np.concatenate(found)).view(np.int64), "set": np.repeat(np.array(keys, np.int64), counts)})

    return documents.select("text").mapInArrow(cut, "part bigint, set bigint")


def _maybe_similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose sketches rule out that the sets are similar."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        found = []
        for a, b, size in zip(left, right, sizes.to_pylist(), strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            width = min(len(a), len(b))
            apart = int(np.bitwise_count(folded(a, width) ^ folded(b, width)).sum())
            found.append((100 + percent) * apart <= (100 - percent) * size)
        return pa.array(found, pa.bool_())

    left, right = (sketches.select(F.col("set").alias(name), F.col("sketch").alias(f"{name}_sketch"), F.col("size").alias(f"{name}_size")) for name in "ab")
    return pairs.join(left, "a").join(right, "b").filter(alike("a_sketch", "b_sketch", F.col("a_size") + F.col("b_size"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least `percent` percent of their union in common."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    left, right = (sets.select(F.col("set").alias(name), F.col("grams").alias(f"{name}_grams")) for name in "ab")
    return pairs.join(left, "a").join(right, "b").filter(similar("a_grams", "b_grams")).select("a", "b")


def _sets(documents: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """The whole sets of those in `wanted` (set), and of a few more that its filter of 2 MB doesn't tell apart."""
    bit = F.shiftrightunsigned("set", 64 - FILTER_BITS)
    rows = wanted.select(F.shiftright(bit, 15).alias("row"), (bit % 32_768).alias("bit"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row["row"] * 4096 : (row["row"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, blobs, size = [], [], 0
            for key, grams in _once(batch["text"], n):
                at = (key & (1 << 64) - 1) >> 64 - FILTER_BITS
                if bits[at >> 3] >> (at & 7) & 1:
                    keys.append(key)
                    blobs.append(grams.tobytes())
                    size += len(blobs[-1])
                if size > BATCH_BYTES:
                    yield packed(keys, blobs)
                    keys, blobs, size = [], [], 0
            yield packed(keys, blobs)

    def packed(keys: list[int], blobs: list[bytes]) -> pa.RecordBatch:
        sizes = pa.array([len(blob) // 8 for blob in blobs], pa.int64())
        return pa.record_batch([pa.array(keys, pa.int64()), sizes, pa.array(blobs, pa.binary())], names=["set", "size", "grams"])

    return documents.select("text").mapInArrow(collect, "set bigint, size bigint, grams binary")


def _apart(fans: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The sets of each fan that has several groups, dealt over blocks (lead, one, other) of bounded size.

    In each fan the sets outside the group of its smallest set (`one_side`) are to be compared with all others (`other_side`).
    """
    of_set, of_lead = (groups.select(F.col("key").alias(name), F.col("label").alias(label)) for name, label in (("set", "label"), ("lead", "main")))
    grouped = fans.join(sketches.select("set", "size"), "set").join(of_set, "set", "left").join(of_lead, "lead", "left")
    group = F.coalesce("label", "set")
    members = grouped.select("lead", "set", "size", group.alias("group"), (group != F.coalesce("main", "lead")).alias("apart"))
    blocks = members.groupBy("lead").agg(*[F.ceil(F.sum(size) / BLOCK_GRAMS).alias(name) for name, size in (("ones", F.when(F.col("apart"), F.col("size"))), ("others", F.col("size")))])
    members = members.join(blocks.filter("ones > 0"), "lead")
    block, every = (lambda count: F.pmod(F.xxhash64("set"), count)), (lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)))
    ones = members.filter("apart").select("lead", "set", "group", block("ones").alias("one"), every("others").alias("other"), F.lit(True).alias("one_side"), F.lit(False).alias("other_side"))
    others = members.select("lead", "set", "group", every("ones").alias("one"), block("others").alias("other"), F.lit(False).alias("one_side"), F.lit(True).alias("other_side"))
    return ones.union(others).groupBy("lead", "one", "other", "set", "group").agg(F.bool_or("one_side").alias("one_side"), F.bool_or("other_side").alias("other_side"))


def _range(sizes: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """Where in ascending `sizes` those stand that a set similar to one of `size` can have."""
    return int(np.searchsorted(sizes, -(-percent * size // 100))), int(np.searchsorted(sizes, 100 * size // percent, "right"))


def _worth_comparing(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of `placed` whose set may, by its sketch, be similar to one of another group in its block."""

    def choose(block: pa.Table) -> pa.Table:
        block = block.sort_by("size").combine_chunks()
        group, sizes, one, other = (block[name].to_numpy() for name in ("group", "size", "one_side", "other_side"))
        words = [np.frombuffer(blob.as_buffer(), np.uint64) for blob in block["sketch"]]
        widths, wanted = np.fromiter(map(len, words), np.int64, len(words)), np.zeros(len(words), bool)
        level, first, rows = 0, 0, np.zeros((0, 0), np.uint64)
        for k in np.flatnonzero(one).tolist():
            low, high = _range(sizes, sizes[k], percent)
            if widths[low] != level:
                # sizes ascend, and so do the widths to which sketches are folded; similar sets are less than twice as large
                level, first = widths[low], int(np.searchsorted(widths, widths[low]))
                rows = np.stack([folded(one_set, level) for one_set in words[first : int(np.searchsorted(widths, 4 * level, "right"))]])
            apart = np.bitwise_count(rows[low - first : high - first] ^ rows[k - first]).sum(axis=1, dtype=np.int64)
            near = ((100 + percent) * apart <= (100 - percent) * (sizes[k] + sizes[low:high])) & other[low:high] & (group[low:high] != group[k])
            wanted[low:high] |= near
            wanted[k] |= near.any()
        return block.filter(pa.array(wanted)).select(columns)

    columns = placed.columns
    kinds = ", ".join(f"{name} {kind}" for name, kind in placed.dtypes)
    return placed.join(sketches, "set").groupBy("lead", "one", "other").applyInArrow(choose, kinds)


def _compared(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) of sets of different groups in each block: enough of them to join all that are linked."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("size").combine_chunks()
        keys, group, sizes, one, other = (block[name].to_numpy() for name in ("set", "group", "size", "one_side", "other_side"))
        grams = np.concatenate([np.frombuffer(blob.as_buffer(), np.uint64) for blob in block["grams"]])
        distinct, grams = np.unique(grams, return_inverse=True)
        ends, marks, group, found = np.cumsum(sizes), np.zeros(len(distinct), np.int32), group.copy(), []
        for k in np.flatnonzero(one).tolist():
            low, high = _range(sizes, sizes[k], percent)
            open_pairs = other[low:high] & (group[low:high] != group[k])
            if not open_pairs.any():
                continue
            own, begin = grams[ends[k] - sizes[k] : ends[k]], ends[low:high] - sizes[low:high]
            marks[own] = 1
            common = np.add.reduceat(marks[grams[begin[0] : ends[high - 1]]], begin - begin[0])
            marks[own] = 0
            near = low + np.flatnonzero(open_pairs & (100 * common >= percent * (sizes[k] + sizes[low:high] - common)))
            # one link joins a whole group, which needs no other
            joined, first = np.unique(group[near], return_index=True)
            found += [(keys[k], keys[j]) for j in near[first].tolist()]
            if len(joined):
                group[np.isin(group, joined)] = group[k]
        return pa.table({name: pa.array([pair[side] for pair in found], pa.int64()) for side, name in enumerate("ab")})

    return placed.join(sets, "set").groupBy("lead", "one", "other").applyInArrow(compare, "a bigint, b bigint")


def group_similar(documents: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of `documents` its doc_id, n_shingles (the size of its set), component_id and text_hash (xxhash64).

    Texts link where their sets of `words`-word n-grams share at least `percent` percent of their union. component_id is the
    smallest doc_id reachable by links. A text shorter than `words` is one n-gram; null and blank texts have none and
    are linked with nothing. Rows with a null doc_id link others but take no part in the choice of the smallest, and
    a group without any doc_id has a null one. `folder` is a new shared one for intermediate tables. `percent` must be over
    50, since a text of one n-gram is taken to resemble only its equals.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50")
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    described = stored(_summaries(rows, words), "summaries")
    by_part = Window.partitionBy("part")
    met = _parts(rows, words, percent).select("set", F.min("set").over(by_part).alias("lead"), F.max("set").over(by_part).alias("last")).filter("lead != last")
    fans = stored(met.groupBy("lead", "set").agg(F.count("*").alias("common")), "fans")
    sketches = stored(described.join(fans.select("set").distinct(), "set", "left_semi").select("set", "size", "sketch").dropDuplicates(["set"]), "sketches")
    nearest = fans.filter("set != lead").groupBy(F.col("set").alias("a")).agg(F.max_by("lead", F.struct("common", "lead")).alias("b"))
    pairs = stored(_maybe_similar(nearest, sketches, percent), "pairs")
    sets = stored(_sets(rows, words, pairs.select(F.explode(F.array("a", "b")).alias("set"))).dropDuplicates(["set"]), "sets")
    first_links = stored(_verified(pairs, sets, percent), "first_links")
    groups = connected_components(first_links, f"{folder}/first_groups")
    placed = stored(_worth_comparing(_apart(fans.select("lead", "set"), groups, sketches), sketches, percent), "apart")
    more_sets = stored(_sets(rows, words, placed.select("set")).dropDuplicates(["set"]), "more_sets")
    more_links = stored(_compared(placed, more_sets, percent), "more_links")
    if not more_links.isEmpty():
        groups = connected_components(first_links.union(more_links), f"{folder}/groups")

    labelled = described.join(groups, F.col("set") == F.col("key"), "left").select("doc_id", "text_hash", "size", F.coalesce("label", "set").alias("group"))
    smallest = labelled.filter("size > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    alone = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "group", "left").select("doc_id", F.col("size").alias("n_shingles"), alone.alias("component_id"), "text_hash")


def keep_one_of_each_group(documents: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` without those similar to one of smaller doc_id, directly or through others, and without repeated rows.

    Rows with null or blank text or a null doc_id stay, repeated ones too.
    """
    found = group_similar(documents, folder, words, percent).filter("component_id != doc_id")
    gone = found.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_gone")).distinct()
    hashed = documents.withColumn("_text", F.xxhash64("text"))
    kept = hashed.join(gone, (F.col("doc_id").cast("long") == F.col("_doc")) & (F.col("_text") == F.col("_gone")), "left_anti")
    comparable = F.col("doc_id").isNotNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    own = F.when(~comparable, F.monotonically_increasing_id())
    return kept.withColumn("_own", own).dropDuplicates(["doc_id", "_text", "_own"]).drop("_text", "_own")
