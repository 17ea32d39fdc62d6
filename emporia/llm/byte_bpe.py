"""Byte-level BPE encoding and decoding by ranked merges in Spark expressions.

Documents are packed into blocks. Each block holds the words that are new in its partition as arrays of byte symbols, once
each, and higher-order functions fold the ranked merges over them: always the pair of lowest rank first, the leftmost
of equals. The documents then take the ids of their words. The rank map reaches the plan as a literal, through a scalar
subquery: merging symbols a and b gives entry `starts[a] + b` of `merges`, which also names a, so a pair without a rank is
recognised. Decoding joins the tokens' bytes with Spark functions alone.

While it is merged, a word is an array of numbers, one for each symbol: the rank of its merge with the next symbol in
the highest bits, then its first byte's place in the word, then the symbol. The least number is thus the next merge.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.words import distinct_spans, gather

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are merged with a heap, whose time doesn't grow with the square of their length.
LONG_WORD = 200
#: Documents in a block. Larger ones repeat fewer words but take more memory.
BLOCK_ROWS = 500
#: Distinct words that a task remembers before it begins anew.
KNOWN_WORDS = 200_000
#: Bits of a symbol, and of a place in a word of up to LONG_WORD bytes with an end symbol on either side.
_BITS, _PLACE_BITS = 18, 8
_LOW = _BITS + _PLACE_BITS


@dataclass
class RankMap:
    """Ranks of byte strings, and the same as merges of two symbols; `starts` ends with a symbol that merges with none."""

    ranks: dict[bytes, int]
    starts: np.ndarray
    merges: np.ndarray


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: a line for each token with its bytes in base 64 and its rank. Read by Spark, from any store."""
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in spark.read.text(path).collect() if row[0].strip())}


def rank_map(ranks: dict[bytes, int]) -> RankMap:
    """Lay the merges of every left symbol into one array, each row at the first start where its entries are free."""
    pairs: dict[int, list[tuple[int, int]]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.setdefault(left, []).append((right, rank))
    size, entries = max(ranks.values()) + 1, sum(map(len, pairs.values()))
    room = 4 * entries + size
    used, starts = np.zeros(room + 2 * size, bool), np.zeros(size + 1, np.int64)
    merges = np.full(room + 2 * size, (size + 1) << _BITS, np.int64)
    low = 0
    for left in sorted(pairs, key=lambda k: -len(pairs[k])):
        right, rank = np.array(pairs[left]).T
        # a short row fits nearly anywhere; the search for it begins where the last one of its length ended
        at, width = (low, 2048) if len(right) < 16 else (0, room)
        while True:
            taken = np.zeros(min(width, room - at), bool)
            for b in right:
                taken |= used[at + b : at + b + len(taken)]
            if not taken.all():
                break
            at += len(taken)
        start = at + int(taken.argmin())
        low = start if len(right) < 16 else low
        starts[left], used[start + right], merges[start + right] = start, True, (left << _BITS) + rank
    return RankMap(ranks, starts, merges[: int(np.flatnonzero(used).max(initial=0)) + size + 2])


def merge_long(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """The same merges for one long word, kept in a heap."""
    parts = {k: word[k : k + 1] for k in range(len(word))}
    after, before = {k: k + 1 for k in parts}, {k: k - 1 for k in parts}
    heap: list[tuple[int, int, bytes]] = []

    def offer(at: int) -> None:
        if at in parts and after[at] in parts and (rank := ranks.get(parts[at] + parts[after[at]])) is not None:
            heapq.heappush(heap, (rank, at, parts[at] + parts[after[at]]))

    for k in range(len(word)):
        offer(k)
    while heap:
        _, at, both = heapq.heappop(heap)
        if at in parts and after[at] in parts and parts[at] + parts[after[at]] == both:
            gone = after[at]
            parts[at], after[at] = both, after[gone]
            del parts[gone]
            before[after[at]] = at
            offer(at)
            offer(before[at])
    return [ranks[parts[k]] for k in sorted(parts)]


def unmerged(words: list[np.ndarray], table: RankMap) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words' symbols before any merge, and how many each word has. An end symbol on either side spares the edges."""
    end = np.array([len(table.starts) - 1], np.int64)
    symbols = np.concatenate([np.zeros(0, np.int64), *(part for word in words for part in (end, word, end))])
    counts = np.fromiter(map(len, words), np.int64, len(words)) + 2
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = table.merges[table.starts[symbols] + np.append(symbols[1:], end)[: len(symbols)]] ^ (symbols << _BITS)
    ranks[np.cumsum(counts) - 1] = 1 << _BITS
    return (ranks << _LOW) + (np.minimum(place, (1 << _PLACE_BITS) - 1) << _BITS) + symbols, counts


def merge_word(word: Column, starts: Column, merges: Column) -> Column:
    """Fold the ranked merges over the numbers of one word."""
    symbol, low, rest = (1 << _BITS) - 1, (1 << _LOW) - 1, F.lit(1 << 30)

    def ranked(number: Column, left: Column, right: Column) -> Column:
        rank = F.get(merges, F.get(starts, left) + right).bitwiseXOR(F.shiftleft(left, _BITS))
        return F.shiftleft(rank, _LOW) + number

    def merge(state: Column, _: Column) -> Column:
        def at_place(at: Column, best: Column) -> Column:
            both, before = F.shiftright(best, _LOW), F.get(state, at - 2)
            merged = F.array(
                ranked(before.bitwiseAND(low), before.bitwiseAND(symbol), both),
                ranked(best.bitwiseAND(low - symbol) + both, both, F.get(state, at + 1).bitwiseAND(symbol)),
            )
            return F.concat(F.slice(state, F.lit(1), at - 2), merged, F.slice(state, at + 2, rest))

        def of_least(best: Column) -> Column:
            place = F.array(F.array_position(state, best).cast("int"))
            return F.when(best >= 1 << (_BITS + _LOW), state).otherwise(F.aggregate(place, state, lambda _, at: at_place(at, best)))

        return F.aggregate(F.array(F.array_min(state)), state, lambda _, best: of_least(best))

    # longer words come merged
    return F.when((F.size(word) < 4) | (F.size(word) > LONG_WORD + 2), word).otherwise(F.aggregate(F.slice(word, F.lit(4), rest), word, merge))


def _ragged(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns of `documents` but `text`, with `ids` (array of int), the token ids of the whole text.

    Each match of `pattern` is encoded separately; there are no special tokens. Null and empty texts have no ids. Every
    row comes back, repeated ones too. A column `ids` of the input is replaced. No data is shuffled.
    """
    if max(ranks.values()) >= (1 << _BITS) - 2:
        raise ValueError(f"ranks must be below {(1 << _BITS) - 2}")
    table = rank_map(ranks)
    byte_rank = np.array([ranks[bytes([k])] for k in range(256)], np.int64)
    others = [name for name in documents.columns if name not in ("text", "ids")]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text")
    row_kind = rows.schema["row"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        place: dict[str, int] = {}
        for batch in (whole.slice(k, BLOCK_ROWS) for whole in batches for k in range(0, len(whole), BLOCK_ROWS)):
            spans, documents_spans = distinct_spans(batch["text"])
            if len(place) > KNOWN_WORDS:
                place = {}
            known = len(place)
            cut = [[place.setdefault(piece, len(place)) for piece in split.findall(span.decode())] for span in spans]
            counts = np.fromiter(map(len, cut), np.int64, len(cut))
            flat = np.fromiter((k for one in cut for k in one), np.int32, int(counts.sum()))
            starts = np.cumsum(counts) - counts
            every = np.concatenate([np.zeros(0, np.int32), *documents_spans])
            sizes = np.array([counts[one].sum() for one in documents_spans], np.int64)
            words = []
            for piece in islice(place, known, None):
                raw = piece.encode()
                whole = table.ranks.get(raw)
                words.append([whole] if whole is not None else merge_long(table.ranks, raw) if len(raw) > LONG_WORD else byte_rank[np.frombuffer(raw, np.uint8)])
            numbers, lengths = unmerged(words, table)
            one_row = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
            yield pa.RecordBatch.from_arrays([
                one_row(batch["row"]),
                one_row(_ragged(gather(flat, starts[every], counts[every]), sizes)),
                pa.array([known]), one_row(_ragged(numbers, lengths)),
            ], names=["rows", "places", "known", "words"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # blocks come in the order in which the same task packed them
        ids, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch, k in ((batch, k) for batch in batches for k in range(len(batch))):
            words, places = batch["words"][k].values, batch["places"][k].values
            if batch["known"][k].as_py() == 0:
                ids, counts = ids[:0], counts[:0]
            sizes, offsets = np.diff(words.offsets.to_numpy()) - 2, words.offsets.to_numpy()[:-1]
            merged = gather(words.values.to_numpy(zero_copy_only=False), offsets + 1, sizes) & ((1 << _BITS) - 1)
            ids, counts = np.concatenate([ids, merged.astype(np.int32)]), np.concatenate([counts, sizes])
            bounds = places.offsets.to_numpy()
            every = places.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
            ends = np.concatenate([[0], np.cumsum(counts[every])])[bounds - bounds[0]]
            tokens = gather(ids, (np.cumsum(counts) - counts)[every], counts[every])
            yield pa.RecordBatch.from_arrays([batch["rows"][k].values, _ragged(tokens, np.diff(ends))], names=["row", "ids"])

    blocks = rows.mapInArrow(pack, f"rows: array<{row_kind}>, places: array<array<int>>, known: bigint, words: array<array<bigint>>")
    literals = [_literal(documents.sparkSession, name, pa.array(getattr(table, name))) for name in ("starts", "merges")]
    merged = blocks.select("*", *literals).select("rows", "places", "known", F.transform("words", lambda word: merge_word(word, F.col("starts"), F.col("merges"))).alias("words"))
    encoded = merged.mapInArrow(unpack, f"row: {row_kind}, ids: array<int>")
    return encoded.select(*[F.col("row")[name].alias(name) for name in others], "ids")


def _literal(spark: SparkSession, name: str, values: pa.Array) -> Column:
    """An array as a column that is read once and then a literal of the plan."""
    one = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return spark.createDataFrame(pa.table({name: one})).scalar().alias(name)


def decode_ids(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`rows` with `decoded`, the bytes that their `ids` stand for, joined. Null ids give null, no ids empty bytes.

    An id without a token raises an error.
    """
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    tokens = _literal(rows.sparkSession, "_pieces", pa.array(pieces, pa.string()))
    piece = lambda one: F.coalesce(F.get("_pieces", one), F.raise_error(F.concat(F.lit("no token has the id "), one.cast("string"))).cast("string"))
    return rows.withColumn("_pieces", tokens).withColumn("decoded", F.unhex(F.array_join(F.transform("ids", piece), ""))).drop("_pieces")
