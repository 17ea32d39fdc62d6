"""Removal of texts that contain benchmark items, found by greedy string tiling.

Runs of `seed_words` words that a text shares with an item seed the search. The longest match is marked first, then
the longest among what is left, and so on; no word is used twice. A text is contaminated where the tiles cover
enough of an item, in whatever order its passages stand. Case and punctuation do not count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.words import sequence_hashes, split_words, text_blocks

SEED_WORDS = 5
COVERAGE = 0.5
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
_OVERLAPS = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<text_word: int, item_word: int, words: int>>>>"


@dataclass
class Seeds:
    """Items with their numbers of words, and for each seed hash, in order, the item and position it stands at."""

    items: list
    sizes: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    seed_words: int


def _seeds(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running hashes of n words with the text and the position each starts at; none crosses from text to text."""
    found = sequence_hashes(hashes, n)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(found)]
    position = np.arange(len(found)) - first[text]
    inside = position + n <= np.diff(first)[text]
    return found[inside], text[inside], position[inside]


def item_seeds(items: list, texts: pa.Array, seed_words: int = SEED_WORDS) -> Seeds:
    """Seeds of a bounded block of benchmark items."""
    parts, sizes = [(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))], [np.zeros(0, int)]
    for low, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True, plain=True)
        hashes, text, position = _seeds(words.hashes, words.first, seed_words)
        parts.append((hashes, text + low, position))
        sizes.append(np.diff(words.first))
    hashes, item, position = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(hashes, kind="stable")
    return Seeds(items, np.concatenate(sizes), hashes[order], item[order], position[order], seed_words)


def tile(text_at: np.ndarray, item_at: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Tiles (position in the text, position in the item, words) from shared seeds, the longest first."""
    tiles = []
    while len(text_at):
        order = np.lexsort([text_at, text_at - item_at])
        text_at, item_at = text_at[order], item_at[order]
        breaks = np.flatnonzero((np.diff(text_at) != 1) | (np.diff(item_at) != 1)) + 1
        begin = np.concatenate([[0], breaks])
        runs = np.diff(np.append(begin, len(text_at)))
        longest = int(np.lexsort([text_at[begin], -runs])[0])
        at, of, length = int(text_at[begin[longest]]), int(item_at[begin[longest]]), int(runs[longest]) + seed_words - 1
        tiles.append((at, of, length))
        free = (text_at + seed_words <= at) | (text_at >= at + length)
        free &= (item_at + seed_words <= of) | (item_at >= of + length)
        text_at, item_at = text_at[free], item_at[free]
    return tiles


def overlaps(seeds: Seeds, texts: pa.Array, coverage: float) -> list[list[dict]]:
    """For each text the items of which its tiles cover at least the share `coverage`."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(seeds.hashes) == 0:
        return found
    for low, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True, plain=True)
        hashes = sequence_hashes(words.hashes, seeds.seed_words)
        begin = np.searchsorted(seeds.hashes, hashes)
        hit = np.flatnonzero(seeds.hashes[np.minimum(begin, len(seeds.hashes) - 1)] == hashes)
        text = np.searchsorted(words.first, hit, "right") - 1
        inside = hit + seeds.seed_words <= words.first[text + 1]
        hit, text = hit[inside], text[inside]
        counts = np.searchsorted(seeds.hashes, hashes[hit], "right") - begin[hit]
        at = np.repeat(begin[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text, place, item, position = np.repeat(text, counts), np.repeat(hit - words.first[text], counts), seeds.item[at], seeds.position[at]
        order = np.lexsort([item, text])
        pairs = np.flatnonzero(np.diff(text[order], prepend=-1) | np.diff(item[order], prepend=-1))
        for one in np.split(order, pairs[1:]) if len(order) else []:
            size = int(seeds.sizes[item[one[0]]])
            reach = np.unique(position[one])
            # what all seeds together touch bounds what tiles can cover
            if np.minimum(np.diff(reach, append=reach[-1] + seeds.seed_words), seeds.seed_words).sum() < coverage * size:
                continue
            tiles = tile(place[one], position[one], seeds.seed_words)
            matched = sum(length for _, _, length in tiles)
            if matched >= coverage * size:
                found[low + int(text[one[0]])].append({"item_id": seeds.items[item[one[0]]], "coverage": matched / size, "tiles": [{"text_word": a, "item_word": b, "words": c} for a, b, c in tiles]})
    return found


def _search(seeds: Seeds, coverage: float) -> Callable[[str], Column]:
    tiles = pa.list_(pa.struct([("text_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", tiles)]))

    @F.arrow_udf(_OVERLAPS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(overlaps(seeds, texts, coverage), kind)

    return search


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed_words: int = SEED_WORDS) -> DataFrame:
    """`documents` with `overlaps`: the benchmark items each text contains, with coverage and tiles; empty for clean texts.

    `benchmark` holds item_id (long) and text. It is searched for in blocks of at most about BLOCK_BYTES, one pass
    over the documents for each, so a benchmark of any size can be used. Every document comes back, repeated ones too.
    Null and empty texts overlap with nothing, nor do items of fewer than `seed_words` words. Repeated items count once each.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    result = documents.withColumn("overlaps", F.array().cast(_OVERLAPS))
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").toArrow()
        seeds = item_seeds(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), seed_words)
        found = _search(seeds, coverage)("text")
        result = result.withColumn("overlaps", found if block == 0 else F.concat("overlaps", found))
    return result


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they were."""
    found = find_benchmark_overlaps(documents.withColumn("_row", F.struct("*")).select("_row", "text"), benchmark, coverage)
    return found.filter(F.size("overlaps") == 0).select("_row.*")
