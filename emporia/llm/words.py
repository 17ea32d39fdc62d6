"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy over the UTF-8 bytes.

A word is a maximal run of bytes other than blank and tab to carriage return. All functions take texts
in blocks of bounded size, so memory follows the block (or the longest single text), never the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Only the GNU C library has this function; others return memory by themselves.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: For plain words: every ASCII byte that is no letter or digit separates them.
_SEPARATOR_PLAIN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _constants(n: int, seed: int) -> np.ndarray:
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    return mix(steps) | np.uint64(1)


_BYTE = _constants(256, 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _constants(4096, 2)
_ORDER = _constants(4096, 3)


@dataclass
class Words:
    """The words of some texts. Text i has words first[i]:first[i + 1]; word j has bytes begin[j]:end[j] of data."""

    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def free_memory() -> None:
    """Give unused memory back to the system. Python workers live on from stage to stage, so what they keep adds up."""
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks (from row, to row, bytes, offsets) of about `most` bytes; a longer text is a block of its own. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to
    free_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of `data` belong to words, where words begin and end, and the number of words before each text."""
    n = len(data)
    inside = ~(_SEPARATOR_PLAIN if plain else _SEPARATOR)[data]
    before = np.empty(n + 1, bool)
    before[0], before[1:] = False, inside
    before[offsets] = False
    begin = np.flatnonzero(inside & ~before[:n])
    after = np.empty(n + 1, bool)
    after[n], after[:n] = False, inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return inside, begin, end, np.searchsorted(begin, offsets)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, plain: bool = False) -> Words:
    """Words of the texts that lie one after another in `data`; `lower` hashes A-Z as a-z, `plain` drops punctuation."""
    n = len(data)
    inside, begin, end, first = word_bounds(data, offsets, plain)
    if len(begin) == 0:
        return Words(data, offsets, begin, end, first, np.zeros(0, np.uint64))
    length = end - begin
    place = _PLACE if length.max() <= len(_PLACE) else _constants(int(length.max()), 2)
    head = int(begin[0])
    spread = np.diff(np.append(begin, n))
    at = np.arange(head, n, dtype=np.int64) - np.repeat(begin, spread)
    np.minimum(at, len(place) - 1, out=at)
    parts = (_BYTE_LOWER if lower else _BYTE)[data[head:]] * place[at]
    parts[~inside[head:]] = 0
    hashes = mix(np.add.reduceat(parts, begin - head) + length.astype(np.uint64))
    return Words(data, offsets, begin, end, first, hashes)


def all_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a bounded sample of texts at once, split block by block."""
    parts = [split_words(data, offsets, lower) for _, _, data, offsets in text_blocks(texts)]
    if not parts:
        return split_words(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bytes_before = np.cumsum([0, *(len(one.data) for one in parts)])
    words_before = np.cumsum([0, *(len(one.hashes) for one in parts)])
    moved = lambda name, before: [getattr(one, name) + k for one, k in zip(parts, before[:-1], strict=True)]
    ends = lambda name, before: np.concatenate([[0], *(one[1:] for one in moved(name, before))])
    return Words(
        np.concatenate([one.data for one in parts]), ends("offsets", bytes_before), np.concatenate(moved("begin", bytes_before)),
        np.concatenate(moved("end", bytes_before)), ends("first", words_before), np.concatenate([one.hashes for one in parts]),
    )


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive words, whatever text they belong to."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    order = _ORDER if n <= len(_ORDER) else _constants(n, 3)
    total = hashes[:count] * order[0]
    for k in range(1, n):
        total += hashes[k : k + count] * order[k]
    return mix(total)


def whole_hash(hashes: np.ndarray) -> np.uint64:
    """One hash of a whole sequence, unlike that of any longer or shorter one."""
    order = _constants(len(hashes), 3)
    return mix(np.array([(hashes * order).sum() + np.uint64(len(hashes))], np.uint64))[0]


def split_spans(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Spans that tile the texts: white space and the word after it, or the white space that ends a text.

    Byte-level tokenizers always cut between two spans, so texts can be encoded span by span. Where a word may end
    in white space beyond ASCII it is joined with what follows, since such runs are encoded as one.
    """
    n = len(data)
    word = split_words(data, offsets)
    last, before, third = (np.where(word.end >= k, data[np.maximum(word.end - k, 0)] if n else 0, 0) for k in (1, 2, 3))
    spaced = (before == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third == 0xE1) & (before == 0x9A) | (third == 0xE2) & (before <= 0x81) | (third == 0xE3) & (before == 0x80)
    cut = np.zeros(n + 1, bool)
    cut[word.end[~spaced]] = True
    cut[offsets] = True
    begin = np.flatnonzero(cut[:n])
    if len(begin) == 0:
        return Words(data, offsets, begin, begin, np.zeros_like(offsets), np.zeros(0, np.uint64))
    lengths = np.diff(np.append(begin, n))
    place = _PLACE if lengths.max() <= len(_PLACE) else _constants(int(lengths.max()), 2)
    parts = _BYTE[data] * place[np.arange(n) - np.repeat(begin, lengths)]
    return Words(data, offsets, begin, begin + lengths, np.searchsorted(begin, offsets), mix(np.add.reduceat(parts, begin) + lengths.astype(np.uint64)))


def distinct_spans(texts: pa.Array) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct spans of a bounded column of texts, and for each text the places of its spans among them."""
    seen, found = [np.zeros(0, np.uint64)], []
    hashes, pieces, sizes = [], [], []
    for _, _, data, offsets in text_blocks(texts):
        span = split_spans(data, offsets)
        unique, first = np.unique(span.hashes, return_index=True)
        raw = data.tobytes()
        pieces += [raw[a:b] for a, b in zip(span.begin[first].tolist(), span.end[first].tolist(), strict=True)]
        seen.append(unique)
        hashes.append(span.hashes)
        sizes.append(np.diff(span.first))
    known, first = np.unique(np.concatenate(seen), return_index=True)
    for part in hashes:
        found.append(np.searchsorted(known, part).astype(np.int32))
    every = np.concatenate([np.zeros(0, np.int32), *found])
    cuts = np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))
    return [pieces[k] for k in first.tolist()], np.split(every, cuts[:-1]) if len(cuts) else []


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[starts[0]:starts[0] + counts[0]], then the next such run, and so on, in one array."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]
