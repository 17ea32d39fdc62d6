"""CRC-32 of word n-grams, words joined by one blank, computed with numpy for whole blocks of text.

The checksum of a joined text follows from the checksums of its parts, so each word is read once, however many n-grams
it stands in.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

#: Longer words go through zlib one by one.
SHORT = 48


def _register_steps() -> np.ndarray:
    """What the register becomes for each value of its lowest byte, by the reflected polynomial of CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


def _advances() -> np.ndarray:
    """For 0 to SHORT + 1 more bytes and each of the four bytes of a checksum, its share of the longer text's checksum."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    found = [values]
    for _ in range(SHORT + 1):
        values = (values >> 8) ^ _STEPS[values & 255]
        found.append(values)
    return np.stack(found).reshape(-1)


_STEPS = _register_steps()
_ADVANCES = _advances()


def _advance(crc: np.ndarray, more: np.ndarray) -> np.ndarray:
    parts, at = np.ascontiguousarray(crc, "<u4").view(np.uint8).reshape(-1, 4), more * 1024
    total = _ADVANCES.take(at + parts[:, 0])
    for byte in (1, 2, 3):
        total ^= _ADVANCES.take(at + 256 * byte + parts[:, byte])
    return total


def word_crcs(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The checksum of each word, data[begin:end]."""
    length = end - begin
    found = np.full(len(begin), 0xFFFFFFFF, np.uint32)
    some = np.arange(len(begin))
    for place in range(min(SHORT, int(length.max(initial=0)))):
        some = some[length[some] > place]
        old = found[some]
        found[some] = (old >> 8) ^ _STEPS[(old ^ data[begin[some] + place]) & 255]
    found ^= 0xFFFFFFFF
    for one in np.flatnonzero(length > SHORT):
        found[one] = zlib.crc32(data[begin[one] : end[one]])
    return found


def ngram_crcs(data: np.ndarray, begin: np.ndarray, end: np.ndarray, last: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `longest`: the places in `starts` with n words up to their text's `last` one, and those words' checksums."""
    length = end - begin
    short = np.minimum(length, SHORT)
    words = word_crcs(data, begin, end)
    total = words[starts]
    yield starts, total
    spaced = _advance(np.full(len(words), zlib.crc32(b" "), np.uint32), short) ^ words
    for further in range(1, longest):
        some = starts + further <= last[starts]
        starts, before = starts[some], total[some]
        word = starts + further
        total = _advance(before, short[word] + 1) ^ spaced[word]
        for one in np.flatnonzero(length[word] > SHORT):
            total[one] = zlib.crc32(data[begin[word[one]] : end[word[one]]], zlib.crc32(b" ", int(before[one])))
        yield starts, total
