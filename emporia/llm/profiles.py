"""Hashed character n-gram profiles of texts: the input of the linear text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from emporia.llm.words import text_blocks

BUCKETS = 1 << 13
_AS_IS = np.arange(256, dtype=np.int32)
#: For languages: letters in lower case, every other ASCII byte as a blank.
_LETTERS = np.where(_AS_IS < 128, 32, _AS_IS)
_LETTERS[97:123], _LETTERS[65:91] = np.arange(97, 123), np.arange(97, 123)


def profiles(texts: pa.Array, letters_only: bool = False) -> Iterator[np.ndarray]:
    """Blocks of profiles, a row for each text in order: square roots of its 2- and 3-gram counts, scaled to length 1.

    The whole text counts. Null and empty texts have a row of zeros.
    """
    table = _LETTERS if letters_only else _AS_IS
    for low, high, data, offsets in text_blocks(texts):
        byte = np.concatenate([table[data], [0, 0]])
        row = np.repeat(np.arange(high - low) * BUCKETS, np.diff(offsets))
        pair = byte[:-2] * 257 + byte[1:-1]
        last = np.zeros(len(data) + 1, bool)
        last[offsets[1:] - 1] = True
        last = last[: len(data)]
        counts = np.bincount(row + (pair * 40503 >> 5) % BUCKETS * ~last, minlength=(high - low) * BUCKETS)
        triple = pair * 263 + byte[2:]
        inner = ~last
        inner[:-1] &= ~last[1:]
        counts += np.bincount((row + (triple * 48271 >> 7) % BUCKETS)[inner], minlength=len(counts))
        found = np.sqrt(counts.reshape(-1, BUCKETS), dtype=np.float32)
        yield found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def all_profiles(texts: pa.Array, letters_only: bool = False) -> np.ndarray:
    """The profiles of a bounded sample at once."""
    return np.vstack([np.zeros((0, BUCKETS), np.float32), *profiles(texts, letters_only)])
