"""Toxicity of texts by a small recurrent network over words and their characters.

Each word enters as a learned word vector (words seen in training) beside the mean of its learned character
trigram vectors (any word). A gated recurrent unit reads each window of 32 words in both directions, attention
pools its states into one logit, and a text's score is that of its most toxic window. Windows overlap by half and
cover the whole text, so any 17 words in a row stand in one window. The network is fitted in numpy on a bounded
sample of labelled texts and applied in Arrow batches; it weighs about a megabyte, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.samples import balanced_sample
from emporia.llm.words import Words, all_words, split_words, text_blocks

WINDOW = 32
STRIDE = WINDOW // 2
HIDDEN = 8
WORD_DIM = 8
CHAR_DIM = 8
CHAR_BUCKETS = 1 << 13
MOST_WORDS = 1 << 15
SAMPLE_PER_CLASS = 4_000


@dataclass
class Gru:
    """Parameters by name; `known` holds the sorted hashes of words that have a vector of their own."""

    known: np.ndarray
    p: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _word_ids(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in `known`, plus one; 0 for words not seen in training."""
    if len(known) == 0:
        return np.zeros(len(hashes), np.int32)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0).astype(np.int32)


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each byte of each word, made of the byte and its neighbours in the word, and where words begin."""
    lengths = words.end - words.begin
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    at = np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(words.begin - starts, lengths)
    byte = words.data[at].astype(np.int32)
    byte += 32 * ((byte >= 65) & (byte <= 90))
    left, right = np.zeros_like(byte), np.zeros_like(byte)
    left[1:], right[:-1] = byte[:-1], byte[1:]
    left[starts], right[starts + lengths - 1] = 0, 0
    return ((left * 7919 + byte * 271 + right * 31337) * 40503 >> 7) % CHAR_BUCKETS, starts


def _inputs(model: Gru, words: Words) -> tuple[np.ndarray, tuple]:
    """The input vector of each word, and what the training needs to go back through it."""
    ids = _word_ids(model.known, words.hashes)
    buckets, starts = _trigrams(words)
    lengths = (words.end - words.begin).astype(np.float32)
    chars = np.add.reduceat(model.p["char"][buckets], starts) / lengths[:, None]
    return np.hstack([model.p["word"][ids], chars]), (ids, buckets, starts, lengths)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length and text of all windows: every STRIDE words, the last one ending with the text."""
    sizes = np.diff(first)
    counts = np.where(sizes == 0, 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)))
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.minimum(nth * STRIDE, np.maximum(sizes[text] - WINDOW, 0))
    return first[text] + begin, np.minimum(sizes[text], WINDOW), text


def _direction(p: dict, way: str, gates: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """States (time, window, hidden) of one reading direction; masked steps keep the state."""
    state = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states, steps = np.empty((WINDOW, *state.shape), np.float32), []
    for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
        both = _sigmoid(gates[t, :, : 2 * HIDDEN] + state @ p[f"u{way}"])
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        fresh = np.tanh(gates[t, :, 2 * HIDDEN :] + (reset * state) @ p[f"c{way}"])
        keep = update * mask[t]
        steps.append((t, state, update, reset, fresh, keep))
        state = state + keep * (fresh - state)
        states[t] = state
    return states, steps


def _forward(p: dict, x: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logit of each window over the word inputs x."""
    at = np.minimum(begin + np.arange(WINDOW)[:, None], len(x) - 1)
    mask = (np.arange(WINDOW)[:, None] < length)[:, :, None].astype(np.float32)
    states, steps = [], []
    for way in "fb":
        found = _direction(p, way, (x @ p[f"w{way}"] + p[f"b{way}"])[at], mask)
        states.append(found[0])
        steps.append(found[1])
    both = np.concatenate(states, axis=2)
    focus = both @ p["attend"] + (mask[:, :, 0] - 1) * 1e4
    weight = np.exp(focus - focus.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, both)
    return pooled @ p["out"] + p["bias"][0], (at, mask, steps, both, weight, pooled)


def _backward(p: dict, x: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the parameters and of the word inputs for the errors at the logits."""
    at, mask, steps, both, weight, pooled = kept
    grad = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
    to_pooled = error[:, None] * p["out"]
    to_weight = (both * to_pooled).sum(axis=2)
    to_focus = weight * (to_weight - (weight * to_weight).sum(axis=0))
    grad["attend"] = np.einsum("tb,tbh->h", to_focus, both)
    to_states = weight[:, :, None] * to_pooled + to_focus[:, :, None] * p["attend"]
    to_x = np.zeros_like(x)
    for way, own, half in zip("fb", steps, (slice(0, HIDDEN), slice(HIDDEN, None)), strict=True):
        gates = np.zeros((WINDOW, at.shape[1], 3 * HIDDEN), np.float32)
        grad[f"u{way}"], grad[f"c{way}"] = np.zeros_like(p[f"u{way}"]), np.zeros_like(p[f"c{way}"])
        carry = np.zeros((at.shape[1], HIDDEN), np.float32)
        for t, state, update, reset, fresh, keep in reversed(own):
            carry = carry + to_states[t, :, half]
            to_fresh = carry * keep * (1 - fresh**2)
            to_mixed = to_fresh @ p[f"c{way}"].T
            to_update = carry * (fresh - state) * mask[t] * update * (1 - update)
            to_reset = to_mixed * state * reset * (1 - reset)
            to_both = np.hstack([to_update, to_reset])
            gates[t] = np.hstack([to_both, to_fresh])
            grad[f"u{way}"] += state.T @ to_both
            grad[f"c{way}"] += (reset * state).T @ to_fresh
            carry = carry * (1 - keep) + to_mixed * reset + to_both @ p[f"u{way}"].T
        flat = gates.reshape(-1, 3 * HIDDEN)
        grad[f"w{way}"], grad[f"b{way}"] = x[at.ravel()].T @ flat, flat.sum(axis=0)
        np.add.at(to_x, at.ravel(), flat @ p[f"w{way}"].T)
    return grad, to_x


def _word_evidence(words: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in at least two texts (the commonest MOST_WORDS) and how far they speak for toxic texts: log odds drawn towards 0 for rare words."""
    text = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    order = np.lexsort([text, words.hashes])
    hashes, text = words.hashes[order], text[order]
    once = np.ones(len(hashes), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    known, place, counts = np.unique(hashes[once], return_inverse=True, return_counts=True)
    bad = np.bincount(place, weights=toxic[text[once]], minlength=len(known))
    often = np.flatnonzero(counts >= 2)
    often = np.sort(often[np.argsort(-counts[often], kind="stable")][:MOST_WORDS])
    base = np.clip(toxic.mean(), 0.01, 0.99)
    share = (bad[often] + 4 * base) / (counts[often] + 4)
    return known[often], (np.log(share / (1 - share)) - np.log(base / (1 - base))).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, steps: int = 480, seed: int = 7) -> Gru:
    """Fit the network. Each text gives its most telling window by word evidence and a random one if it is clean.

    `weights` tell how many texts each one stands for; they set the level of the scores, not the features.
    Without both labels among texts that have words, every score is the share of toxic texts (0 without texts).
    """
    toxic, weights = np.asarray(toxic, np.float32), np.asarray(weights, np.float64)
    words = all_words(texts, lower=True)
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    width = WORD_DIM + CHAR_DIM
    known, evidence = _word_evidence(words, toxic) if len(words.hashes) else (np.zeros(0, np.uint64), np.zeros(0, np.float32))
    p = {"word": np.zeros((len(known) + 1, WORD_DIM), np.float32), "char": 0.3 * random.standard_normal((CHAR_BUCKETS, CHAR_DIM)).astype(np.float32)}
    p["word"][1:, 0] = evidence
    for way in "fb":
        p |= {f"w{way}": draw(width, 3 * HIDDEN), f"b{way}": np.zeros(3 * HIDDEN, np.float32), f"u{way}": draw(HIDDEN, 2 * HIDDEN), f"c{way}": draw(HIDDEN, HIDDEN)}
    p |= {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    model = Gru(known, p)
    share = float((toxic * weights).sum() / max(weights.sum(), 1e-9)) if len(toxic) else 0.0
    begin, length, text = _windows(words.first)
    if len(begin) == 0 or len(np.unique(toxic[text])) < 2:
        p["out"][:] = 0
        p["bias"][0] = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return model
    ids = _word_ids(known, words.hashes)
    heavy = np.concatenate([[0], np.cumsum(np.maximum(p["word"][ids, 0], 0) ** 2)])
    telling = heavy[begin + length] - heavy[begin]
    best = np.lexsort([-telling, text])
    best = best[np.unique(text[best], return_index=True)[1]]
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    clean = np.flatnonzero(toxic[text] == 0)
    step = 0
    while step < steps:
        chosen = random.permutation(np.concatenate([best, random.choice(clean, min(len(clean), len(best) // 2), replace=False)]))
        for part in np.array_split(chosen, max(1, len(chosen) // 128))[: steps - step]:
            step += 1
            used, place = np.unique(np.minimum(begin[part] + np.arange(WINDOW)[:, None], len(words.hashes) - 1), return_inverse=True)
            own = Words(words.data, words.offsets, words.begin[used], words.end[used], np.array([0, len(used)]), words.hashes[used])
            x, (own_ids, buckets, starts, lengths) = _inputs(model, own)
            logit, kept = _forward(p, x, place.reshape(WINDOW, -1)[0], length[part])
            grad, to_x = _backward(p, x, kept, ((_sigmoid(logit) - toxic[text[part]]) / len(part)).astype(np.float32))
            grad["word"], grad["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
            np.add.at(grad["word"], own_ids, to_x[:, :WORD_DIM])
            grad["word"][0] = 0
            np.add.at(grad["char"], buckets, np.repeat(to_x[:, WORD_DIM:] / lengths[:, None], lengths.astype(int), axis=0))
            rate = 0.01 * (1 - (step - 1) / steps)
            for k, (mean, square) in moment.items():
                mean += 0.1 * (grad[k] - mean)
                square += 0.01 * (grad[k] ** 2 - square)
                p[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    _calibrate(model, _text_logits(model, words), toxic, weights)
    return model


def _calibrate(model: Gru, logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
    """Fit scale and shift of the texts' highest logits by Newton's method, at the true share of toxic texts."""
    seen = np.isfinite(logits)
    x, y, w = np.stack([logits[seen], np.ones(seen.sum())]).astype(float), toxic[seen], weights[seen] / weights[seen].mean()
    theta = np.array([1.0, 0.0])
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (w * (q - y)) + 0.1 * (theta - [1, 0])
        theta -= np.linalg.solve((x * (w * q * (1 - q))) @ x.T + 0.1 * np.eye(2), slope)
    model.scale, model.shift = max(float(theta[0]), 1e-3), float(theta[1])


def _text_logits(model: Gru, words: Words, block: int = 512) -> np.ndarray:
    """The highest window logit of each text; minus infinity for texts without words."""
    best = np.full(len(words.first) - 1, -np.inf, np.float32)
    begin, length, text = _windows(words.first)
    for k in range(0, len(begin), block):
        part = slice(k, k + block)
        low, high = int(begin[part][0]), int((begin[part] + length[part]).max())
        own = Words(words.data, words.offsets, words.begin[low:high], words.end[low:high], np.array([0, high - low]), words.hashes[low:high])
        np.maximum.at(best, text[part], _forward(model.p, _inputs(model, own)[0], begin[part] - low, length[part])[0])
    return best


def scores(model: Gru, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for each text; null, empty and blank texts get 0."""
    found = [np.zeros(0)]
    for _, _, data, offsets in text_blocks(texts):
        logits = model.scale * _text_logits(model, split_words(data, offsets, lower=True)).astype(float) + model.shift
        found.append(1 / (1 + np.exp(-np.clip(logits, -700, 30))) * np.isfinite(logits))
    return np.concatenate(found)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Gru:
    """Fit on at most about `per_class` texts of each label. `labels` holds doc_id and toxic (0, 1; null is left out)."""
    chosen = balanced_sample(labels.select("doc_id", "toxic").filter("toxic IN (0, 1) AND doc_id IS NOT NULL"), "toxic", per_class, "doc_id")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "weight").toArrow()
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), rows["weight"].to_numpy())


def score_toxicity(documents: DataFrame, model: Gru, threshold: float = 0.7) -> DataFrame:
    """`documents` with `toxicity` (0 to 1) and `is_toxic` (toxicity >= threshold) beside or in place of its columns.

    Every row comes back, repeated ones too. Null, empty and blank texts score 0. Only `text` is read for a score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(model, texts), pa.float64())

    return documents.withColumn("toxicity", score("text")).withColumn("is_toxic", F.col("toxicity") >= threshold)
