"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1. One logistic classifier over character n-grams predicts each bit. A
text gets the language whose codeword loses least against the predicted bits, each bit weighted by how well it
serves that language, so single wrong bits are corrected. Texts whose two best languages lie close are flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.profiles import BUCKETS, all_profiles, profiles
from emporia.llm.samples import balanced_sample

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
MOST_SAMPLED = 8_000


@dataclass
class LanguageCodes:
    """Languages, their codewords (language, bit), bit weights (language, bit), and the classifiers (bucket + 1, bit)."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """Codewords for n classes: all distinct splits up to 5 classes, else the best separated of 200 random codes."""
    if n < 2:
        return np.ones((n, 1), np.float32)
    if n <= 5:
        splits = np.arange(2 ** (n - 1) - 1)
        return np.vstack([np.ones(len(splits)), *(1 - 2.0 * (splits >> k & 1 == 0) for k in range(n - 1))]).astype(np.float32)
    random, bits = np.random.default_rng(seed), 4 * int(np.ceil(np.log2(n))) + 3
    best, most = None, -1
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (n, bits))
        apart = np.min((bits - code @ code.T + 2 * bits * np.eye(n)) / 2)
        if apart > most and np.all(np.abs(code.sum(axis=0)) < n):
            best, most = code, apart
    return best.astype(np.float32)


def train(texts: pa.Array, languages: list[str], rounds: int = 150) -> LanguageCodes:
    """Fit one classifier for each bit by accelerated gradient steps on the logistic loss."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    label = np.searchsorted(names, languages) if names else np.zeros(0, int)
    x = all_profiles(texts, letters_only=True)
    target = codes[label]
    share = np.bincount(label, minlength=len(names))
    balance = (1 / np.maximum(share, 1))[label][:, None] / max(len(names), 1)
    weights, ahead, rate = np.zeros((BUCKETS + 1, codes.shape[1]), np.float32), 0.0, 3.0
    for k in range(rounds if len(names) > 1 else 0):
        at = weights + k / (k + 3) * ahead
        slip = (-target * balance / (1 + np.exp(np.clip(target * (x @ at[:-1] + at[-1]), -30, 30)))).astype(np.float32)
        step = np.vstack([x.T @ slip, slip.sum(axis=0)]) + 1e-5 * at
        new = at - rate * step
        ahead, weights = new - weights, new
    right = target * (x @ weights[:-1] + weights[-1]) > 0
    hits = np.array([right[label == k].mean(axis=0) for k in range(len(names))]).reshape(codes.shape)
    return LanguageCodes(names, codes, (hits + 0.01) / (hits + 0.01).sum(axis=1, keepdims=True), weights)


def decode(model: LanguageCodes, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the place of the best language, its probability, and that of the next best language."""
    found = [np.zeros((0, len(model.languages)))]
    for x in profiles(texts, letters_only=True):
        bits = x @ model.weights[:-1] + model.weights[-1]
        loss = (model.trust * np.logaddexp(0, -bits[:, None, :] * model.codes)).sum(axis=2)
        odds = np.exp(-model.codes.shape[1] * (loss - loss.min(axis=1, keepdims=True)))
        found.append(odds / odds.sum(axis=1, keepdims=True))
    chance = np.vstack(found)
    ranked = np.sort(chance, axis=1)
    return chance.argmax(axis=1), ranked[:, -1], ranked[:, -2] if len(model.languages) > 1 else np.zeros(len(chance))


def fit_languages(documents: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageCodes:
    """Fit on about `per_language` texts of each non-null `lang` among the rows where `learn` is true.

    With many languages each has fewer, so that at most about MOST_SAMPLED texts reach the driver. Rows are drawn by
    doc_id, those without one by their text.
    """
    rows = documents.filter(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    kinds = rows.select("lang").distinct().count()
    keyed = rows.select("doc_id", "lang", "text", F.when(F.col("doc_id").isNull(), F.col("text")).alias("spare"))
    chosen = balanced_sample(keyed, "lang", min(per_language, MOST_SAMPLED // max(kinds, 1)), "doc_id", "spare")
    found = chosen.select("text", "lang").toArrow()
    return train(found["text"].combine_chunks(), found["lang"].to_pylist())


def predict_language(documents: DataFrame, model: LanguageCodes, margin: float = 0.2) -> DataFrame:
    """`documents` with `lang_pred`, `lang_score` (0 to 1) and `lang_ambiguous` beside or in place of its columns.

    Every row comes back, repeated ones too. Texts that are null or have no letter, and all texts where no language
    was learned, get `und` with score 0. Ambiguous: the two best languages' probabilities are less than `margin` apart.
    """
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0), "lang_ambiguous": F.lit(False)})

    @F.arrow_udf("struct<lang: string, score: double, second: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score, second = decode(model, texts)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(second)], names=["lang", "score", "second"])

    found, known = F.col("_language"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("_language", predict("text")).withColumns({
        "lang_pred": F.when(known, found["lang"]).otherwise(UNDETERMINED),
        "lang_score": F.when(known, found["score"]).otherwise(0.0),
        "lang_ambiguous": known & (found["score"] - found["second"] < margin),
    }).drop("_language")
