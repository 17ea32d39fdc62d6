"""Text quality on a graded scale by ordinal regression with cumulative links.

One weight for each hashed character n-gram places a text on a line; ordered thresholds cut the line into grades.
So all grades share the weights, and a text gets both an expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.profiles import BUCKETS, all_profiles, profiles
from emporia.llm.samples import balanced_sample

SAMPLE_PER_GRADE = 2_500


@dataclass
class GradeLine:
    """Grades in ascending order, the weight of each bucket, and the threshold below each grade but the lowest."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray


def _above(line: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of passing each threshold."""
    return 1 / (1 + np.exp(-np.clip(line[:, None] - thresholds, -30, 30)))


def train(texts: pa.Array, grades: np.ndarray, importance: np.ndarray, rounds: int = 400) -> GradeLine:
    """Fit weights and thresholds by Adam steps on the likelihood of the grades. `importance` weighs the texts."""
    names, label = np.unique(np.asarray(grades, np.int64), return_inverse=True)
    x, n = all_profiles(texts), max(len(names) - 1, 0)
    importance = np.asarray(importance, float) / max(np.sum(importance), 1e-9)
    passed = np.array([importance[label > k].sum() for k in range(n)])
    start = -np.log(passed / np.maximum(1 - passed, 1e-9)) if n else np.zeros(0)
    # the lowest threshold, then the logarithms of the gaps: thresholds stay in order
    theta = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1 if n else 1):
        cuts = np.cumsum(np.concatenate([theta[BUCKETS : BUCKETS + 1], np.exp(theta[BUCKETS + 1 :])]))
        above = np.hstack([np.ones((len(x), 1)), _above(x @ theta[:BUCKETS].astype(np.float32), cuts), np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        low, high = above[rows, label], above[rows, label + 1]
        chance = np.maximum(low - high, 1e-9)
        # the likelihood's slopes at the two thresholds around each text's grade
        at_low, at_high = importance * low * (1 - low) / chance, importance * high * (1 - high) / chance
        to_cuts = np.array([at_low[label == k + 1].sum() - at_high[label == k].sum() for k in range(n)])
        rest = np.cumsum(to_cuts[::-1])[::-1]
        slope = np.concatenate([(at_high - at_low).astype(np.float32) @ x + 1e-6 * theta[:BUCKETS], rest[:1], rest[1:] * np.exp(theta[BUCKETS + 1 :])])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        theta -= 0.2 * (1 - step / (rounds + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    cuts = np.cumsum(np.concatenate([theta[BUCKETS : BUCKETS + 1], np.exp(theta[BUCKETS + 1 :])])) if n else np.zeros(0)
    return GradeLine(names.tolist(), theta[:BUCKETS].astype(np.float32), cuts)


def tails(model: GradeLine, texts: pa.Array) -> np.ndarray:
    """For each text the probability of reaching each grade but the lowest."""
    return np.vstack([np.zeros((0, len(model.thresholds))), *(_above(x @ model.weights, model.thresholds) for x in profiles(texts))])


def fit_quality(documents: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> GradeLine:
    """Fit on about `per_grade` texts of each grade. `ratings` holds doc_id and an integer grade; null is left out."""
    chosen = balanced_sample(ratings.select("doc_id", "grade").filter("doc_id IS NOT NULL"), "grade", per_grade, "doc_id")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade", "weight").toArrow()
    return train(rows["text"].combine_chunks(), rows["grade"].to_numpy(), rows["weight"].to_numpy())


def grade_quality(documents: DataFrame, model: GradeLine, least: int, chance: float = 0.5) -> DataFrame:
    """`documents` with `expected_grade`, `tail_probability` and `selected` beside or in place of its columns.

    The tail probability is that of grade `least` or better; a text is selected where it is `chance` or more. Every
    row comes back, repeated ones too. Texts that are null or empty, and all texts where no grade was learned, have a
    null grade and probability and are not selected.
    """
    if not model.grades:
        nothing = F.lit(None).cast("double")
        return documents.withColumns({"expected_grade": nothing, "tail_probability": nothing, "selected": F.lit(False)})
    place = int(np.searchsorted(model.grades, least))

    @F.arrow_udf("struct<grade: double, tail: double>")
    def grade(texts: pa.Array) -> pa.Array:
        above = tails(model, texts)
        every = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
        return pa.StructArray.from_arrays([pa.array(model.grades[0] + above @ np.diff(model.grades)), pa.array(every[:, place])], names=["grade", "tail"])

    found, readable = F.col("_quality"), F.length("text") > 0
    return documents.withColumn("_quality", grade("text")).withColumns({
        "expected_grade": F.when(readable, found["grade"]),
        "tail_probability": F.when(readable, found["tail"]),
        "selected": F.coalesce(readable & (found["tail"] >= chance), F.lit(False)),
    }).drop("_quality")
