"""Resampling, neighbour search and whitening on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from emporia.llm import cross_polytope, resampling, whitening
from emporia.llm.byte_bpe import encode_texts, read_ranks
from emporia.llm.spectral import eigenpairs
from emporia.llm.token_files import SpanEncoder
from emporia.session import work_dir
from tests.llm.test_corpus import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def ranks_by_hand(rows: list, target: list, percent: int) -> list:
    """Every row's n-grams counted one by one."""
    hashed = [(doc, *ngrams(text)) for doc, text, *_ in rows]
    s, t = Counter(b for *_, found in hashed for b in found), Counter(b for text in target for b in ngrams(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    result = []
    for doc, words, found in hashed:
        drawn = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        result.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None, words])
    long_enough = sorted((row for row in result if row[5] >= 20), key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for place, row in enumerate(long_enough[: len(long_enough) * percent // 100]):
        row[4] = place + 1
    return sorted((tuple(row[:5]) for row in result), key=str)


@pytest.fixture(scope="module")
def lined_documents(spark):
    """Texts of several lines that many share, beside null, empty, one-word and very long ones, with clashing column names."""
    shared = prose(1, 12)
    texts = [f"{prose(k, 30)}\n{shared}\n\n{prose(k + 500, 9)}\none\ntwo, {prose(k + 900, 3)}" for k in range(60)]
    texts += [None, "", "\n \n", "one", "Ünïcode día\n日本 x", "x" * 70 + " a\n" + "y" * 50, shared, shared, prose(7, 20_000)]
    rows = [(k, text, 1, 2) for k, text in enumerate(texts)] + [(None, texts[0], 3, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, weight int, rank int")


def test_weights_and_ranks_equal_counting_every_document(spark, lined_documents):
    target = [prose(3, 40), None, prose(1, 12)]
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.rank_by_resemblance(lined_documents, aim, work_dir(spark, "t"), percent=30).collect()
    assert sorted((tuple(row) for row in found), key=str) == ranks_by_hand(lined_documents.collect(), target, 30)
    drawn = resampling.draw_documents(lined_documents.filter("doc_id IS NOT NULL"), aim, work_dir(spark, "t"), percent=30)
    assert drawn.columns == lined_documents.columns and drawn.count() == 18


def test_resampling_of_empty_tables(spark, lined_documents):
    none = lined_documents.limit(0)
    assert resampling.rank_by_resemblance(none, lined_documents, work_dir(spark, "t")).count() == 0
    assert resampling.rank_by_resemblance(lined_documents, none, work_dir(spark, "t")).filter("rank IS NOT NULL").count() == 3


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Gaussian vectors with many copies, and rows without a usable vector."""
    x = np.round(np.random.default_rng(3).standard_normal((1_500, 12)), 2)
    x[300:700] = x[300]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.0] * 12, [1.0, 2.0]]
    rows = [(k, one.tolist(), "kept") for k, one in enumerate(x)] + [(2_000 + k, one, None) for k, one in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")


def test_most_true_neighbours_are_found(spark, odd_vectors):
    x, table = odd_vectors
    vectors = cross_polytope.usable_vectors(table)
    found: dict = {}
    for row in cross_polytope.nearest_by_cosine(vectors, vectors.filter("vec_id % 20 = 0"), work_dir(spark, "t")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    cosines = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    met = 0
    for query in range(0, 1_500, 20):
        true = sorted((k for k in range(1_500) if k != query), key=lambda k: (-round(cosines[query, k], 12), k))[:5]
        assert len(found[query]) == 5
        assert all(abs(score - cosines[query, k]) < 1e-12 for k, score in found[query])
        met += len(set(true) & {k for k, _ in found[query]})
    assert met >= 0.9 * 5 * len(found)
    assert [k for k, _ in found[400]] == [300, 301, 302, 303, 304]


def test_neighbours_in_tiny_and_empty_tables(spark, odd_vectors):
    _, table = odd_vectors
    few = cross_polytope.usable_vectors(table).filter("vec_id < 4")
    assert cross_polytope.nearest_by_cosine(few, few, work_dir(spark, "t")).groupBy("query_id").count().filter("count = 3").count() == 4
    for rows in (few.limit(0), few.filter("vec_id = 1")):
        assert cross_polytope.nearest_by_cosine(rows, rows, work_dir(spark, "t")).count() == 0


def test_whitened_components_equal_those_of_the_distinct_vectors(spark, odd_vectors):
    x, table = odd_vectors
    vectors = whitening.whole_vectors(table, scale=64, offset=1_000)
    found = whitening.whitened_components(vectors, work_dir(spark, "t"), components=5).orderBy("vec_id", "component").collect()
    whole = np.floor(np.vstack([x, np.zeros(12)]) * 64).astype(int) + 1_000
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (whole - sums / n) @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = np.array([row.whitened for row in found]).reshape(-1, 5)
    assert np.abs(got * np.sign((got * white).sum(axis=0)) - white).max() < 1e-9
    assert [row.deviation for row in found[::5]] == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert {row.n for row in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose([row.explained for row in found[:5]], values[:-6:-1] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark, odd_vectors):
    vectors = whitening.whole_vectors(odd_vectors[1], scale=64)
    for rows in (vectors.limit(0), vectors.filter("vec_id BETWEEN 300 AND 600")):
        assert whitening.whitened_components(rows, work_dir(spark, "t")).count() == 0


@pytest.mark.parametrize("diagonal", [[1, 0, -1], [3, 3, 3, 1, 1, 2, 2, 0], [5, 5], [0, 0, 0], [1e9, 1, 1e-9]])
def test_eigenpairs_of_repeated_and_spread_eigenvalues(diagonal):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(diagonal), len(diagonal))))
    matrix = turn * np.array(diagonal, float) @ turn.T
    values, vectors = eigenpairs(matrix)
    size = max(map(abs, diagonal)) or 1
    assert np.abs(values - np.sort(diagonal)[::-1]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(diagonal))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size


def test_a_table_of_one_letter_is_encoded(spark):
    folder = os.environ["TOKENIZER_DIR"]
    letter = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert len(encode_texts(letter, read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")).first().ids) == 1
    encoder = SpanEncoder(Path(folder, "byte_bpe_50k.json").read_text())
    assert [len(ids) for ids in encoder.column(pa.array(["x"]))] == [1]
