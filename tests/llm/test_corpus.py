"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
from bisect import bisect_right
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import byte_bpe, decontamination, language_id, ngram_join, quality, sharding, substring_dedup, token_files, toxicity, vector_search
from emporia.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# invented words, so that nothing repeats by chance
LEXICON = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("ran", "bel", "sto", "vin") for c in ("a", "o", "um", "is", "et")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(LEXICON, k=words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, blank, short, repeated and very long texts, near copies, and columns with names the operators use."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    texts = [base, base.upper(), " ".join(near), prose(2, 80), None, "", " \t\n ", "one", "one", "two words", prose(3, 30) + " " + base[:400], prose(4, 30_000), "x" * 5_000, "día 日本　 \n ok"]
    rows = [(k, text, "en", "kept") for k, text in enumerate(texts)] + [(3, texts[3], "en", "kept"), (None, texts[3], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def empty(frame):
    return frame.limit(0)


def brute_groups(rows: list, words: int, percent: int) -> dict:
    sets = []
    for _, text in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and 100 * len(left & right) >= percent * len(left | right):
                group = [group[b] if one == group[a] else one for one in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return sorted(((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows))), key=str)


def test_similar_texts_are_grouped_as_by_comparing_all_pairs(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = ngram_join.group_similar(odd_documents, work_dir(spark, "t"), words=4, percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == brute_groups(rows, 4, 85)
    assert ngram_join.group_similar(empty(odd_documents), work_dir(spark, "t")).count() == 0


def test_similar_texts_among_many_that_share_most_of_their_words(spark):
    """Made-up variants of one text, each with other words changed: most resemble each other a little too weakly."""
    words, rows = prose(3, 150).split(), []
    for doc in range(90):
        text = list(words)
        for k in range(1 + doc % 7):
            text[(doc // 2 * 31 + k * 23) % 150] = f"new{doc // 2}x{k}"
        rows.append((doc, " ".join(text)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((4, 85), (2, 55)):
        found = ngram_join.group_similar(documents, work_dir(spark, "t"), words=n, percent=percent).collect()
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == brute_groups(rows, n, percent)


def test_links_and_moved_sets_follow_the_number_of_texts(spark):
    """Made-up texts: 40 near copies that differ from one another in two words, and 40 others that only share a long passage."""
    words, shared = prose(5, 400).split(), prose(6, 200)
    copies = [" ".join([*words[: 9 * k], f"own{k}", *words[9 * k + 1 :]]) for k in range(40)]
    rows = list(enumerate([*copies, *[f"{prose(100 + k, 200)} {shared}" for k in range(40)]]))
    folder = work_dir(spark, "t")
    found = ngram_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), folder, words=4, percent=85).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == brute_groups(rows, 4, 85)
    moved = spark.read.parquet(f"{folder}/sets").union(spark.read.parquet(f"{folder}/more_sets"))
    assert moved.count() <= 40
    sets = spark.read.parquet(f"{folder}/sets")
    block = sets.selectExpr("0L AS lead", "0L AS one", "0L AS other", "set", "set AS group", "true AS one_side", "true AS other_side")
    assert ngram_join._compared(block, sets, 85).count() == sets.count() - 1


def test_similar_sets_have_an_equal_part():
    """Sets at the limit of similarity, of many sizes and thresholds."""
    draw = np.random.default_rng(1)
    for percent in (51, 60, 75, 80, 85, 95):
        least, classes = ngram_join.size_classes(percent)
        for size in [*range(2, 60), 300, 2000]:
            grams = draw.integers(1, 2**63, 2 * size, np.uint64) * np.uint64(2)
            for smaller in {size, -(-percent * size // 100), (size + percent * size // 100) // 2}:
                common = -(-percent * (size + smaller) // (100 + percent))
                if common > smaller:
                    continue
                one, other = np.sort(grams[:size]), np.sort(grams[size - common : size - common + smaller])
                cut = lambda one: {(k, int(part)) for at in [bisect_right(least, len(one)) - 1] for k in (at, at + 1) for part in ngram_join.part_hashes(one, *classes[k])}
                assert common == size == smaller or cut(one) & cut(other)


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = ngram_join.keep_one_of_each_group(odd_documents, work_dir(spark, "t"))
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13]


def test_rows_that_cannot_be_compared_all_stay(spark):
    text = prose(1, 40)
    rows = [(None, None, "a"), (None, None, "b"), (None, text, "c"), (None, text, "d"), (1, " ", "e"), (1, " ", "f"), (2, text, "g"), (2, text, "g")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = ngram_join.keep_one_of_each_group(documents, work_dir(spark, "t"))
    assert sorted(row.source for row in kept.collect()) == list("abcdefg")


def test_repeated_passages_are_cut_from_later_documents(spark, odd_documents):
    documents = {r.doc_id: WORD.findall(r.text or "") for r in odd_documents.collect() if r.doc_id is not None}
    first: dict = {}
    for doc, words in sorted(documents.items()):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), doc)
    for row in substring_dedup.remove_repeated_passages(odd_documents, work_dir(spark, "t"), 13).collect():
        words = WORD.findall(row.text or "")
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        own, gone = documents[row.doc_id], set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert (row.n_words, row.n_removed, words) == (len(own), len(gone), [word for k, word in enumerate(own) if k not in gone])
    clash = odd_documents.select("doc_id", "text", F.lit("kept").alias("passages"))
    assert substring_dedup.remove_repeated_passages(clash, work_dir(spark, "t"), 13).filter("passages = 'kept'").count() == 17
    assert substring_dedup.remove_repeated_passages(empty(odd_documents), work_dir(spark, "t")).count() == 0


def test_a_line_in_many_documents_does_not_fill_one_index(spark, monkeypatch):
    line = prose(50_000, 16)
    texts = [f"{prose(k, 30)} {line} {prose(k + 1_000, 30)}" for k in range(100)]
    texts += [prose(50_001, 40), prose(50_002, 20) + " " + prose(50_001, 40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    most, search = 4_000, substring_dedup._first_documents

    def bounded(min_words, batches):
        sizes, kept = {}, list(batches)
        for batch in kept:
            for anchor, words in zip(batch["anchor"].to_pylist(), batch["words"].to_pylist(), strict=True):
                sizes[anchor] = sizes.get(anchor, 0) + len(words)
        assert max(sizes.values(), default=0) <= most, "one anchor fills an index"
        yield from search(min_words, iter(kept))

    monkeypatch.setattr(substring_dedup, "INDEX_BYTES", most)
    monkeypatch.setattr(substring_dedup, "_first_documents", bounded)
    cut = {r.doc_id: r.text.split() for r in substring_dedup.remove_repeated_passages(documents, work_dir(spark, "t"), 13).collect()}
    earlier: set = set()
    for doc, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + step for k, run in enumerate(runs) if run in earlier for step in range(13)}
        assert cut[doc] == [word for k, word in enumerate(words) if k not in gone]
        assert len(gone) >= 16 or doc in (0, 100)
        earlier |= set(runs)


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(7, 40).split()
    texts = [" ".join([prose(8, 50), *item]), " ".join([*item[20:], prose(9, 9), *item[:20]]).upper(), prose(10, 90), None, "", " ".join(item[:15])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r.overlaps for r in decontamination.find_benchmark_overlaps(documents, benchmark).collect()}
    assert {doc for doc, items in found.items() if items} == {0, 1}
    assert len(found[1][0].tiles) == 2 and found[1][0].coverage == 1
    assert decontamination.remove_contaminated(documents, benchmark).count() == 4
    assert decontamination.remove_contaminated(documents, empty(benchmark)).count() == 6


def test_byte_bpe_equals_the_library_and_decodes(spark, odd_documents):
    import tiktoken

    ranks = byte_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_documents.withColumn("copy", F.col("text"))
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(texts, ranks), ranks).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.ids == library.encode_ordinary(row.copy or "") and bytes(row.decoded) == (row.copy or "").encode()


def test_an_id_without_a_token_is_an_error(spark):
    ranks = {bytes([k]): k for k in range(256)}
    rows = spark.createDataFrame([([104, 105],), ([],), (None,)], "ids array<int>")
    assert [row.decoded and bytes(row.decoded) for row in byte_bpe.decode_ids(rows, ranks).collect()] == [b"hi", b"", None]
    with pytest.raises(Exception, match="no token has the id 300"):
        byte_bpe.decode_ids(spark.createDataFrame([([300],)], "ids array<int>"), ranks).collect()


def test_token_files_give_back_every_document_in_order(spark, odd_documents):
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    library, folder = Tokenizer.from_str(definition), work_dir(spark, "t")
    manifest = token_files.write_token_files(odd_documents.filter("doc_id IS NOT NULL"), folder, definition, length=64).collect()
    start, texts = 0, {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in token_files.read_token_files(spark, folder).orderBy("start").collect():
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    ids, mask = token_files.sequence(token_files.read_sequences(folder, manifest[0].sequences_file), 0)
    assert len(ids) == len(mask) == 64


def test_top_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-900, 900, (300, 8))
    vectors[50:90] = vectors[50]
    rows = [(k, [float(x) / 1024 for x in one]) for k, one in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for row in vector_search.top_inner_products(table, table.filter("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    scores = vectors @ vectors.T
    assert found == {q: sorted(((k, int(scores[q, k])) for k in range(300) if k != q), key=lambda x: (-x[1], x[0]))[:7] for q in range(0, 300, 20)}
    assert vector_search.top_inner_products(empty(table), table).count() == 0


def test_shards_share_the_table_and_keep_their_keys(spark, odd_documents):
    shards = [f"s{k}" for k in range(10)]
    before, after = sharding.claim_slots(shards, 1009), sharding.claim_slots(shards[:-1], 1009)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if b < 9 and a < 9]) < 0.2
    placed = sharding.place_on_shards(odd_documents, shards, "doc_id", spare="text")
    assert placed.count() == odd_documents.count() and placed.filter("shard IS NULL").count() == 0
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).filter("doc_id IS NOT NULL AND n > 1").count() == 0


def test_the_network_learns_words_that_mark_toxic_texts(spark, odd_documents):
    # made-up marker words stand for insults
    texts = [prose(k, 60) + (" zonk " if k % 3 == 0 else " ") + prose(k + 9_000, 20) for k in range(600)]
    documents = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    labels = documents.filter("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents.filter("doc_id >= 400"), model).collect()
    assert np.mean([row.is_toxic == (row.doc_id % 3 == 0) for row in scored]) > 0.95
    odd = toxicity.score_toxicity(odd_documents, model)
    assert odd.count() == 17 and odd.filter("toxicity BETWEEN 0 AND 1").count() == 17
    assert toxicity.score_toxicity(odd_documents, toxicity.fit_toxicity(documents, empty(labels))).filter("toxicity > 0.01").count() == 0


def test_every_passage_of_half_a_window_stands_in_one_window():
    begin, length, _ = toxicity._windows(np.array([0, 200]))
    for start in range(200 - 16):
        assert ((begin <= start) & (start + 17 <= begin + length)).any()


def test_texts_without_an_id_are_sampled_too(spark, monkeypatch):
    documents = spark.createDataFrame([(None, prose(k, 10), "aa") for k in range(1_000)], "doc_id long, text string, lang string")
    monkeypatch.setattr(language_id, "train", lambda texts, languages: len(texts))
    assert 50 < language_id.fit_languages(documents, F.lit(True), per_language=100) < 150


def test_languages_and_grades_are_told_apart(spark, odd_documents):
    ends = {"aa": "ixa", "bb": "oth", "cc": "uun"}
    rows = [(k, " ".join(word + ends[lang] for word in prose(k, 25).split()), lang) for k in range(300) for lang in [list(ends)[k % 3]]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(documents, F.col("doc_id") < 200)
    found = language_id.predict_language(documents.filter("doc_id >= 200"), model)
    assert found.filter("lang_pred = lang").count() == 100
    odd = language_id.predict_language(odd_documents, model)
    assert odd.filter("lang_pred = 'und'").count() == 4 and odd.count() == 17
    assert language_id.predict_language(odd_documents, language_id.fit_languages(empty(documents), F.lit(True))).filter("lang_pred != 'und'").count() == 0
    graded = quality.fit_quality(documents, documents.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    result = quality.grade_quality(documents.filter("doc_id >= 200"), graded, least=1).collect()
    assert np.mean([abs(row.expected_grade - row.doc_id % 3) < 0.5 for row in result]) > 0.9
    assert quality.grade_quality(odd_documents, graded, least=1).filter("text IS NULL AND selected").count() == 0
