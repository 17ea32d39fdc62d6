"""Jobs over a folder of corpus tables: documents, labels, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from emporia.llm.cross_polytope import nearest_by_cosine, usable_vectors
from emporia.llm.decontamination import find_benchmark_overlaps
from emporia.llm.language_id import fit_languages, predict_language
from emporia.llm.ngram_join import group_similar
from emporia.llm.quality import fit_quality, grade_quality
from emporia.llm.resampling import rank_by_resemblance
from emporia.llm.samples import fold
from emporia.llm.sharding import place_on_shards
from emporia.llm.token_files import read_token_files, write_token_files
from emporia.llm.substring_dedup import remove_repeated_passages
from emporia.llm.toxicity import fit_toxicity, score_toxicity
from emporia.llm.vector_search import quantized, top_inner_products
from emporia.llm.whitening import whitened_components, whole_vectors
from emporia.session import work_dir

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_dir() -> str:
    """The folder of tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. A third of the documents, by a hash of doc_id, is held out from training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit_toxicity(documents, table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document: 0 poor, 1 sound but toxic, 2 sound and civil; selected if likely sound.

    A fifth of the documents, by a hash of doc_id, is held out from training.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = fit_quality(documents, table(spark, folder, "labels").filter(~held_out).select("doc_id", grade.alias("grade")))
    return grade_quality(documents, model, least=1).select("doc_id", held_out.alias("held_out"), "expected_grade", "tail_probability", "selected")


def language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of the documents, by a hash of doc_id, is held out from training."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(documents, ~held_out)
    found = predict_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(spark, f"{tokenizer_dir()}/byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    listed = F.array_join("ids", ",").cast("binary")
    return decode_ids(encoded, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, on components rounded to 1/1024."""
    vectors = quantized(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by doc_id; documents without one are placed by their text."""
    return place_on_shards(table(spark, folder, "documents").select("doc_id", "text"), SHARDS, "doc_id", spare="text").select("doc_id", "slot", "shard")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items: one row for each document and item, with the share of it they cover."""
    found = find_benchmark_overlaps(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("overlaps").alias("found")).select("doc_id", "found.item_id", "found.coverage", F.size("found.tiles").alias("n_tiles"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to Arrow files and read them back: place, number and checksum of each one's ids."""
    definition = spark.read.text(f"{tokenizer_dir()}/byte_bpe_50k.json", wholetext=True).first()[0]
    target = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), target, definition)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in runs of 13 words of an earlier document, and a digest of the others."""
    cut = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), work_dir(spark, "segments"), min_words=13)
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", F.lit(" ")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document: texts whose sets of four-word n-grams share at least 85 percent are linked."""
    found = group_similar(table(spark, folder, "documents"), work_dir(spark, "similar"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the twentieth of the documents drawn by it."""
    return rank_by_resemblance(table(spark, folder, "documents"), table(spark, folder, "benchmark"), work_dir(spark, "resampling"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding, on components rounded to 1/64."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    return whitened_components(vectors, work_dir(spark, "whitening"))


def neighbours_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """About the five nearest embeddings by cosine of every fiftieth embedding."""
    vectors = usable_vectors(table(spark, folder, "embeddings"))
    return nearest_by_cosine(vectors, vectors.filter(F.col("vec_id") % 50 == 0), work_dir(spark, "neighbours"))
