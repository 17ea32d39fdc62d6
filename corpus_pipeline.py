"""From raw documents to token ids: a training corpus in five steps.

Toxic documents go first, then near copies, passages that repeat across documents, and documents that contain
benchmark items; what is left is encoded. Each step takes (spark, docs, folder) and works on all that the one before it
kept; `folder` also holds the tables labels and benchmark. All steps but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.byte_bpe import encode_texts, read_ranks
from emporia.llm.decontamination import remove_contaminated
from emporia.llm.jobs import table, tokenizer_dir
from emporia.llm.ngram_join import keep_one_of_each_group
from emporia.llm.substring_dedup import remove_repeated_passages
from emporia.llm.toxicity import fit_toxicity, score_toxicity
from emporia.session import work_dir

#: Shorter passages that repeat are ordinary language.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below 0.7, by a network fitted on those that are labelled. Texts without words stay."""
    scored = score_toxicity(docs.withColumn("_row", F.struct("*")).select("_row", "text"), fit_toxicity(docs, table(spark, folder, "labels")))
    return scored.filter(~F.col("is_toxic")).select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of smallest doc_id, of each group of texts that share 80 percent of their five-word n-grams."""
    return keep_one_of_each_group(docs, work_dir(spark, "near-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has. Those left without a word go."""
    cut = remove_repeated_passages(docs, work_dir(spark, "passages"), PASSAGE_WORDS).filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain less than half of every benchmark item."""
    return remove_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, beside its other columns."""
    encoded = encode_texts(docs, read_ranks(spark, f"{tokenizer_dir()}/byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the table documents of `folder`. Each step's result is written and read again."""
    docs, target = table(spark, folder, "documents"), work_dir(spark, "corpus")
    for k, (_, step) in enumerate(STAGES):
        step(spark, docs, folder).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs
