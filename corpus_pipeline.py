"""Turn raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropscope.llm import decontamination, packing, repetition, similarity, toxicity
from cropscope.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from cropscope.llm.work import new_folder, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of enough words that do not mostly repeat themselves."""
    return repetition.keep_unrepetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similarity.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all remaining documents in sequences of equal length."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads what the one before it wrote."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"{folder}/{k}")
    return docs
