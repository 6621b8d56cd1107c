"""The text operators applied to whole tables of a data folder.

Each function takes (spark, data_dir). Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm import (
    alignment,
    chat,
    credentials,
    decontamination,
    packing,
    repetition,
    similarity,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from cropscope.llm.work import new_folder

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
SEQUENCE_TOKENS = 2048
N_COMPONENTS = 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts, repeated shares and the quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", repetition.repetition("text").alias("r")).select("doc_id", "r.*")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the labels, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a network trained on three quarters of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    net = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_AT).cast("int"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and report what the written files hold."""
    path = new_folder(spark, "token-ids")
    token_files.write_token_ids(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    ids = token_files.read_token_ids(spark.read.parquet(path))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, else by a language model of urls."""
    judged = url_filter.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "url_verdict.host", "url_verdict.path", "url_verdict.rule", "url_verdict.verdict", "url_verdict.score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similarity.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under a unigram vocabulary."""
    counts = token_counts.token_counts("text", tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, data_dir, "documents").select("doc_id", counts.alias("n")).select("doc_id", "n.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, size=SEQUENCE_TOKENS)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rendered text of every conversation that no longer log contains."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, with measures of the fit."""
    rows, model = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", N_COMPONENTS)
    total = model.total_variance
    explained = F.array(*(F.lit(float(e) / total if total else None).cast("double") for e in model.variances)).cast("array<double>")
    return rows.select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the clear kinds, a digest of them, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", credentials.find_secrets("text").alias("spans"))
    spans = F.col("spans")
    counts = [F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in credentials.BASE_KINDS]
    clear = F.filter(spans, lambda s: s.kind.isin(*credentials.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_span_list(clear), 256).alias("base_sha256"), _span_list(spans).alias("spans"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how common its links are."""
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
