"""From raw documents to token ids: a corpus cleaned for training a language model.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the
documents table, and returns the documents that it lets through. All but the
last return the same columns. `run` writes each result as Parquet and gives
the next stage what was written, so a lost executor repeats part of one stage
at most.

Nulls are allowed in every column. Documents without text are rejected by the
first stage. Rows that repeat a doc_id are one document and share its fate.
An empty table passes through as an empty one, and further columns are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import byte_bpe, decontaminate, language_id, ngram_join, secret_scan
from logloom.session import scratch_dir, source_path

#: Rows that Spark hands to Python at once. Texts are long, and several copies of a batch are held.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts that the language model is less sure of are rejected.
LEAST_SCORE = 0.5


def _hand_over_few(spark: SparkSession) -> None:
    """Keep the batches of whole texts small in this session; a stage's result is computed only after it returns."""
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language that the labelled documents have."""
    _hand_over_few(spark)
    model = language_id.train(docs)
    found = language_id.predict(F.col("text"), model)
    # The documents' own columns stay in a struct, whatever they are called.
    known = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return known.where((F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    _hand_over_few(spark)
    copies = ngram_join.near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or all there are, of a benchmark item."""
    _hand_over_few(spark)
    items = spark.read.parquet(source_path(sf_dir, "benchmark"))
    leaks = decontaminate.find_benchmark_passages(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each secret; no document is dropped."""
    _hand_over_few(spark)
    clean = docs.withColumn("text", secret_scan.redact(F.col("text"), secret_scan.default_ranks()))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, and whether they decode to the same text."""
    _hand_over_few(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.withColumn("ids", byte_bpe.encode(F.col("text"), path))
    same = byte_bpe.decode(F.col("ids"), path) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), same.alias("round_trip"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result; the session's settings stay as they were."""
    before = spark.conf.get(BATCH_SETTING)
    docs, folder = spark.read.parquet(source_path(sf_dir, "documents")), scratch_dir(spark, "corpus")
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
