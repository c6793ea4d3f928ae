"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on, with the same columns; the last one returns token ids. :func:`run` writes
every stage's result to the session's checkpoint folder and reads it back, so a
failure later repeats no earlier stage. ``tables_dir`` also holds the quality
labels to learn from and the benchmark items to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm import byte_bpe, decontamination, jobs, near_dedup, quality, secret_scan
from epitrend.sources.store import materialise


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = jobs.read_table(spark, tables_dir, "labels")
    raw = jobs.read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(raw, labels.where(~jobs.in_fold("doc_id")))
    return quality.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    for index in decontamination.read_items(jobs.read_table(spark, tables_dir, "benchmark")):
        docs = decontamination.drop_leaked(docs, index)
    return docs


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; lengths follow the new text."""
    masked = secret_scan.mask_secrets(docs, jobs.read_split_ranks())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text that they decode to.

    Encoder and decoder each hold a vocabulary and many pieces of text, so they
    run one after the other.
    """
    ranks = jobs.read_split_ranks()
    decoded = byte_bpe.decode(materialise(spark, byte_bpe.encode(docs, ranks)), ranks)
    return decoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", keep_unleaked),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, tables_dir))
    return docs
