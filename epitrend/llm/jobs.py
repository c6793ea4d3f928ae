"""Each operator applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``.

The jobs read whole tables, run an operator with its production settings and
return its result with digests of the long columns, so that results can be
compared without moving texts. Tokenizer files come from ``tokenizer_dir``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm import (
    byte_bpe,
    chat_rotation,
    decontamination,
    license_scan,
    near_dedup,
    quality,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_counts,
    vector_dedup,
)
from epitrend.sources.store import require_checkpoint_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
COUNTED_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_split_ranks(tokenizer_dir: str | None = None) -> bytes:
    return byte_bpe.read_ranks(tokenizer_file(RANKS_FILE, tokenizer_dir))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-pair token ids and decoded again, with a digest of both."""
    ranks = read_split_ranks(tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache: str | None = None
) -> DataFrame:
    """Tokens of every document and whether they exceed the context limit.

    ``cache`` is the table of stored counts to use and extend; by default a new
    one in the session's checkpoint folder.
    """
    cache = cache or f"{require_checkpoint_dir(spark).rstrip('/')}/token-counts-{uuid.uuid4().hex}"
    tokenizer = token_counts.read_tokenizer(tokenizer_file(COUNTED_FILE, tokenizer_dir))
    counts = token_counts.count_tokens(spark, read_table(spark, tables_dir, "documents"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def in_fold(key: str) -> Column:
    """Whether a row belongs to the fifth that is held out for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~in_fold("doc_id")))
    return quality.score_quality(docs, model).select(
        "doc_id",
        in_fold("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"),
    )


def _span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), read_split_ranks(tokenizer_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_span_list(by_pattern), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item, its score and the overlap of both halves."""
    docs = read_table(spark, tables_dir, "documents")
    found = None
    for index in decontamination.read_items(read_table(spark, tables_dir, "benchmark")):
        part = decontamination.find_leaks(docs, index)
        found = part if found is None else found.unionByName(part)
    return found


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that appeared earlier in the corpus: words, words removed, digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(spark, read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without byte strings that an earlier one holds: bytes, bytes and spans removed, digest of the rest."""
    kept = suffix_dedup.drop_repeated_bytes(spark, read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links to near-duplicates of the same label and the group they form."""
    return vector_dedup.near_duplicate_vectors(spark, read_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicate_classes(spark, read_table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's side, with the spans to learn from."""
    return chat_rotation.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every document: where known names stand, all labels, and the share of the best-matching template."""
    found = license_scan.find_licenses(read_table(spark, tables_dir, "documents"))
    named = F.filter("licenses", lambda place: place["named"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda place: place["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda place: place["start"])).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda place: place["share"])), F.lit(0.0)).alias("score"),
    )
