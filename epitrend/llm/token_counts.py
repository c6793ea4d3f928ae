"""Token counts through a stored cache, so that no text is tokenised twice.

Counts are kept per content digest and tokenizer version. A run joins its
documents' digests to the stored counts, tokenises each distinct text that has
none, appends those counts to the cache table and reads all counts from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.llm.batches import small_slices, text_or_empty
from epitrend.sources.store import read_or_empty
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

CACHE_SCHEMA = T.StructType(
    [
        T.StructField("tokenizer", T.StringType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """The file's kind (``json`` or ``model``) and its contents, a few megabytes at most."""
    return Path(path).suffix.removeprefix("."), Path(path).read_bytes()


def tokenizer_version(kind: str, content: bytes) -> str:
    """Digest of the vocabulary file and the library release that reads it."""
    library = "sentencepiece" if kind == "model" else "tokenizers"
    return hashlib.sha256(f"{library} {version(library)}\n".encode() + content).hexdigest()


def load_counter(kind: str, content: bytes):
    """A function from a list of texts to their token counts, without added special tokens, truncation or padding."""
    if kind == "model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose digest has not come before in this partition."""
    seen: set[bytes] = set()
    for batch in batches:
        keep = []
        for digest in batch.column("digest").to_pylist():
            keep.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(keep, pa.bool_()))


def count_tokens(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: tuple[str, bytes],
    cache: str,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """One row per document: key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is the path of a Parquet table that grows by the texts not counted
    before with this tokenizer. Content is normalised only where counts cannot
    change: a NULL text counts as empty. Repeated rows give repeated rows; other
    columns are ignored. Copies of one text are thinned out in each task before
    the shuffle, so a text that fills much of the table stays cheap.
    """
    kind, content = tokenizer
    name = tokenizer_version(kind, content)
    texts = docs.select(F.col(key), text_or_empty(text).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    stored = read_or_empty(spark, cache, CACHE_SCHEMA).where(F.col("tokenizer") == name).select("digest", "n_tokens")
    missing = (
        texts.select(digest, "text")
        .mapInArrow(_first_of_each, "digest binary, text string")
        .repartition("digest")
        .join(stored, "digest", "left_anti")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(kind, content)
        for part in small_slices(_first_of_each(batches), "text", 1 << 18):
            counts = pa.array(counter(part.column("text").to_pylist()), pa.int64())
            names = pa.array([name] * part.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([names, part.column("digest"), counts], CACHE_SCHEMA.names)

    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = (
        read_or_empty(spark, cache, CACHE_SCHEMA)
        .where(F.col("tokenizer") == name)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    sizes = texts.select(key, digest, F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(known, "digest").select(key, "n_bytes", "n_tokens")
