"""Documents packed into blocks that exchange fingerprints with each other.

To find text that documents share, every block sends the fingerprints of its
texts to buckets, each bucket compares what all blocks sent, and every block
gets one bit back per fingerprint. A block sends each fingerprint once, so a
passage that much of the corpus repeats still costs one entry per block, and
texts themselves never meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.batches import text_or_empty
from epitrend.sources.store import materialise
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
NO_KEY = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, n_bytes long, keys binary, lengths binary, data binary"


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class Block:
    """The documents of one block: keys, UTF-8 texts with one line feed between them, and where each text lies."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.keys = unpack(row["keys"], "<i8")
        self.lengths = unpack(row["lengths"], "<i8")
        self.data = unpack(row["data"], np.uint8)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1


def pack_blocks(spark: SparkSession, docs: DataFrame, text: str, key: str) -> DataFrame:
    """The documents' keys and texts as stored blocks of a few megabytes; one longer text fills a block of its own.

    NULL texts count as empty. NULL keys become the largest integer and so come after all others.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("key"), text_or_empty(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys: list[int] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            data = b"\n".join(texts)
            lengths = np.array([len(t) for t in texts], "<i8")
            columns = [[number], [len(data)], [pack(np.array(keys, "<i8"))], [pack(lengths)], [zstandard.compress(data, 3)]]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "n_bytes", "keys", "lengths", "data"]
            )

        for batch in batches:
            for doc, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                value = value.as_py().encode()
                if size and size + len(value) > BLOCK_BYTES:
                    yield block()
                    number, keys, texts, size = number + 1, [], [], 0
                keys.append(doc)
                texts.append(value)
                size += len(value) + 1
        if keys:
            yield block()

    return materialise(spark, rows.mapInArrow(run, BLOCK_SCHEMA))


def bucket_count(blocks: DataFrame, size: int = BUCKET_BYTES) -> int:
    """Buckets to compare fingerprints in, one for each ``size`` bytes of text, so that none grows with the corpus."""
    return int((blocks.agg(F.sum("n_bytes")).first()[0] or 0) // size) + 1


def split_by_bucket(hashes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Positions of the hashes of each bucket, in the given order."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def ask(
    spark: SparkSession,
    blocks: DataFrame,
    send: Callable[[dict], Iterator[tuple[int, list[bytes]]]],
    answer: Callable[[list[list[bytes]]], list[np.ndarray]],
    reply: str,
) -> DataFrame:
    """Let every block send parcels to buckets; returns each block's answers, to join by ``with_replies``.

    ``send`` gives a block row's parcels as (bucket, packed columns), at most one
    for each bucket. ``answer`` gets all parcels of one bucket and returns an
    array of booleans for each, in the same order.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                parcels = list(send(block))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([bucket for bucket, _ in parcels], pa.int64()),
                        pa.array([block["block"]] * len(parcels), pa.int64()),
                        pa.array([columns for _, columns in parcels], pa.list_(pa.binary())),
                    ],
                    ["bucket", "block", "parcel"],
                )

    def compare(table: pa.Table) -> pa.Table:
        bits = [np.packbits(marks).tobytes() for marks in answer(table["parcel"].to_pylist())]
        return pa.table({"bucket": table["bucket"], "block": table["block"], "bits": pa.array(bits, pa.binary())})

    sent = blocks.mapInArrow(post, "bucket long, block long, parcel array<binary>")
    answers = sent.groupBy("bucket").applyInArrow(compare, "bucket long, block long, bits binary")
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias(reply))
    return materialise(spark, gathered)


def with_replies(blocks: DataFrame, *replies: DataFrame) -> DataFrame:
    """The blocks with the answers to their questions; NULL where a block asked nothing."""
    first, *others = replies
    for other in others:
        first = first.join(other, "block", "full")
    return blocks.join(first, "block", "left")


def read_reply(reply: list[dict] | None, parts: list[np.ndarray], size: int) -> np.ndarray:
    """Answers in the order of the hashes that ``split_by_bucket`` had split into ``parts``."""
    marks = np.zeros(size, bool)
    for entry in reply or []:
        part = parts[entry["bucket"]]
        marks[part] = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=len(part)).astype(bool)
    return marks


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at one of the starts."""
    steps = np.zeros(size + width + 1, np.int32)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps)[:size] > 0


def shared_hashes(parcels: list[list[bytes]]) -> list[np.ndarray]:
    """Which of each parcel's 32-bit hashes another parcel holds too; a parcel holds each hash once."""
    own = [unpack(hashes, "<u4") for (hashes,) in parcels]
    values, place, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    return np.split(counts[place] > 1, np.cumsum([len(x) for x in own])[:-1])
