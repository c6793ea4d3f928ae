"""Removing passages that appeared earlier in the corpus.

A passage is a run of ``WINDOW`` words. Hashing every such window would mean
moving one fingerprint per word. Instead, shorter anchors are hashed only at
positions whose remainder modulo ``PERIOD`` lies in a difference cover: for any
two places in the corpus, some offset below the period puts both on the cover,
so two equal windows always share an aligned anchor. Only windows around a
shared anchor are then compared in full, and the earliest keeps its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epitrend.llm.blocks import (
    NO_KEY,
    Block,
    ask,
    bucket_count,
    covered,
    pack,
    pack_blocks,
    read_reply,
    shared_hashes,
    split_by_bucket,
    unpack,
    with_replies,
)
from epitrend.llm.hashing import BASES, SPACES, Powers, byte_table, byte_values, span_hashes, word_spans
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 20
PERIOD = 13
# Every remainder modulo 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


class WordBlock:
    """A block's words with their hashes, and the anchors and windows among them."""

    def __init__(self, row: dict, powers: tuple[Powers, Powers]) -> None:
        self.block = Block(row)
        self.powers = powers
        data = self.block.data
        self.begin, self.end = word_spans(data, byte_table(SPACES))
        self.words = span_hashes(byte_values()[data], self.begin, self.end, powers[0])
        self.edges = np.searchsorted(self.begin, np.append(self.block.starts, len(data) + 1))
        self.doc = np.repeat(np.arange(len(self.block.keys)), np.diff(self.edges))
        # Words left in the document from each word on.
        self.left = self.edges[self.doc + 1] - np.arange(len(self.words))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the anchors, the distinct anchor hashes, and which hash each position has."""
        phase = (np.arange(len(self.words)) - self.edges[self.doc]) % PERIOD
        at = np.flatnonzero(np.isin(phase, COVER) & (self.left >= ANCHOR))
        return at, *np.unique(span_hashes(self.words, at, at + ANCHOR, self.powers[1]), return_inverse=True)

    def windows(self, reply: list[dict] | None, buckets: int) -> tuple[np.ndarray, ...]:
        """Windows that hold a shared anchor, sorted by hash, key, document and start.

        Gives their starts, two hashes and documents, and the positions where a new hash begins.
        """
        at, hashes, which = self.anchors()
        elsewhere = read_reply(reply, split_by_bucket(hashes, buckets), len(hashes))
        shared = np.zeros(len(self.words) + PERIOD + 1, np.int64)
        shared[at + 1] = (elsewhere | (np.bincount(which, minlength=len(hashes)) > 1))[which]
        sums = np.cumsum(shared)
        begin = np.arange(len(self.words))
        begin = begin[(sums[begin + PERIOD] > sums[begin]) & (self.left >= WINDOW)]
        first = span_hashes(self.words, begin, begin + WINDOW, self.powers[0])
        second = span_hashes(self.words, begin, begin + WINDOW, self.powers[1]).astype(np.uint32)
        doc = self.doc[begin]
        order = np.lexsort((begin, self.block.keys[doc], second, first))
        begin, first, second, doc = begin[order], first[order], second[order], doc[order]
        fresh = np.ones(len(begin), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        return begin, first, second, doc, np.flatnonzero(fresh)


def _earlier_elsewhere(parcels: list[list[bytes]]) -> list[np.ndarray]:
    """Which windows of each parcel another parcel has with a smaller key."""
    first, second, keys = (
        np.concatenate([unpack(p[i], kind) for p in parcels]) for i, kind in enumerate(("<u8", "<u4", "<i8"))
    )
    order = np.lexsort((second, first))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    least = np.minimum.reduceat(keys[order], np.flatnonzero(fresh)) if len(order) else keys
    marks = np.empty(len(order), bool)
    marks[order] = keys[order] > least[np.cumsum(fresh) - 1]
    sizes = [len(unpack(p[1], "<u4")) for p in parcels]
    return np.split(marks, np.cumsum(sizes)[:-1])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.

    A word is removed if a window that covers it has the same words as a window
    that starts earlier: in a document with a smaller key, or before it in the
    same document. Windows are judged on the given texts. Words are what ASCII
    white space parts. NULL and empty texts have no words; documents shorter
    than a window stay whole; rows that share a key are separate documents of
    equal rank, and rows without a key come last.
    """
    blocks = pack_blocks(spark, docs, text, key)
    buckets = bucket_count(blocks)

    def send_anchors(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        _, hashes, _ = WordBlock(row, tuple(map(Powers, BASES))).anchors()
        for bucket, part in enumerate(split_by_bucket(hashes, buckets)):
            if len(part):
                yield bucket, [pack(hashes[part].astype("<u4"))]

    def send_windows(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        words = WordBlock(row, tuple(map(Powers, BASES)))
        _, first, second, doc, fresh = words.windows(row["anchors"], buckets)
        keys = words.block.keys[doc[fresh]]
        first, second = first[fresh], second[fresh]
        for bucket, part in enumerate(split_by_bucket(first, buckets)):
            if len(part):
                yield bucket, [pack(first[part]), pack(second[part]), pack(keys[part])]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _without_repeats(batch.slice(i, 1).to_pylist()[0], buckets)

    anchors = ask(spark, blocks, send_anchors, shared_hashes, "anchors")
    windows = ask(spark, with_replies(blocks, anchors), send_windows, _earlier_elsewhere, "windows")
    kept = with_replies(blocks, anchors, windows).mapInArrow(remove, "key long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("key", key)



def _without_repeats(row: dict, buckets: int) -> pa.RecordBatch:
    words = WordBlock(row, tuple(map(Powers, BASES)))
    begin, first, _, doc, fresh = words.windows(row["anchors"], buckets)
    group = np.zeros(len(begin), np.int64)
    group[fresh[1:]] = 1
    group = np.cumsum(group)
    keys = words.block.keys
    elsewhere = read_reply(row["windows"], split_by_bucket(first[fresh], buckets), len(fresh))
    repeated = elsewhere[group] | (keys[doc] > keys[doc[fresh]][group]) if len(begin) else np.zeros(0, bool)
    again = np.zeros(len(begin), bool)
    again[1:] = (group[1:] == group[:-1]) & (doc[1:] == doc[:-1])
    gone = covered(begin[repeated | again], WINDOW, len(words.words))
    text = words.block.data.tobytes()
    spans = list(zip(words.begin.tolist(), words.end.tolist(), gone.tolist()))
    kept, removed = [], []
    for start, stop in zip(words.edges[:-1].tolist(), words.edges[1:].tolist()):
        kept.append(b" ".join([text[a:b] for a, b, out in spans[start:stop] if not out]).decode())
        removed.append(int(gone[start:stop].sum()))
    columns = [
        pa.array([None if k == NO_KEY else k for k in keys.tolist()], pa.int64()),
        pa.array(np.diff(words.edges), pa.int64()),
        pa.array(removed, pa.int64()),
        pa.array(kept, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_removed", "kept"])
