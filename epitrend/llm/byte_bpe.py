"""Byte-level BPE encoding and decoding with a bitmap-indexed queue of merges.

A text is split by a pattern and no merge crosses its pieces; the lowest rank
merges first, and the leftmost pair among equal ranks. The pairs that wait to
merge sit in one bucket per rank; a bitmap of two levels over the buckets finds
the lowest rank in a few steps, so very long pieces (encoded data, long runs of
one character) stay cheap. Pieces not seen before share one queue, which empties
a whole bucket in each step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.llm.batches import small_slices, text_or_empty, tidy
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

# Contractions, then letters, digits or other signs with at most one space before them, then white space.
SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"

CACHED_CHARS = 4 << 20
PART_CHARS = 1 << 20
# Texts encoded together: the more there are, the fewer steps the merge queue takes for each.
TOGETHER_BYTES = 4 << 20
APART = b"\xff"  # never part of UTF-8 text
NONE = -1


def read_ranks(path: str) -> bytes:
    """The rank file's contents; a vocabulary is a few megabytes at most, so it travels with the tasks."""
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to merge rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class MergeQueue:
    """Merges many pieces together by a byte-level vocabulary's ranks.

    ``joins`` lists every two tokens that make a third one, as sorted numbers, and
    ``made`` the rank of what they make.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.apart = max(ranks.values()) + 1
        self.first = np.array([ranks[bytes([b])] for b in range(256)])
        self.first[APART[0]] = self.apart
        halves = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, made = np.array(halves, np.int64).reshape(-1, 3).T
        joins = left * (self.apart + 1) + right
        order = np.argsort(joins)
        self.joins, self.made = np.append(joins[order], -1), np.append(made[order], NONE)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each two neighbours merge, or NONE."""
        join = left * (self.apart + 1) + right
        place = np.searchsorted(self.joins[:-1], join)
        return np.where(self.joins[place] == join, self.made[place], NONE)

    def merge(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Packed token ids of each piece.

        The pieces lie in one linked list, parted by a byte that UTF-8 never uses,
        so no merge crosses them. ``buckets`` holds the positions that wait to
        merge by rank. Bit r & 255 of ``words[r >> 8]`` stands for a filled bucket
        r, and bit w of ``filled`` for a word that is not zero. A trained
        vocabulary's merges never make way for a lower rank than their own, so
        each step can empty a whole bucket.
        """
        codes = np.frombuffer(APART + b"".join([piece + APART for piece in pieces]), np.uint8)
        ids = self.first[codes]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        pair = np.full(len(ids), NONE)
        buckets: dict[int, list[np.ndarray]] = {}
        words, filled = [0] * (self.apart // 256 + 1), 0
        changed, rank = np.arange(len(ids) - 1), NONE
        while True:
            ranks = self.ranks_of(ids[changed], ids[after[changed]])
            pair[changed] = ranks
            order = np.argsort(ranks, kind="stable")
            ranks = ranks[order]
            edges = np.flatnonzero(np.diff(ranks, prepend=NONE))
            starts = edges.tolist()
            for new, start, end in zip(ranks[edges].tolist(), starts, [*starts[1:], len(ranks)]):
                if new < rank:
                    raise ValueError("the ranks are not in the order in which a vocabulary's merges were learned")
                if new not in buckets:
                    buckets[new] = []
                    words[new >> 8] |= 1 << (new & 255)
                    filled |= 1 << (new >> 8)
                buckets[new].append(changed[order[start:end]])
            if not filled:
                break
            word = (filled & -filled).bit_length() - 1
            lowest = words[word] & -words[word]
            rank = (word << 8) + lowest.bit_length() - 1
            words[word] ^= lowest
            if not words[word]:
                filled ^= 1 << word
            at = np.concatenate(buckets.pop(rank))
            at = leftmost(np.sort(at[pair[at] == rank]), after)  # other pairs changed after they were queued
            gone = after[at]
            end = after[gone]
            after[at], before[end] = end, at
            ids[at], ids[gone], pair[gone] = rank, NONE, NONE
            left = before[at]
            changed = np.concatenate([at, left[ids[left] != rank]])
        return split_ids(ids, self.apart)


def leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The sorted positions without those whose pair overlaps one that merges before them."""
    overlaps = np.append(False, after[at[:-1]] == at[1:])[: len(at)]
    if not overlaps.any():
        return at
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]


def split_ids(ids: np.ndarray, apart: int) -> list[bytes]:
    """Packed ids between the parting marks, without the positions that merges took away."""
    left = ids[ids != NONE]
    marks = (4 * np.flatnonzero(left == apart)).tolist()
    packed = left.astype("<u4").tobytes()
    return [packed[start + 4 : end] for start, end in pairwise(marks)]


class PieceIds(dict):
    """Packed token ids of the pieces seen so far; emptied when they grow too large."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.queue = MergeQueue(ranks)
        self.chars = 0

    def learn(self, found: set[str]) -> None:
        """Encode those pieces that are new."""
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        new = list(found.difference(self))
        self.chars += sum(map(len, new))
        self.update(zip(new, self.queue.merge([piece.encode("utf-8") for piece in new])))


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of at least ``size`` characters, cut only before white space that follows other text.

    No piece of the split pattern spans such a place, so the parts' tokens
    joined are the whole text's tokens, and very long texts need little memory.
    """
    start, boundary = 0, regex.compile(r"(?<=\S)(?=\s)")
    while len(text) - start > size and (cut := boundary.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(texts: list[str], pieces: PieceIds, split: regex.Pattern) -> list[bytes]:
    """Each text's token ids as packed little-endian unsigned 32-bit integers."""
    found = [split.findall(text) for text in texts]
    pieces.learn(set().union(*found))
    return [b"".join(map(pieces.__getitem__, each)) for each in found]


def encode_long_text(text: str, pieces: PieceIds, split: regex.Pattern) -> bytes:
    """The same for one text of any length, part by part."""
    return b"".join([ids for part in text_parts(text) for ids in encode_texts([part], pieces, split)])


def encode(docs: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``token_ids`` and ``n_tokens``.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, which numpy
    reads with ``frombuffer``. ``ranks`` is the content of a rank file. A NULL
    text counts as empty and has no tokens; other columns are ignored, repeated
    rows give repeated rows.
    """
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = PieceIds(parse_ranks(ranks)), regex.compile(SPLIT_PATTERN)
        for part in small_slices(batches, "text", TOGETHER_BYTES):
            texts = part.column("text").to_pylist()
            ids = encode_texts(texts, pieces, split) if len(texts) > 1 else [encode_long_text(texts[0], pieces, split)]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(ids, pa.binary())], ["key", "token_ids"])

    kind = rows.schema["key"].dataType.simpleString()
    encoded = rows.mapInArrow(tidy(run), f"key {kind}, token_ids binary")
    return encoded.select(
        F.col("key").alias(key), "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    )


def decode(encoded: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """The rows with ``decoded`` added: the bytes that the packed token ids stand for (NULL ids: no bytes)."""
    schema = encoded.withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in parse_ranks(ranks).items()}
        for part in small_slices(batches, column):
            texts = [
                b"".join(map(token_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                for ids in part.column(column).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(tidy(run), schema)
