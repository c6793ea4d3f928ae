"""Removing byte strings that an earlier document holds, by sorted suffixes.

Every string of ``WIDTH`` bytes is filed under its minimiser, the least hash of
the shorter strings inside it, so equal strings are filed together. Neighbouring
strings mostly share their minimiser and travel as one short text. Minimisers
that only one document has are dropped; the rest are dealt to buckets. Where a
minimiser stands in very many different texts, such as a header that much of the
corpus begins with, its strings are dealt out one by one, by their own hash.

A bucket sorts its texts' suffixes column by column: each round puts one more
symbol in front of every text's suffix, taken from the Burrows-Wheeler transform
of the collection so far, and updates which neighbours still have a common
prefix. After the last round the suffixes that agree in their first ``WIDTH``
bytes stand together, and the smallest document key among them is the original.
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
from epitrend.llm.hashing import BASES, Powers, byte_values, span_hashes, window_hashes
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

WIDTH = 50
SEED = 22
LONGEST_RUN = 32
# Sorting takes many times a text's own size, so its buckets are small.
SORTED_BYTES = 4 << 20
# A minimiser with more than this part of a bucket's bytes is crowded, and its strings are dealt out singly.
CROWDED = 1 / 4
# Rounds between two searches for suffixes that no longer agree with a neighbour.
PRUNE_EVERY = 4
# A byte that UTF-8 never uses parts the texts of a collection.
APART = 0xFF


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from minima that run forwards and backwards in chunks."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    chunks = padded.reshape(-1, width)
    forwards = np.minimum.accumulate(chunks, axis=1).ravel()
    backwards = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:count], forwards[width - 1 : width - 1 + count])


class ByteBlock:
    """A block's runs of neighbouring byte strings that share a minimiser."""

    def __init__(self, row: dict) -> None:
        self.block = block = Block(row)
        self.powers = Powers(BASES[0])
        self.values = byte_values()[block.data]
        least = running_minimum(window_hashes(self.values, SEED, self.powers), WIDTH - SEED + 1)
        counts = np.maximum(block.lengths - WIDTH + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(doc)) + np.repeat(block.starts - (np.cumsum(counts) - counts), counts)
        least = least[at]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
        begin = np.flatnonzero(fresh)
        size = np.diff(np.append(begin, len(at)))
        # Runs of one minimiser in monotonous text are cut, so that the texts to sort stay short.
        pieces = -(-size // LONGEST_RUN)
        offset = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST_RUN
        self.size = np.minimum(np.repeat(size, pieces) - offset, LONGEST_RUN)
        begin = np.repeat(begin, pieces) + offset
        self.at, self.doc, self.least = at[begin], doc[begin], least[begin]

    def text_hashes(self) -> np.ndarray:
        """A hash of each run's whole text."""
        return span_hashes(self.values, self.at, self.at + self.size + WIDTH - 1, self.powers)

    def minimisers(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct minimisers, and in how many different texts each stands."""
        hashes, which = np.unique(self.least, return_inverse=True)
        _, first = np.unique(self.text_hashes(), return_index=True)
        return hashes, np.bincount(which[first], minlength=len(hashes))

    def texts(self, reply: list[dict] | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Keep the runs whose minimiser more than one document has; which text each holds, and each text's first run.

        Runs of crowded minimisers are cut into single strings, whose own hash takes the minimiser's place.
        Equal runs hold the same text; its first run is the one with the smallest key.
        """
        hashes, which = np.unique(self.least, return_inverse=True)
        keys = self.block.keys[self.doc]
        parts = [np.append(part, part + len(hashes)) for part in split_by_bucket(hashes, buckets)]
        shared, crowded = read_reply(reply, parts, 2 * len(hashes)).reshape(2, -1)
        low, high = np.full(len(hashes), NO_KEY), np.full(len(hashes), np.iinfo(np.int64).min)
        np.minimum.at(low, which, keys)
        np.maximum.at(high, which, keys)
        runs = np.flatnonzero((shared | (low < high))[which])
        single = crowded[which[runs]]
        pieces = np.where(single, self.size[runs], 1)
        single, runs = np.repeat(single, pieces), np.repeat(runs, pieces)
        self.at = self.at[runs] + spans_of(np.zeros(len(pieces), np.int64), pieces)
        self.size = np.where(single, 1, self.size[runs])
        self.single = single
        self.doc = self.doc[runs]
        text = self.text_hashes()
        self.least = np.where(single, text, self.least[runs])
        order = np.lexsort((keys[runs], text))
        for name in ("at", "size", "single", "doc", "least"):
            setattr(self, name, getattr(self, name)[order])
        text = text[order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = text[1:] != text[:-1]
        return np.cumsum(fresh) - 1, np.flatnonzero(fresh)


def spans_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def sort_suffixes(texts: np.ndarray, ends: np.ndarray, longest: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted starts of suffixes that share their first ``width`` symbols with another, numbered by those symbols.

    ``texts`` holds the collection, each text after an ``APART`` symbol and up to
    its end. Suffixes are kept in order while they grow to the left: the symbol
    before each of them is the transform of the collection, and sorting by it,
    ties in the old order, gives the order of the suffixes that are one longer.
    Suffixes too short to reach ``width`` symbols are no longer added near the end,
    and those whose common prefix with both neighbours has ended leave now and then.
    """
    before = np.zeros(0, np.int32)  # place of the symbol before each suffix
    group = np.zeros(0, np.int32)
    ends = ends.astype(np.int32) - 1
    for turn in range(longest):
        growing = turn <= longest - width
        if growing:
            before = np.concatenate([ends, before])
        transform = texts[before]
        by_symbol = np.argsort(transform, kind="stable")
        transform = transform[by_symbol]
        by_symbol = by_symbol[: np.searchsorted(transform, APART)]
        transform = transform[: len(by_symbol)]
        before = before[by_symbol]
        before -= 1
        if turn >= longest - width:
            group = np.zeros(len(before), np.int32) if growing else group[by_symbol]
            parted = np.zeros(len(before), bool)
            np.not_equal(transform[1:], transform[:-1], out=parted[1:])
            parted[1:] |= group[1:] != group[:-1]
            if turn % PRUNE_EVERY == 0 or turn == longest - 1:
                alone = parted.copy()
                alone[:1] = True
                alone[:-1] &= alone[1:]
                before, parted = before[~alone], parted[~alone]
            group = np.cumsum(parted, dtype=np.int32)
    return before + 1, group


def _shared_and_crowded(parcels: list[list[bytes]]) -> tuple[list[np.ndarray], int]:
    """Which of each parcel's minimisers another parcel holds too, then which are crowded; and all texts of crowded ones."""
    shared = shared_hashes([[hashes] for hashes, _ in parcels])
    own = [unpack(hashes, "<u4") for hashes, _ in parcels]
    values, place = np.unique(np.concatenate(own), return_inverse=True)
    texts = np.bincount(place, np.concatenate([unpack(counts, "<u4") for _, counts in parcels]), len(values))
    crowded = texts * (WIDTH + LONGEST_RUN - 1) > CROWDED * SORTED_BYTES
    marks = np.split(crowded[place], np.cumsum([len(x) for x in own])[:-1])
    return [np.append(a, b) for a, b in zip(shared, marks)], int(texts[crowded].sum())


def _held_by_smaller_key(parcels: list[list[bytes]]) -> list[np.ndarray]:
    """Which strings of each parcel's texts also stand in a text with a smaller key, text by text."""
    sizes = [unpack(p[1], np.uint8).astype(np.int64) for p in parcels]
    size = np.concatenate(sizes)
    key = np.concatenate([unpack(p[2], "<i8") for p in parcels])
    data = np.concatenate([unpack(p[0], np.uint8) for p in parcels])
    strings = size - WIDTH + 1
    begin = np.cumsum(size) - size
    # Copies of one text are sorted once, under their smallest key.
    text = span_hashes(byte_values()[data], begin, begin + size, Powers(BASES[1]))
    _, first, which = np.unique(text, return_index=True, return_inverse=True)
    least = np.full(len(first), NO_KEY)
    np.minimum.at(least, which, key)
    length = size[first]
    starts = np.cumsum(length + 1) - length
    collection = np.full(int(length.sum()) + len(length) + 1, APART, np.uint8)
    collection[spans_of(starts, length)] = data[spans_of(begin[first], length)]
    # A string dealt out singly equals no part of another text, only its own copies.
    single = np.concatenate([unpack(p[3], bool) for p in parcels])[first]
    order, group = sort_suffixes(collection, (starts + length)[~single], int(length.max()), WIDTH)
    owner = least[np.searchsorted(starts, order, side="right") - 1]
    original = np.repeat(least, length + 1)
    if len(order):
        fresh = np.diff(group, prepend=group[0] - 1) != 0
        original[order] = np.minimum.reduceat(owner, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    marks = np.repeat(key, strings) > original[spans_of(starts[which], strings)]
    return np.split(marks, np.cumsum([int((s - WIDTH + 1).sum()) for s in sizes])[:-1])


def drop_repeated_bytes(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    A byte is removed if a string of ``WIDTH`` bytes that covers it also stands in
    a document with a smaller key; strings are judged on the given texts and
    never reach into the next document. ``n_spans`` counts the gaps. NULL and
    empty texts have no bytes; rows that share a key do not count against each
    other, and rows without a key come last.
    """
    blocks = pack_blocks(spark, docs, text, key)
    buckets = bucket_count(blocks, SORTED_BYTES)
    crowded_texts = spark.sparkContext.accumulator(0)

    def send_minimisers(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        hashes, texts = ByteBlock(row).minimisers()
        for bucket, part in enumerate(split_by_bucket(hashes, buckets)):
            if len(part):
                yield bucket, [pack(hashes[part].astype("<u4")), pack(texts[part].astype("<u4"))]

    def compare_minimisers(parcels: list[list[bytes]]) -> list[np.ndarray]:
        marks, texts = _shared_and_crowded(parcels)
        crowded_texts.add(texts)
        return marks

    def send_texts(row: dict) -> Iterator[tuple[int, list[bytes]]]:
        block = ByteBlock(row)
        _, first = block.texts(row["minimisers"], buckets)
        for bucket, part in enumerate(split_by_bucket(block.least[first], text_buckets)):
            if len(part):
                runs = first[part]
                sizes = block.size[runs] + WIDTH - 1
                data = block.block.data[spans_of(block.at[runs], sizes)]
                keys = block.block.keys[block.doc[runs]]
                yield bucket, [pack(data), pack(sizes.astype(np.uint8)), pack(keys), pack(block.single[runs])]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _without_repeats(batch.slice(i, 1).to_pylist()[0], buckets, text_buckets)

    minimisers = ask(spark, blocks, send_minimisers, compare_minimisers, "minimisers")
    # Strings dealt out singly take more room than the runs they come from, so they add buckets; a task that ran twice
    # counts twice and only makes the buckets smaller.
    text_buckets = buckets + crowded_texts.value * LONGEST_RUN * WIDTH // SORTED_BYTES
    texts = ask(spark, with_replies(blocks, minimisers), send_texts, _held_by_smaller_key, "texts")
    kept = with_replies(blocks, minimisers, texts).mapInArrow(
        remove, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumnRenamed("key", key)


def _without_repeats(row: dict, buckets: int, text_buckets: int) -> pa.RecordBatch:
    block = ByteBlock(row)
    which, first = block.texts(row["minimisers"], buckets)
    keys, starts, lengths = block.block.keys, block.block.starts, block.block.lengths
    # Answers come text by text in the order sent, one for each string of a text.
    strings = block.size[first]
    marks = np.zeros(int(strings.sum()), bool)
    begin = np.cumsum(strings) - strings
    parts = split_by_bucket(block.least[first], text_buckets)
    for entry in row["texts"] or []:
        place = spans_of(begin[parts[entry["bucket"]]], strings[parts[entry["bucket"]]])
        marks[place] = np.unpackbits(np.frombuffer(entry["bits"], np.uint8), count=len(place)).astype(bool)
    later = keys[block.doc] > keys[block.doc[first]][which]
    size = block.size
    repeated = marks[spans_of(begin[which], size)] | np.repeat(later, size)
    gone = covered(spans_of(block.at, size)[repeated], WIDTH, len(block.block.data))
    edges = np.diff(gone.astype(np.int8), prepend=0) == 1
    kept, removed, spans = [], [], []
    for start, length in zip(starts.tolist(), lengths.tolist()):
        out = gone[start : start + length]
        kept.append(block.block.data[start : start + length][~out].tobytes())
        removed.append(int(out.sum()))
        spans.append(int(edges[start : start + length].sum()))
    columns = [
        pa.array([None if k == NO_KEY else k for k in keys.tolist()], pa.int64()),
        pa.array(lengths, pa.int64()),
        pa.array(removed, pa.int64()),
        pa.array(spans, pa.int64()),
        pa.array(kept, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_removed", "n_spans", "kept"])
