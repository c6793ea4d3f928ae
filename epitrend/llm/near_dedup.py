"""Near-duplicate documents by weighted minhash signatures and exact multiset overlap.

A document is the multiset of its five-word shingles. Each shingle and weight
step owns a Poisson process of points in time, each point falling on a random
register; a register keeps its earliest point. Weight steps are grouped into
bands that double in width, so a heavy shingle needs few processes, and points
beyond a document's own weight are passed over. Two documents then agree on a
register with a probability equal to their weighted Jaccard similarity, and a
signature costs about the same for any length of text.

Registers are hashed in bands to find candidates, candidates are gathered into
groups, and within each group the multisets themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.llm.batches import give_back_memory, small_slices, tidy
from epitrend.llm.components import connected
from epitrend.llm.hashing import BASES, SPACES, Powers, byte_table, byte_values, mix, span_hashes, word_spans
from epitrend.llm.tiles import spanning_links, tile_pairs
from epitrend.sources.store import materialise
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE = 5
THRESHOLD = 0.8
# Two documents at the threshold share none of the bands once in 12,000 times.
BANDS, BAND_ROWS = 40, 7
REGISTERS = BANDS * BAND_ROWS
TILE = 256
NO_KEY = np.iinfo(np.int64).max
STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Shingle hashes of texts; a text of fewer than five words is one shingle."""

    def __init__(self) -> None:
        self.values, self.apart = byte_values(), byte_table(SPACES)
        self.powers = Powers(BASES[0]), Powers(BASES[1])

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' positions and shingle hashes, in text order."""
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        begin, end = word_spans(data, self.apart)
        words = span_hashes(self.values[data], begin, end, self.powers[0])
        edges = np.searchsorted(begin, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        text = np.repeat(np.arange(len(texts)), np.diff(edges))
        at = np.arange(len(words))
        stop = edges[text + 1]
        first = (at + SHINGLE <= stop) | (at == edges[text])
        at, stop = at[first], np.minimum(at[first] + SHINGLE, stop[first])
        return text[first], span_hashes(words, at, stop, self.powers[1])


def weights(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text and how often each occurs."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    first = np.flatnonzero(fresh)
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the upper bits."""
    return ((bits >> np.uint64(11)) + np.uint64(1)) * (1.0 / (1 << 53))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point on each register of each text; infinite for texts without shingles."""
    # Steps of the weight in bands: the first, the second, the next two, the next four and so on.
    bands = np.ceil(np.log2(weight)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(text)), bands)
    band = np.arange(len(of)) - np.repeat(np.cumsum(bands) - bands, bands)
    width = np.where(band > 0, 1 << np.maximum(band - 1, 0), 1)
    below = np.where(band > 0, width, 0)
    owner, limit = text[of], weight[of]
    state = mix(shingle[of] + band.astype(np.uint64) * STEP)
    total = np.bincount(text, weight, texts)
    until = (np.log(REGISTERS) + 4) / np.maximum(total, 1)
    earliest = np.full(texts * REGISTERS, np.inf)
    rate = REGISTERS * width.astype(float)
    time = -np.log(uniform(state)) / rate
    open_texts = total > 0
    while open_texts.any():
        alive = np.flatnonzero(open_texts[owner] & (time <= until[owner]))
        while len(alive):
            bits = mix(state[alive] + STEP)
            place = mix(bits ^ STEP)
            register = ((place >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            step = below[alive] + 1 + ((place & np.uint64(0xFFFFFFFF)) * width[alive].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            counts = step <= limit[alive]
            np.minimum.at(earliest, owner[alive[counts]] * REGISTERS + register[counts], time[alive[counts]])
            state[alive] = bits
            time[alive] -= np.log(uniform(bits)) / rate[alive]
            alive = alive[time[alive] <= until[owner[alive]]]
        # Every point up to the limit has been seen: texts with a register still empty look further.
        open_texts &= np.isinf(earliest.reshape(texts, REGISTERS)).any(axis=1)
        until[open_texts] *= 2
    return earliest.reshape(texts, REGISTERS)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different for each band's place."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    hashes = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * STEP, bits.shape[:2])
    for row in range(BAND_ROWS):
        hashes = mix(hashes ^ bits[:, :, row])
    return hashes.view(np.int64)


def overlaps(texts: list[bytes], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which left and right texts' multisets have a weighted Jaccard similarity of at least the threshold."""
    text, shingle, weight = weights(*Shingles().of(texts))
    # The k-th occurrence of a shingle is an element of its own, so that multisets become sets.
    of = np.repeat(np.arange(len(text)), weight)
    turn = np.arange(len(of)) - np.repeat(np.cumsum(weight) - weight, weight)
    element, counts = np.unique(mix(shingle[of] + turn.astype(np.uint64) * STEP), return_inverse=True, return_counts=True)[1:]
    text = text[of]
    size = np.bincount(text, minlength=len(texts))
    # Elements of one text alone meet nothing; the others are counted by products of slices of the incidence matrix.
    number = np.cumsum(counts > 1) - 1
    common = counts[element] > 1
    column, text = number[element[common]], text[common]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        incidence = np.zeros((len(texts), 4096), np.float32)
        incidence[text[part], column[part] - start] = 1
        shared += incidence[left] @ incidence[right].T
    union = size[left][:, None] + size[right] - shared
    return (shared >= threshold * union - 1e-9) & (shared > 0)


def sign(spark: SparkSession, docs: DataFrame, text: str, key: str) -> DataFrame:
    """A stored table of all rows, numbered, with text digest, packed text, band hashes and the other columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("key"),
        F.struct(*others).alias("rest"),
        F.col(text).cast("string").alias("text"),
    )
    schema = T.StructType(
        [
            *rows.schema.fields[:3],
            T.StructField("digest", T.BinaryType()),
            T.StructField("packed", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for part in small_slices(batches, "text", 1 << 20):
            texts = [None if t is None else t.encode() for t in part.column("text").to_pylist()]
            plain = [t or b"" for t in texts]
            signature = signatures(*weights(*shingles.of(plain)), len(plain))
            hashes = band_hashes(signature).tolist()
            columns = [
                *part.columns[:3],
                pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in plain], pa.binary()),
                pa.array([None if t is None else zstandard.compress(t, 3) for t in texts], pa.binary()),
                pa.array([h if ok else [] for h, ok in zip(hashes, np.isfinite(signature[:, 0]))], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return materialise(spark, rows.mapInArrow(tidy(run), schema))


def classify(spark: SparkSession, signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each row's number and key with its class and links, from a table that ``sign`` made.

    ``class`` is the class's least (key, row); ``n_links`` counts the other
    distinct texts that the row's text resembles.
    """
    slim = signed.where(F.size("bands") > 0).select("row", "key", "digest")
    # One node for each distinct text, however many copies it has.
    nodes = slim.groupBy("digest").agg(F.min("row").alias("node"))
    copies = materialise(spark, slim.join(nodes, "digest").select("row", "key", "node"))
    leaders = copies.where("row = node").select("row")
    # Both sides of these joins grow with the corpus, so they are merged at every size and never broadcast.
    banded = signed.select("row", "bands").join(leaders.hint("merge"), "row").select(F.col("row").alias("node"), F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").select("band", "a")
    candidates = banded.join(full, "band").select("a", F.col("node").alias("b"))
    groups = connected(spark, candidates)
    members = groups.join(signed.select(F.col("row").alias("node"), "packed").hint("merge"), "node")

    def compare(table: pa.Table) -> pa.Table:
        tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        texts = [zstandard.decompress(t) for t in table["packed"].to_pylist()]
        linked = overlaps(texts, left, right, threshold)
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(node), np.int64)
        links[left] += linked.sum(axis=1)
        if low != high:
            links[right] += linked.sum(axis=0)
        pairs = spanning_links(linked, left, right)
        a, b = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        some = np.flatnonzero(links)
        if len(node) >= TILE:
            give_back_memory()
        return pa.table(
            {
                "a": np.concatenate([node[a], node[some]]),
                "b": np.concatenate([node[b], node[some]]),
                "links": np.concatenate([np.zeros(len(a), np.int64), links[some]]),
            }
        )

    dealt = tile_pairs(members, "component", "node", TILE)
    found = materialise(spark, dealt.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long, links long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    parts = connected(spark, found.where("a != b").select("a", "b"))
    placed = copies.join(parts, "node", "left").join(counts, "node", "left").select(
        "row", "key", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    first = placed.groupBy("component").agg(F.min(F.struct("key", "row")).alias("class"))
    return placed.join(first, "component").select("row", "key", "class", "n_links")


def near_duplicate_classes(
    spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: key, ``class_id``, ``n_links`` and ``kept``.

    Documents whose shingle multisets have a weighted Jaccard similarity of at
    least ``threshold`` are linked, and linked documents form a class, named after
    its least key. ``n_links`` counts distinct linked texts; copies are in the same
    class without counting. Exactly one row of a class is ``kept``. NULL and blank
    texts resemble nothing and stay in classes of their own; rows without a key
    come last in their class.
    """
    signed = sign(spark, docs, text, key)
    classes = classify(spark, signed, threshold)
    alone = signed.where(F.size("bands") == 0).select(
        "row", "key", F.struct("key", "row").alias("class"), F.lit(0).cast("long").alias("n_links")
    )
    named = lambda column: F.when(column != int(NO_KEY), column)
    return classes.unionByName(alone).select(
        named(F.col("key")).alias(key),
        named(F.col("class.key")).alias("class_id"),
        "n_links",
        (F.col("class.row") == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD
) -> DataFrame:
    """The documents, all columns kept, with one row of each class of near duplicates, the one with the least key."""
    signed = sign(spark, docs, text, key)
    dropped = classify(spark, signed, threshold).where("class.row != row").select("row")
    kept = signed.select("row", "rest", "packed").join(dropped.hint("merge"), "row", "left_anti")
    names = docs.columns
    place = names.index(text)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "packed", 1 << 20):
            texts = [None if t is None else zstandard.decompress(t).decode() for t in part.column("packed").to_pylist()]
            columns = part.column("rest").flatten()
            columns.insert(place, pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.select("rest", "packed").mapInArrow(tidy(unpack), docs.schema)
