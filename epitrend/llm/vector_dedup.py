"""Finding near-duplicate vectors by quantised products with exact error bounds.

Vectors are scaled to length one and rounded to 8-bit steps. The product of two
rounded vectors differs from their cosine by no more than the rounding errors'
lengths allow, so most pairs are settled by small-integer matrix products; only
pairs whose cosine may lie at or above the threshold are computed again in
double precision. Equal vectors are compared once for all their copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.components import connected
from epitrend.llm.tiles import spanning_links, tile_pairs
from epitrend.sources.store import materialise
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

THRESHOLD = 0.93
TILE = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of each unit vector, the step size, and the length of what rounding changed."""
    step = np.abs(unit).max(axis=1, initial=0.0) / 127
    steps = np.rint(unit / step[:, None]).astype(np.int8)
    return steps, step, np.linalg.norm(unit - steps * step[:, None], axis=1)


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two arrays of double vectors have a cosine of at least the threshold."""
    sides = []
    for vectors in (left, right):
        # Scaling by the largest value first keeps very large and very small vectors in range.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        sides.append((unit, *quantise(unit)))
    (a, qa, sa, ea), (b, qb, sb, eb) = sides
    # Products of 8-bit steps are whole numbers that single precision holds exactly up to 2**24.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    rough = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, and |a'| <= 1 + |a - a'|.
    reach = ea[:, None] + (1 + ea[:, None]) * eb + 1e-12
    linked = np.zeros(rough.shape, bool)
    row, column = np.nonzero(rough + reach >= threshold)
    for part in range(0, len(row), 1 << 16):
        i, j = row[part : part + (1 << 16)], column[part : part + (1 << 16)]
        linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return linked


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    vector: str = "embedding",
    key: str = "vec_id",
    label: str = "label",
) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and their cosine is at least
    ``threshold``; ``component_id`` is the least key reachable by links. Vectors
    that are NULL, zero, or hold NULL or non-finite values link with nothing, and
    so do those without a label or a key; only vectors of equal length are
    compared. Rows that share a key count as one node with several vectors.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(sound & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), values.alias("vector"), usable.alias("usable"))
    usable_rows = rows.where("usable AND label IS NOT NULL AND key IS NOT NULL")
    # One node for each distinct vector of a label, with the number of its copies.
    nodes = materialise(
        spark, usable_rows.groupBy("label", "vector").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )
    group = nodes.select(F.struct("label", F.size("vector").alias("length")).alias("family"), "node", "copies", "vector")
    dealt = tile_pairs(group, "family", "node", TILE)

    def compare(table: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        matrix = flat.reshape(len(node), -1)
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        linked = similar(matrix[left], matrix[right], threshold)
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(node), np.int64)
        links[left] += linked @ copies[right]
        if low != high:
            links[right] += copies[left] @ linked
        pairs = spanning_links(linked, left, right)
        a, b = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        some = np.flatnonzero(links)
        return pa.table(
            {
                "a": np.concatenate([node[a], node[some]]),
                "b": np.concatenate([node[b], node[some]]),
                "links": np.concatenate([np.zeros(len(a), np.int64), links[some]]),
            }
        )

    found = materialise(
        spark, dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long, links long")
    )
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected(spark, found.where("a != b").select("a", "b"))
    known = nodes.join(counts, "node", "left").join(parts, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    result = rows.withColumn("label", F.when(F.col("usable"), F.col("label"))).join(known, ["label", "vector"], "left")
    component = F.coalesce("component_id", "key")
    return result.select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("key") == component).alias("kept"),
    )
