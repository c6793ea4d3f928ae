"""A text quality classifier: naive Bayes log-count ratios inside a linear support vector machine.

A text is the set of its byte n-grams, hashed to a fixed number of features.
Each feature is scaled by the log of how much more often good texts have it than
bad ones, each text's vector is brought to length one, and dual coordinate
descent fits a linear hinge-loss model to these vectors. A logistic curve fitted
to held-back rows turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.llm.batches import small_slices, text_or_empty, tidy
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

FEATURE_BITS = 16
SAMPLE_ROWS = 6000
GRAMS = (2, 3, 4)
STUTTER_SHARES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5)
PASSES = 12
COST = 1.0
KEEP_FROM = 0.3


def features(text: bytes) -> np.ndarray:
    """The distinct hashed n-grams of a text, by number; an empty text has none.

    The first few numbers stand for word pairs that repeat one word, by how
    much of the text they make up.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for size in GRAMS:
        if len(data) >= size:
            codes = np.full(len(data) - size + 1, size, np.uint32)
            for shift in range(size):
                codes *= np.uint32(257)
                codes += data[shift : len(data) - size + 1 + shift]
            codes *= np.uint32(0x9E3779B1)
            seen[codes >> np.uint32(32 - FEATURE_BITS)] = True
    words = text.split()
    stutter = sum(map(eq, words, words[1:]))
    for place, share in enumerate(STUTTER_SHARES):
        seen[place] = stutter > share * len(words)
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature with its scale, and the logistic curve from margin to probability."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.scale[found]).sum())
        return float(self.weights[found].sum() / length) if length else 0.0

    def score(self, text: bytes) -> float:
        """Probability of a good text, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def hinge_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent over rows of length one."""
    weights, duals = np.zeros(size), np.zeros(len(rows))
    order = np.random.default_rng(7)
    # Rows of the rarer class cost more, so that both classes count alike.
    cost = COST * len(rows) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, x = rows[i], values[i]
            gradient = signs[i] * (weights[at] @ x) - 1
            updated = min(max(duals[i] - gradient, 0.0), cost[i])
            if updated != duals[i]:
                weights[at] += (updated - duals[i]) * signs[i] * x
                duals[i] = updated
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best gives ``good`` from the margins, by Newton steps."""
    # Smoothed targets keep the curve finite where the margins part the classes cleanly.
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target = np.where(good, high, low)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, np.log((good.sum() + 1) / ((~good).sum() + 1))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        spread = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(spread, inputs.T @ (target - chance))
        curve = curve + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit to feature sets and labels; a fifth of the rows is held back for the logistic curve.

    Without rows of both classes every text gets the same score, the smoothed share of good rows.
    """
    size = 1 << FEATURE_BITS
    held = np.arange(len(rows)) % 5 == 0
    if min((good & ~held).sum(), (~good & ~held).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size), np.zeros(size), 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, size))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    lengths = [np.sqrt(np.square(ratio[found]).sum()) or 1.0 for found in rows]
    train = np.flatnonzero(~held)
    weights = hinge_descent(
        [rows[i] for i in train],
        [ratio[rows[i]] / lengths[i] for i in train],
        np.where(good[train], 1.0, -1.0),
        size,
    )
    model = QualityModel(ratio, weights * ratio, 1.0, 0.0)
    margins = np.array([model.margin(found) for found in rows])
    slope, offset = logistic_curve(margins[held], good[held])
    return QualityModel(ratio, weights * ratio, slope, offset)


def fit_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model to at most ``rows`` labelled documents, picked by a hash of their key.

    The sample's bound lets its keys be broadcast to the scan and its features,
    a few kilobytes each, be fitted in one place. Labels that are NULL or
    contradict each other are left out, as are labels without a document.
    """
    sample = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where(F.col("label") == F.col("other"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(rows)
        .select("key", F.col("label").cast("int").alias("label"))
    )
    chosen = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text")).join(F.broadcast(sample), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            found = [features(t.encode()).astype("<u4").tobytes() for t in part.column("text").to_pylist()]
            columns = [part.column("key"), part.column("label"), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "features"])

    kind = chosen.schema["key"].dataType.simpleString()
    table = chosen.mapInArrow(tidy(run), f"key {kind}, label int, features binary").toArrow().sort_by("key")
    found = [np.frombuffer(x, "<u4").astype(np.int64) for x in table["features"].to_pylist()]
    return fit(found, np.array(table["label"].to_pylist(), int) == 1)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key and ``score``, the probability that it is good text.

    NULL and empty texts are scored by the curve's offset alone; repeated rows
    give repeated rows.
    """
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            scores = pa.array([model.score(t.encode()) for t in part.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("key"), scores], ["key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(tidy(run), f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = KEEP_FROM) -> DataFrame:
    """The documents, all columns kept, that score at least ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, text):
            keep = [model.score((t or "").encode()) >= threshold for t in part.column(text).to_pylist()]
            yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(tidy(run), docs.schema)
