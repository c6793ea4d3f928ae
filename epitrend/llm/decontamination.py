"""Finding test items that leaked into training documents.

The test items form a BM25 index. Each document is read in overlapping passages,
and every passage is a query: items whose score reaches a share of the score
they give themselves are candidates. As in block-max WAND, terms too common to
lift any item over the threshold are left out at first, the rest add up the
highest impact in each block of items, and only blocks whose bound can still
reach the threshold are scored in full. A candidate counts as a leak when the
passage repeats the word shingles of both its question and its answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.llm.batches import small_slices, text_or_empty, tidy
from epitrend.llm.hashing import BASES, Powers, byte_table, byte_values, span_hashes, window_hashes, word_spans
from epitrend.sources.store import materialise
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE = 5
OVERLAP = 0.8
PART_OVERLAP = 0.5
SCORE_SHARE = 0.6
BLOCK = 4
SHARD_BYTES = 16 << 20
MAYBE = 1 << 20  # slots of a table that tells most words that are no rare term by the end of their hash
K1, B = 1.2, 0.75


class Words:
    """Word hashes of texts: runs of letters, digits and non-ASCII bytes, ASCII capitals read as small letters."""

    def __init__(self) -> None:
        table = byte_values()
        table[65:91] = table[97:123]
        self.values = table
        self.apart = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
        self.letters, self.windows = Powers(BASES[0]), Powers(BASES[1])

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' word hashes, and the position where each text's words begin (one more than there are texts)."""
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        starts, ends = word_spans(data, self.apart)
        edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return span_hashes(self.values[data], starts, ends, self.letters), np.searchsorted(starts, edges)

    def shingles(self, words: np.ndarray) -> tuple[int, np.ndarray]:
        """Width and hashes of each five words in a row, or of all words where there are fewer."""
        width = min(SHINGLE, max(1, len(words)))
        return width, window_hashes(words, width, self.windows)


class TermStatistics(NamedTuple):
    """What scores take from the whole benchmark: items with words, their lengths, and how many hold each term."""

    items: int
    mean_words: float
    longest: int
    found_in: dict[int, int]


class ItemIndex:
    """BM25 impacts of test items by term, with the highest impact of each block of items.

    Impacts are shares of the item's score for its own text, so that one
    threshold serves short and long items. ``statistics`` cover the whole
    benchmark, of which the items may be a part.
    """

    def __init__(
        self, items: list[tuple[int, bytes, bytes]], statistics: TermStatistics, share: float = SCORE_SHARE
    ) -> None:
        self.hasher = Words()
        kept = []
        for key, question, answer in items:
            parts = [self.hasher.of([part])[0] for part in (question, answer)]
            if not len(parts[0]):
                parts.reverse()
            if not len(parts[1]):  # one text: its first and second half stand for question and answer
                words = parts[0]
                parts = [words[: (len(words) + 1) // 2], words[(len(words) + 1) // 2 :]]
            if len(parts[0]):
                kept.append((key, np.concatenate(parts), parts))
        self.keys = [key for key, _, _ in kept]
        self.shingles = [[self.hasher.shingles(part) for part in (words, *parts)] for _, words, parts in kept]
        self.longest = statistics.longest
        self.share = share
        counts = [Counter(words.tolist()) for _, words, _ in kept]
        found_in = statistics.found_in
        self.terms = np.array(sorted({term for c in counts for term in c}), np.uint64)
        place = {term: i for i, term in enumerate(self.terms.tolist())}
        blocks = (len(kept) + BLOCK - 1) // BLOCK
        self.impacts = [dict() for _ in range(blocks)]
        highest: list[dict[int, float]] = [{} for _ in self.terms]
        masses = []
        for i, count in enumerate(counts):
            length = K1 * (1 - B + B * sum(count.values()) / statistics.mean_words)
            raw = {
                place[t]: math.log(1 + (statistics.items - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + length)
                for t, n in count.items()
            }
            total = sum(raw.values())
            mass = {t: value / total for t, value in raw.items()}
            masses.append(mass)
            for t, value in mass.items():
                self.impacts[i // BLOCK].setdefault(t, []).append((i % BLOCK, value))
                highest[t][i // BLOCK] = max(highest[t].get(i // BLOCK, 0.0), value)
        self._leave_out_common(masses, highest)

    def _leave_out_common(self, masses: list[dict[int, float]], highest: list[dict[int, float]]) -> None:
        """Skip the most widespread terms while those skipped give no item half of the threshold."""
        spent = np.zeros(len(masses))
        holders: list[list[int]] = [[] for _ in highest]
        for i, mass in enumerate(masses):
            for t in mass:
                holders[t].append(i)
        self.rare = np.ones(len(highest), bool)
        for t in sorted(range(len(highest)), key=lambda t: -len(holders[t])):
            added = np.array([masses[i][t] for i in holders[t]])
            if len(holders[t]) < 2 or (spent[holders[t]] + added).max() > self.share / 2:
                break
            spent[holders[t]] += added
            self.rare[t] = False
        self.maybe = np.zeros(MAYBE, bool)
        self.maybe[(self.terms[self.rare] & np.uint64(MAYBE - 1)).astype(np.int64)] = True
        self.bound = self.share - spent.max(initial=0.0) - 1e-9
        sizes = np.array([len(h) for h in highest], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.block = np.array([b for h in highest for b in h], np.int64)
        self.highest = np.array([v for h in highest for v in h.values()])

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's position among the terms, and whether it is a term at all."""
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return place, self.terms[place] == words

    def leaks(self, texts: list[bytes]) -> list[tuple[int, int, float, float, float]]:
        """(text's position, item's position, score share, question overlap, answer overlap), once per text and item."""
        if not self.keys:
            return []
        words, edges = self.hasher.of(texts)
        at = np.flatnonzero(self.maybe[(words & np.uint64(MAYBE - 1)).astype(np.int64)])
        place, known = self._places(words[at])
        at, place = at[known], place[known]
        step = max(64, self.longest)  # passages of two steps, so that any item's length fits into one
        lengths = np.diff(edges)
        text_of = np.searchsorted(edges, at, side="right") - 1
        halves = np.concatenate([[0], np.cumsum(lengths // step + 1)])
        half = halves[text_of] + (at - edges[text_of]) // step
        second = half > halves[text_of]
        passages = np.concatenate([half, half[second] - 1])
        pairs = passages * len(self.terms) + np.concatenate([place, place[second]])
        passage, term = np.divmod(np.unique(pairs), len(self.terms))
        fan = self.first[term + 1] - self.first[term]
        entry = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(self.first[term], fan)
        blocks = len(self.impacts)
        cells, cell = np.unique(np.repeat(passage, fan) * blocks + self.block[entry], return_inverse=True)
        bounds = np.bincount(cell, self.highest[entry], len(cells))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, block in zip(*(x.tolist() for x in np.divmod(cells[bounds >= self.bound], blocks))):
            text = int(np.searchsorted(halves, passage, side="right")) - 1
            start = int(edges[text]) + (passage - int(halves[text])) * step
            span = slice(start, min(start + 2 * step, int(edges[text + 1])))
            scores: Counter[int] = Counter()
            impacts = self.impacts[block]
            terms, known = self._places(words[span])
            for t in set(terms[known].tolist()):
                for item, value in impacts.get(t, ()):
                    scores[item] += value
            for item, score in scores.items():
                if score < self.share:
                    continue
                item += block * BLOCK
                found = self._overlaps(words[span], item)
                if found and score > best.get((text, item), (0.0,))[0]:
                    best[text, item] = (score, *found)
        return [(*pair, *what) for pair, what in best.items()]

    def _overlaps(self, words: np.ndarray, item: int) -> tuple[float, float] | None:
        """Shares of the question's and the answer's shingles that the passage repeats, if it repeats the item."""
        shares = []
        for width, hashes in self.shingles[item]:
            seen = np.isin(hashes, window_hashes(words, width, self.hasher.windows))
            shares.append(float(seen.mean()) if len(hashes) else 1.0)
        whole, question, answer = shares
        return (question, answer) if whole >= OVERLAP and min(question, answer) >= PART_OVERLAP else None


def item_terms(items: DataFrame) -> DataFrame:
    """Each item's shard, number of words and distinct word hashes (as signed integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Words()
        for part in small_slices(batches, "question"):
            texts = zip(part.column("question").to_pylist(), part.column("answer").to_pylist())
            words = [hasher.of([f"{question}\n{answer}".encode()])[0] for question, answer in texts]
            terms = pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))
            n_words = pa.array([len(w) for w in words], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("shard"), n_words, terms], ["shard", "n_words", "terms"])

    return items.mapInArrow(tidy(run), "shard int, n_words long, terms array<long>")


def read_items(items: DataFrame, key: str = "item_id", question: str = "text", answer: str | None = None) -> Iterator[ItemIndex]:
    """Indexes of the test items, each over items of at most about ``SHARD_BYTES``, however many there are.

    Term rarity and lengths are taken over all items, so a score does not depend
    on how the items are dealt to indexes. Items without a word never
    match. Without an ``answer`` column the second half of a text's words stands
    for the answer.
    """
    spark = items.sparkSession
    second = text_or_empty(answer) if answer else F.lit("")
    rows = items.select(F.col(key).alias("key"), text_or_empty(question).alias("question"), second.alias("answer"))
    size = rows.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    rows = rows.distinct().withColumn("shard", F.pmod(F.xxhash64("question"), F.lit(shards)).cast("int"))
    counted = materialise(spark, item_terms(rows))
    totals = counted.where("n_words > 0").agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    n_items, mean_words, longest = (value or 1 for value in totals)
    terms = counted.select("shard", F.explode("terms").alias("term"))
    holders = terms.groupBy("term").agg(F.count("*").alias("items"), F.collect_set("shard").alias("shards"))
    if shards > 1:
        holders = materialise(spark, holders)
    for shard in range(shards):
        found = holders.where(F.array_contains("shards", shard)).select("term", "items").toPandas()
        found_in = dict(zip(found["term"].to_numpy(np.int64).view(np.uint64).tolist(), found["items"].tolist()))
        part = rows.where(F.col("shard") == shard).orderBy("key", "question").collect()
        statistics = TermStatistics(n_items, mean_words, longest, found_in)
        yield ItemIndex([(r.key, r.question.encode(), r.answer.encode()) for r in part], statistics)


def find_leaks(docs: DataFrame, index: ItemIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and test item that it repeats: key, item_id, score and the overlap of both parts.

    ``score`` is the passage's BM25 score as a share of the item's own, at least
    ``SCORE_SHARE``. NULL and empty texts repeat nothing; repeated rows give
    repeated results.
    """
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            found = index.leaks([t.encode() for t in part.column("text").to_pylist()])
            if found:
                row, item, *values = zip(*found)
                keys = part.column("key").take(pa.array(row))
                ids = pa.array([index.keys[i] for i in item], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, ids, *map(pa.array, values)], names)

    names = ["key", "item_id", "score", "question_overlap", "answer_overlap"]
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(tidy(run), f"key {kind}, item_id long, score double, question_overlap double, answer_overlap double")
    return found.withColumnRenamed("key", key)


def drop_leaked(docs: DataFrame, index: ItemIndex, text: str = "text") -> DataFrame:
    """The documents, all columns kept, without those that repeat a test item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, text):
            keep = np.ones(part.num_rows, bool)
            keep[[row for row, *_ in index.leaks([(t or "").encode() for t in part.column(text).to_pylist()])]] = False
            yield part.filter(pa.array(keep))

    return docs.mapInArrow(tidy(run), docs.schema)
