"""Finding and masking secrets in texts.

Three patterns cover assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Secrets of no known form are found by token efficiency: a
byte-pair vocabulary packs ordinary words into few tokens, while random strings
take a token for every one or two characters. Digests of the usual lengths,
identifiers, plain numbers and the alphabet are left out of that test; a word
longer than any common one is not, so random letters are found as well. What stands beside a
known secret is tested by itself, and so are the parts of a path or an
assignment, so that readable text around a random string does not hide it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import takewhile
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.llm.batches import small_slices, text_or_empty, tidy
from epitrend.llm.byte_bpe import parse_ranks
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# Strings that may be secrets of no known form: at least this long, with letters.
SHORTEST = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
SIGNS = "+/_=-"
CHARS_PER_TOKEN = 1.9
# Hexadecimal digests from MD5 to SHA-512, UUIDs, and the words of an identifier, which signs or capitals part;
# one of SHORTEST letters or more may be a random string.
DIGEST = r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})"
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
WORD = rf"[A-Z]?[a-z]{{2,{SHORTEST - 2}}}[0-9]{{0,4}}|[A-Z]{{2,{SHORTEST - 1}}}|[0-9]{{0,8}}"
# What signs part within a candidate; a digest or UUID counts as one piece.
PIECE = rf"(?P<plain>(?<![A-Za-z0-9])(?:{UUID}|{DIGEST})(?![A-Za-z0-9]))|[A-Za-z0-9]+"

Span = tuple[str, int, int]


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Number of tokens that a vocabulary needs for a short string."""
    import tiktoken

    encoding = tiktoken.Encoding("strings", pat_str=r"[\s\S]+", mergeable_ranks=parse_ranks(ranks), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def is_plain(text: str) -> bool:
    """Whether a candidate is a number, a digest, an identifier or a stretch of the alphabet."""
    if not re.search(r"[A-Za-z]", text) or re.fullmatch(f"{DIGEST}|{UUID}", text):
        return True
    words = re.split(r"[+/_=-]|(?<=[a-z])(?=[A-Z])", text)
    return all(re.fullmatch(WORD, word) or word.lower() in ascii_lowercase for word in words)


def best_runs(scores: list[float]) -> list[tuple[int, int]]:
    """First and last place of each maximal scoring run of neighbours (Ruzzo and Tompa); every positive score is in one."""
    # First and last place, sums of all scores before the run and up to its end, last run before it with a lower sum before.
    runs: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for place, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, link = place, len(runs) - 1
        while True:
            while link >= 0 and runs[link][2] >= before:
                link = runs[link][4]
            if link < 0 or runs[link][3] >= total:
                break
            first, _, before, _, earlier = runs[link]
            del runs[link:]
            link = earlier
        runs.append((first, place, before, total, link))
    return [run[:2] for run in runs]


def random_spans(text: str, tokens: Callable[[str], int]) -> list[tuple[int, int]]:
    """Where a candidate packs badly into tokens: all of it, or else the neighbouring pieces that do so together."""
    if len(text) < SHORTEST or is_plain(text):
        return []
    if len(text) < CHARS_PER_TOKEN * tokens(text):
        return [(0, len(text))]
    pieces = list(re.finditer(PIECE, text))
    # No run of pieces gains as much as a digest or UUID costs, so none reaches across one.
    scores = [-len(text) if p["plain"] else CHARS_PER_TOKEN * tokens(p[0]) - len(p[0]) for p in pieces]
    spans = [(pieces[first].start(), pieces[last].end()) for first, last in best_runs(scores)]
    return [(start, end) for start, end in spans if end - start >= SHORTEST and not is_plain(text[start:end])]


def secret_spans(text: str, tokens: Callable[[str], int]) -> list[Span]:
    """(kind, start, end) of every secret, by start and then kind; positions count characters, ends are exclusive."""
    spans = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.ASCII) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in re.finditer(ACCESS, text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span()) for m in re.finditer(HEX, text)]
    # Stretches that known secrets cover, in order and apart.
    known: list[list[int]] = []
    for start, end in sorted(span[1:] for span in spans):
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    ends = [end for _, end in known]
    for match in re.finditer(CANDIDATE, text):
        start, stop = match.span()
        inside = takewhile(lambda i: known[i][0] < stop, range(bisect_right(ends, start), len(known)))
        cuts = [start, *(edge for i in inside for edge in known[i]), stop]
        for begin, end in zip(cuts[::2], cuts[1::2]):
            if end - begin < SHORTEST:
                continue
            # The sign that joins a part to a known secret belongs to neither.
            begin += begin > start and text[begin] in SIGNS
            end -= end < stop and text[end - 1] in SIGNS
            spans += [("random", begin + a, begin + b) for a, b in random_spans(text[begin:end], tokens)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key and ``secrets``, an array of (kind, start, end) in text order.

    ``ranks`` is the content of a rank file of a byte-pair vocabulary. NULL and
    empty texts hold none; repeated rows give repeated rows.
    """
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(ranks)
        for part in small_slices(batches, "text"):
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, tokens)]
                for t in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.list_(span))], ["key", "secrets"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, secrets array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(tidy(run), schema).withColumnRenamed("key", key)


def mask(text: str, spans: list[Span], mark: str) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by the mark."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, ranks: bytes, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents, all columns kept, with every secret in ``text`` replaced by ``mark``; NULL stays NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(ranks)
        for part in small_slices(batches, text):
            place = part.schema.get_field_index(text)
            texts = [t and mask(t, secret_spans(t, tokens), mark) for t in part.column(place).to_pylist()]
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(tidy(run), docs.schema)
