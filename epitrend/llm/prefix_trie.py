"""The tree of shared conversation beginnings, with what sharing them saves.

Conversations become paths, one digest per turn, and are dealt in path order to
shards between splitters taken from a sample. The splitters' own paths form a
small trie, the skeleton, which every task gets. Any node outside it has all its
conversations in one shard, so one walk over the sorted shard finishes it.
Skeleton nodes get a partial result from each shard they reach into; the parts
are added up afterwards. However many conversations share a beginning, or are
the same, they spread over as many shards as their size asks for.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.sources.store import materialise
from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

TURN_BYTES = 16
SHARD_BYTES = 16 << 20
SAMPLES_PER_SHARD = 8

NODE = pa.schema(
    [
        ("conversation", pa.int64()),
        ("depth", pa.int64()),
        ("parent", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("words", pa.int64()),
        ("ends", pa.string()),
        ("node", pa.binary()),
        ("above", pa.binary()),
        ("shard", pa.int64()),
    ]
)
NODE_SQL = (
    "conversation long, depth long, parent long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, ends string, node binary, above binary, shard long"
)


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    turns = min(len(a), len(b)) // TURN_BYTES
    if a[: turns * TURN_BYTES] == b[: turns * TURN_BYTES]:
        return turns
    low = 0
    while turns - low > 1:
        middle = (low + turns) // 2
        if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES]:
            low = middle
        else:
            turns = middle
    return low


def _ends_digest(ids: str) -> str:
    return hashlib.sha256(ids.encode()).hexdigest()


class Shard:
    """A walk over one shard's sorted paths that collects its nodes as rows.

    ``bounds`` are the paths of the splitters on both sides. Nodes on them, and the
    root, belong to the skeleton: their rows are partial, carry ``node``, a digest
    of their path, and ``above``, their parent's, and leave out skeleton children.
    """

    def __init__(self, number: int, bounds: list[bytes]) -> None:
        self.number, self.bounds = number, bounds
        self.rows: list[dict] = []
        self.parents: list[int] = []
        self.open: list[int] = []  # rows of the nodes on the current path, the root first

    def _enter(self, words: int, digest, skeleton: bool) -> None:
        above = self.open[-1] if self.open else -1
        self.open.append(len(self.rows))
        self.parents.append(above)
        self.rows.append(
            {
                "conversation": None, "depth": len(self.open) - 1, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                "saved_tokens": 0, "words": words, "ends": [], "shard": self.number,
                "node": digest.digest() if skeleton else None,
                "above": self.rows[above]["node"] if above >= 0 else None,
            }
        )

    def _leave(self) -> None:
        row = self.rows[self.open.pop()]
        row["ends"] = ",".join(row["ends"])
        if row["node"] is None:
            row["ends"] = _ends_digest(row["ends"])
            row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
            row["n_leaves"] = row["n_leaves"] or 1
        if self.open:
            parent = self.rows[self.open[-1]]
            parent["n_convs"] += row["n_convs"]
            parent["conversation"] = min(x for x in (parent["conversation"], row["conversation"]) if x is not None)
            if row["node"] is None:
                parent["n_children"] += 1
                parent["n_leaves"] += row["n_leaves"]
                parent["saved_tokens"] += row["saved_tokens"]

    def walk(self, conversations: Iterator[tuple[bytes, int, list[int]]]) -> list[dict]:
        """Rows of all nodes of the shard; ``conversations`` are paths, ids and words per turn, in order."""
        before = b""
        digests = [hashlib.md5()]
        self._enter(0, digests[0], True)
        for path, conversation, words in conversations:
            shared = shared_turns(before, path)
            while len(self.open) - 1 > shared:
                self._leave()
            del digests[shared + 1 :]
            on_bounds = max((shared_turns(bound, path) for bound in self.bounds), default=0) if len(path) > shared * TURN_BYTES else 0
            for depth in range(shared, len(path) // TURN_BYTES):
                skeleton = depth < on_bounds
                if skeleton:
                    digest = digests[-1].copy()
                    digest.update(path[depth * TURN_BYTES : (depth + 1) * TURN_BYTES])
                    digests.append(digest)
                self._enter(words[depth], digests[-1], skeleton)
            end = self.rows[self.open[-1]]
            end["n_convs"] += 1
            end["conversation"] = conversation if end["conversation"] is None else min(end["conversation"], conversation)
            end["ends"].append(str(conversation))
            before = path
        while self.open:
            self._leave()
        for row, above in zip(self.rows, self.parents):
            row["parent"] = self.rows[above]["conversation"] if above >= 0 else None
        return self.rows


def _shard_nodes(splitters: list[tuple[bytes, int]]) -> Callable[[pa.Table], pa.Table]:
    def run(shard: pa.Table) -> pa.Table:
        number = shard.column("shard")[0].as_py()
        bounds = [path for path, _ in splitters[max(0, number - 1) : number + 1]]
        rows = sorted(zip(*(shard.column(c).to_pylist() for c in ("path", "conversation", "words"))), key=lambda r: r[:2])
        return pa.Table.from_pylist(Shard(number, bounds).walk(iter(rows)), NODE)

    return run


def _deal(splitters: list[tuple[bytes, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conversation").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(splitters, key) for key in keys], pa.int64()))

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skeleton nodes with their subtrees' sums: children first, each added to the node above it."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        row["n_leaves"] = row["n_leaves"] or 1
        above = nodes.get(row["above"])
        row["parent"] = above and above["conversation"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()), NODE)


def conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str
) -> DataFrame:
    """Each conversation's path, a digest per turn in order, and the words of each turn."""
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    line = F.struct(
        F.col(turn).alias("turn"),
        F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary")).alias("digest"),
        F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), line.alias("line"))
    if conversations is not None:
        also = conversations.select(F.col(conversation).cast("long").alias("conversation"))
        rows = rows.unionByName(also, allowMissingColumns=True)
    whole = rows.where("conversation IS NOT NULL").groupBy("conversation").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    return whole.select(
        "conversation",
        F.unhex(F.array_join(F.transform("lines", lambda x: x["digest"]), "")).alias("path"),
        F.transform("lines", lambda x: x["words"]).alias("words"),
    )


def choose_splitters(paths: DataFrame, shard_bytes: int) -> list[tuple[bytes, int]]:
    """Paths, with their conversations, that part the table into shards of about ``shard_bytes``.

    Only a sample reaches the driver: a few paths per shard, whatever the paths hold.
    """
    size = F.length("path") + 4 * F.size("words") + 64
    held, rows = paths.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    shards = -(-held // shard_bytes)
    if shards < 2:
        return []
    share = min(1.0, SAMPLES_PER_SHARD * shards / rows)
    picked = paths.select("path", "conversation").sample(share, seed=1).collect()
    found = sorted((bytes(r["path"]), r["conversation"]) for r in picked)
    return found[SAMPLES_PER_SHARD - 1 :: SAMPLES_PER_SHARD]


def build_trie(
    spark: SparkSession,
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    A node is named by its smallest conversation and its depth in turns. It has its
    parent's name, the conversations that begin with it, its children, the
    childless nodes below it (itself if it has none), ``saved_tokens``, the words
    that need not be processed again below it, and a digest of the conversations
    that end there.

    Turns follow each other by number (NULL first). A NULL role or text counts as
    empty, turns without a conversation are left out, repeated rows are repeated
    turns, and other columns are ignored. ``conversations`` may list conversations
    without turns, which end at the root; without any conversation there are no
    rows. One conversation's digests, and the ids of all copies of one
    conversation, must fit in a task's memory.
    """
    paths = materialise(spark, conversation_paths(turns, conversations, conversation, turn, role, text))
    splitters = choose_splitters(paths, shard_bytes)
    dealt = paths.mapInArrow(_deal(splitters), "conversation long, path binary, words array<int>, shard long")
    nodes = materialise(spark, dealt.groupBy("shard").applyInArrow(_shard_nodes(splitters), NODE_SQL))
    parts = F.filter(F.array_sort(F.collect_list(F.struct("shard", "ends"))), lambda part: part["ends"] != "")
    skeleton = (
        nodes.where("node IS NOT NULL")
        .groupBy("node", "above", "depth", "words")
        .agg(
            F.min("conversation").alias("conversation"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.sha2(F.array_join(F.transform(parts, lambda part: part["ends"]), ","), 256).alias("ends"),
        )
        .withColumns({"parent": F.lit(None).cast("long"), "shard": F.lit(None).cast("long")})
        .select(*NODE.names)
    )
    # No larger than the splitters' trie that every task has held before.
    whole = materialise(spark, skeleton.repartition(1).mapInArrow(_add_up, NODE_SQL))
    top = whole.select(F.col("node").alias("above"), F.col("conversation").alias("top"))
    local = nodes.where("node IS NULL").join(top, "above", "left").withColumn("parent", F.coalesce("top", "parent"))
    return local.select(*NODE.names).unionByName(whole).select(
        F.col("conversation").alias(conversation),
        "depth",
        F.col("parent").alias(f"parent_{conversation}"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.col("ends").alias("ends_sha256"),
    )
