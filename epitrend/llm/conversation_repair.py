"""Repairing conversations at the least cost, with one well-defined repair among equally cheap ones.

A repaired conversation may open with a system turn and then alternates user and
assistant, ending with the assistant, or is empty. Edits keep, relabel, delete or
insert turns. Costs are worked out backwards from each conversation's end over
nodes (turn, what may follow). Of the cheapest edit sequences the one whose audit,
an initial per edit, is least in ASCII order is found by prefix doubling: edits
are ranked by the next 1, 2, 4, ... letters of their audits, with pointers that
skip as many edits, and the same pointers then read out every path at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = np.frombuffer(b"DIKR", np.uint8)  # in ASCII order
COSTS = np.array([4, 3, 0, 3])
UNFINISHED = 3  # for a truncated turn that stays
SPACES = " \t\n\v\f\r"
GOOD_PAIRS = ("su", "ua", "au")

# States: nothing yet, after system, after user, after assistant. A conversation may end in the first and last.
ENDS = (0, 3)
EXPECTED = np.array([2, 2, 3, 2])  # state after the user or assistant turn that fits next
TURN_OF = {2: "user", 3: "assistant"}
AFTER = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1)}
NEVER = 1 << 40
SLICE_TURNS = 20_000


def find_faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each turn's first fault: blank, duplicate, truncated or none ('')."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        said = turn[1].strip(SPACES)
        fault = "blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add(turn)
    return faults


def _cheapest_ends(sizes: np.ndarray, after: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Least cost from every node to its conversation's end.

    Places are numbered through all conversations, each with one more place than
    turns. ``after`` is the state that keeping a place's turn leads to, ``stay``
    what it costs to leave the turn in.
    """
    last = np.cumsum(sizes + 1) - 1
    cost = np.full((len(stay), 4), NEVER)
    for back in range(int(sizes.max(initial=0)) + 1):
        last = last[sizes >= back]
        sizes = sizes[sizes >= back]
        at = last - back
        if back == 0:
            here = np.full((len(at), 4), NEVER)
            here[:, ENDS] = 0
        else:
            then = cost[at + 1]
            kept = np.where(after[at] >= 0, np.take_along_axis(then, np.maximum(after[at], 0), 1), NEVER)
            fitted = then[:, EXPECTED] + COSTS[REROLE]
            here = np.minimum(then + COSTS[DELETE], np.minimum(kept, fitted) + stay[at, None])
        for _ in range(2):  # inserting a user and an assistant leads back to the same state
            here = np.minimum(here, here[:, EXPECTED] + COSTS[INSERT])
        cost[at] = here
    return cost


def _cheapest_edits(cost: np.ndarray, after: np.ndarray, stay: np.ndarray, is_end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edits that lie on a cheapest path, sorted by node and initial: node, edit and next node."""
    place, state = np.divmod(np.arange(cost.size), 4)
    total = cost.ravel()
    inside = ~is_end[place]
    found = []
    for edit in (DELETE, INSERT, KEEP, REROLE):
        if edit == INSERT:
            to = place * 4 + EXPECTED[state]
        else:
            then = {DELETE: state, REROLE: EXPECTED[state], KEEP: after[place, state]}[edit]
            to = np.where(inside & (then >= 0), (place + 1) * 4 + then, -1)
        price = COSTS[edit] + (stay[place] if edit in (KEEP, REROLE) else 0)
        used = np.flatnonzero((to >= 0) & (total < NEVER) & (total == price + total[to]))
        found.append((used, np.full(len(used), edit), to[used]))
    node, edit, to = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((edit, node))
    return node[order], edit[order], to[order]


def least_paths(node: np.ndarray, edit: np.ndarray, to: np.ndarray, nodes: int, starts: np.ndarray, longest: np.ndarray):
    """Edits of the ASCII-least audit from each start, and where each start's edits begin.

    Edits of one node differ in their initial, so each edit has one least
    successor. A last edit is followed by a stop that ranks below all others.
    """
    stop = len(edit)
    first = np.full(nodes, stop)
    np.minimum.at(first, node, np.arange(stop))
    skip = np.append(first[to], stop)
    rank = np.append(edit + 1, 0)
    skips = [skip]
    while (skip != stop).any():
        pairs = rank * (rank.max() + 1) + rank[skip]
        rank = np.unique(pairs, return_inverse=True)[1]
        skip = skip[skip]
        skips.append(skip)
    # The least-ranked edit of each start begins its path.
    best = np.full(nodes, rank.max() + 1)
    np.minimum.at(best, node, rank[:stop])
    leading = np.full(nodes, stop)
    chosen = np.flatnonzero(rank[:stop] == best[node])
    leading[node[chosen]] = chosen
    bounds = np.concatenate(([0], np.cumsum(longest)))
    path = np.repeat(leading[starts], longest)
    # The longest pointers all lead to the stop, so steps beyond them need no more bits.
    offset = np.minimum(np.arange(bounds[-1]) - np.repeat(bounds[:-1], longest), (1 << len(skips)) - 1)
    for power, skip in enumerate(skips):
        path = np.where(offset >> power & 1, skip[path], path)
    return path, bounds


def repair(conversations: list[tuple[list[str], list[str]]]) -> list[dict]:
    """Faults, cost, audit and repaired turns of each conversation, given as its roles and texts in order."""
    sizes = np.array([len(roles) for roles, _ in conversations], np.int64)
    places = int(sizes.sum()) + len(sizes)
    after, stay, is_end = np.full((places, 4), -1), np.zeros(places, np.int64), np.zeros(places, bool)
    is_end[np.cumsum(sizes + 1) - 1] = True
    faults, at = [], 0
    for roles, texts in conversations:
        faults.append(find_faults(roles, texts))
        for role, fault in zip(roles, faults[-1]):
            after[at] = AFTER.get(role[:1], (-1,) * 4)
            stay[at] = NEVER if fault in ("blank", "duplicate") else UNFINISHED if fault else 0
            at += 1
        at += 1
    cost = _cheapest_ends(sizes, after, stay)
    node, edit, to = _cheapest_edits(cost, after, stay, is_end)
    starts = np.cumsum(sizes + 1) - sizes - 1
    path, bounds = least_paths(node, edit, to, places * 4, starts * 4, 3 * sizes + 3)
    out = []
    for i, (roles, texts) in enumerate(conversations):
        steps = path[bounds[i] : bounds[i + 1]]
        steps = steps[steps < len(edit)]
        turns, row = [], 0
        for kind, state in zip(edit[steps].tolist(), (to[steps] % 4).tolist()):
            if kind == INSERT:
                turns.append((TURN_OF[state], ""))
                continue
            if kind != DELETE:
                turns.append((roles[row] if kind == KEEP else TURN_OF[state], texts[row]))
            row += 1
        pairs = (a[:1] + b[:1] for a, b in zip(roles, roles[1:]))
        out.append(
            {
                **{fault: faults[i].count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(pair not in GOOD_PAIRS for pair in pairs),
                "cost": int(cost[starts[i], 0]),
                "audit": INITIALS[edit[steps]].tobytes().decode(),
                "turns": turns,
            }
        )
    return out


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in slices of about ``SLICE_TURNS`` turns, or one longer conversation."""
    start = held = 0
    for row, size in enumerate(pa.compute.list_value_length(batch.column("lines")).to_pylist()):
        if held and held + size > SLICE_TURNS:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            lines = part.column("lines").to_pylist()
            fixed = repair([([x["role"] for x in held], [x["text"] for x in held]) for held in lines])
            rendered = ["\n".join(f"{role}:{text}" for role, text in f["turns"]) for f in fixed]
            columns = {
                "conversation": part.column("conversation"),
                "gaps": part.column("gaps"),
                **{name: pa.array([f[name] for f in fixed], pa.int64()) for name in COUNTS},
                "audit": pa.array([f["audit"] for f in fixed], pa.string()),
                "repaired": pa.array(rendered, pa.string()),
                "repaired_sha256": pa.array([hashlib.sha256(r.encode()).hexdigest() for r in rendered], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and audit, and the repaired turns as text.

    Turns are put in order by number (NULL first), equal numbers by role and text;
    a repeated row is a duplicate turn. A NULL role or text counts as empty, turns
    without a conversation as one conversation, and other columns are ignored.
    ``conversations`` may list conversations that have no turns: they get zeros and
    empty texts. A conversation is read whole by one task, as its repaired text is one value.
    """
    line = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(conversation).alias("conversation"), line.alias("line"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).alias("conversation")), allowMissingColumns=True)
    numbers = F.transform("lines", lambda x: x["turn"])
    known = F.array_distinct(F.filter(numbers, lambda n: n.isNotNull()))
    gaps = F.array_max(known) - F.array_min(known) + 1 - F.size(known)
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("line")).alias("lines")).select(
        "conversation", "lines", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps")
    )
    kind = whole.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", *COUNTS))
    schema = f"conversation {kind}, {counts}, audit string, repaired string, repaired_sha256 string"
    return whole.mapInArrow(_repair_batches, schema).withColumnRenamed("conversation", conversation)
