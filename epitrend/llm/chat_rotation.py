"""Rendering a dialogue once from each speaker's side, as training text for chat models.

In a speaker's own rendering that speaker is the assistant, every other one is a
user under their name, and the masks mark what the assistant says, which is what
a model should learn from. System turns set the scene in all renderings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)

PART_TURNS = 1000
SYSTEM = "system"
END = "<|end|>\n"


def harmless(text: str | None) -> str:
    """The text with a space inside its own control marks, so that it can neither end its turn nor begin another."""
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The turns' text from the speaker's side, and start and end of what the speaker says.

    Spans count characters, include the end mark, which a model must learn to
    give, and have exclusive ends.
    """
    parts, masks, size = [], [], 0
    for turn in turns:
        role, text = turn["role"], harmless(turn["text"])
        if role == speaker:
            header = "<|assistant|>\n"
            masks.append({"start": size + len(header), "end": size + len(header) + len(text) + len(END)})
        elif role == SYSTEM:
            header = "<|system|>\n"
        else:
            header = "<|user|>\n" if role is None else f"<|user name={harmless(role)}|>\n"
        parts.append(header + text + END)
        size += len(parts[-1])
    return "".join(parts), masks


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation, speaker and part: the rendered ``text`` and its ``masks``.

    Turns are put in order by number, equal numbers by role and text, and repeated
    rows are repeated turns. Conversations come in parts of ``PART_TURNS`` turn
    numbers, which joined in order are the whole dialogue, so a very long one is
    spread over many tasks. Speakers are all roles but ``SYSTEM``; a conversation
    without any has no rendering. Control marks inside texts and names are made
    harmless. A NULL role is an unnamed user, a NULL text is
    empty, a NULL turn number comes first, and a turn without a conversation is a
    conversation of its own.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.when(F.col(conversation).isNull(), F.monotonically_increasing_id()).alias("lone"),
        F.coalesce(F.floor(F.col(turn) / PART_TURNS), F.lit(0)).cast("long").alias("part"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("line"),
    )
    parts = rows.groupBy("conversation", "lone", "part").agg(
        F.sort_array(F.collect_list("line")).alias("lines"), F.collect_set("line.role").alias("here")
    )
    short = F.col("part") == 0
    # Speakers of a conversation in several parts may be silent in some of them.
    others = (
        rows.where(~short)
        .select("conversation")
        .distinct()
        .join(rows.select("conversation", "line.role"), "conversation")
        .groupBy("conversation")
        .agg(F.collect_set("role").alias("everywhere"))
    )
    sided = parts.join(others, "conversation", "left").select(
        "conversation",
        "part",
        F.transform("lines", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("lines"),
        F.explode(F.array_remove(F.coalesce("everywhere", "here"), SYSTEM)).alias("speaker"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                sides = [render(lines, who) for lines, who in zip(*(rows.column(c).to_pylist() for c in ("lines", "speaker")))]
                columns = [
                    *(rows.column(c) for c in ("conversation", "speaker", "part")),
                    pa.array([text for text, _ in sides], pa.string()),
                    pa.array([masks for _, masks in sides], span),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["conversation", "speaker", "part", "text", "masks"])

    kind = sided.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, speaker string, part long, text string, masks array<struct<start: long, end: long>>"
    return sided.mapInArrow(run, schema).withColumnRenamed("conversation", conversation)
