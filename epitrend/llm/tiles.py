"""Comparing all members of a group in pairs of bounded tiles.

A group is dealt into tiles of at most about ``size`` members, and every pair of
tiles becomes a task's work of its own, so that a group that fills much of a
table is spread out. A task never returns the pairs it finds, only how many
links each member has and enough of them to connect what is linked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.workers import ship_with_tasks

ship_with_tasks(__name__)


def tile_pairs(members: DataFrame, group: str, node: str, size: int) -> DataFrame:
    """Each member once for every pair of tiles it takes part in, with ``group``, ``low``, ``high`` and its ``tile``."""
    tiles = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("tiles"))
    dealt = members.join(tiles, group).withColumn("tile", F.pmod(F.xxhash64(node), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    return dealt.select("*", other).select(
        *members.columns, "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the true cells of ``linked`` connect, at most one for each member.

    ``rows`` and ``columns`` number the members that the matrix compares; a member may stand on both sides.
    """
    labels = np.arange(int(max(rows.max(initial=-1), columns.max(initial=-1))) + 1)
    chosen: list[tuple[int, int]] = []

    def root(x: int) -> int:
        while labels[x] != x:
            labels[x] = labels[labels[x]]
            x = labels[x]
        return x

    for row, cells in zip(rows.tolist(), linked):
        found = columns[cells]
        # Most of a dense group already hangs on one root: look at each distinct label once.
        for column in found[np.unique(labels[found], return_index=True)[1]].tolist():
            a, b = root(row), root(column)
            if a != b:
                labels[max(a, b)] = min(a, b)
                chosen.append((row, column))
        labels[found] = root(row) if len(found) else labels[found]
    return chosen
