"""Grouping series by shape: k-means that runs until every series is settled and no group is empty.

Series stay in Spark. Only the group centres, a few short arrays, travel: each
round is one pass that puts every series with its nearest centre and averages
the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrend.sources.store import materialise

# A series may be this much nearer (squared distance) to another centre than to its own.
TOLERANCE = 1e-7


def squared_distance(profile: Column | str, centre: list[float]) -> Column:
    """Squared Euclidean distance of an array column to a fixed array."""
    there = F.array(*[F.lit(float(v)) for v in centre])
    gaps = F.zip_with(profile, there, lambda a, b: (a - b) * (a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def _nearest(centres: list[list[float]]) -> Column:
    """Distance and number of the nearest centre, the smaller number on ties."""
    near = [F.struct(squared_distance("profile", c).alias("d"), F.lit(g).alias("g")) for g, c in enumerate(centres)]
    return F.array_min(F.array(*near).cast("array<struct<d: double, g: int>>"))


def _farthest(profiles: DataFrame, centres: list[list[float]], key: str) -> tuple[float, list[float]]:
    """Distance and profile of the series farthest from its nearest centre."""
    far = profiles.select(_nearest(centres)["d"].alias("d"), key, "profile").orderBy(F.col("d").desc(), key).first()
    return far["d"], far["profile"]


def _own_distance(assigned: list[list[float]], centres: list[list[float]]) -> Column:
    """Distance to the centre of the group that is nearest by the ``assigned`` centres."""
    return F.get(F.array(*[squared_distance("profile", c) for c in centres]), _nearest(assigned)["g"])


def _regroup(
    profiles: DataFrame, assigned: list[list[float]], centres: list[list[float]]
) -> tuple[float, dict[int, list[float]]]:
    """How much nearer any series is to another centre than to its own, and the means after all went to the nearest.

    Groups that no series is nearest to have no mean.
    """
    near = profiles.select("profile", _nearest(centres).alias("near"), _own_distance(assigned, centres).alias("own"))
    rows = (
        near.select((F.col("own") - F.col("near.d")).alias("gain"), "near.g", F.posexplode("profile").alias("at", "v"))
        .groupBy("g", "at")
        .agg(F.avg("v").alias("v"), F.max("gain").alias("gain"))
        .collect()
    )
    means: dict[int, list[float]] = {}
    for row in sorted(rows, key=lambda r: (r["g"], r["at"])):
        means.setdefault(row["g"], []).append(row["v"])
    return max(row["gain"] for row in rows), means


def group_profiles(profiles: DataFrame, key: str, groups: int = 5) -> DataFrame:
    """Each series' group (``CurveGroup``) and ``Distance`` to the group's mean.

    ``profiles`` has a ``key`` and an array of numbers, ``profile``, of one
    length. There are ``groups`` groups, or one per distinct profile if those are
    fewer. The first centres are series far apart; a group that loses all its
    series starts again from the one farthest from its centre. Each round lowers
    the total distance, so the rounds end.
    """
    profiles = materialise(profiles.sparkSession, profiles)
    first = profiles.orderBy(key).first()
    if first is None:
        return profiles.select(key, F.lit(0).alias("CurveGroup"), F.lit(0.0).alias("Distance"))
    centres = [first["profile"]]
    while len(centres) < groups:
        distance, profile = _farthest(profiles, centres, key)
        if distance == 0:
            break
        centres.append(profile)
    assigned, settled = centres, False
    while not settled:
        gain, means = _regroup(profiles, assigned, centres)
        # Centres that are single series, first or restarted ones, are not yet the means of their groups.
        settled = gain <= TOLERANCE and assigned is not centres
        if not settled:
            lost = [g for g in range(len(centres)) if g not in means]
            for g in lost:
                means[g] = _farthest(profiles, list(means.values()), key)[1]
            moved = [means[g] for g in range(len(centres))]
            assigned, centres = moved if lost else centres, moved
    return profiles.select(
        key, _nearest(assigned)["g"].alias("CurveGroup"), F.sqrt(_own_distance(assigned, centres)).alias("Distance")
    )
