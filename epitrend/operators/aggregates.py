"""Aggregation building blocks over cumulative snapshots.

Counts are running totals per location, so the building blocks take a maximum
per location (and period) first and only then sum up to a coarser level. Every
block is a plain ``groupBy``: Spark combines map-side before the shuffle, so a
location or country holding a large share of the rows is reduced to one row per
task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrend.functions.numbers import safe_ratio
from epitrend.functions.periods import month_start


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def peak_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], aliases: Sequence[str] | None = None
) -> DataFrame:
    """All-time largest non-NULL value of each measure per key."""
    measures = _names(measures)
    aliases = list(aliases) if aliases else measures
    return df.groupBy(*_names(keys)).agg(*[F.max(m).alias(a) for m, a in zip(measures, aliases)])


def period_key(date: str, grain: str) -> Column:
    """The period a date falls in: the date itself for 'day', its month's first day for 'month'."""
    if grain == "day":
        return F.col(date)
    if grain == "month":
        return month_start(date)
    raise ValueError(f"unknown grain {grain!r}")


def peak_by_period(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    grain: str,
    measures: Sequence[str],
    period: str = "Period",
) -> DataFrame:
    """Largest value of each measure per key and day or month; absorbs repeated snapshots."""
    measures = _names(measures)
    return df.groupBy(period_key(date, grain).alias(period), *_names(keys)).agg(
        *[F.max(m).alias(m) for m in measures]
    )


def sum_to_level(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], aliases: Sequence[str] | None = None
) -> DataFrame:
    """Sum location peaks per coarser key, skipping NULLs; NULL when all are NULL."""
    measures = _names(measures)
    aliases = list(aliases) if aliases else measures
    return df.groupBy(*_names(keys)).agg(*[F.sum(m).alias(a) for m, a in zip(measures, aliases)])


def grand_total(df: DataFrame, measure: str, alias: str) -> DataFrame:
    """One-row sum of a measure; NULL when every value is NULL or the input is empty."""
    return df.agg(F.sum(measure).cast("bigint").alias(alias))


def latest_by_key(df: DataFrame, keys: Sequence[str], date: str, values: Sequence[str]) -> DataFrame:
    """Each key's values on its own latest non-NULL date; NULL when it has no dated row.

    Written as ``max_by`` so it is a partial aggregate: no window, no sort, and a
    hot key is combined map-side.
    """
    values = _names(values)
    return df.groupBy(*_names(keys)).agg(
        *[F.max_by(v, F.col(date)).alias(v) for v in values], F.max(date).alias(date)
    )


def ratio_of_peaks(df: DataFrame, keys: Sequence[str], num: str, den: str, alias: str) -> DataFrame:
    """MAX(num) / MAX(den) per group; the maxima may come from different rows.

    NULL when either maximum is NULL or the denominator is 0.
    """
    return df.groupBy(*_names(keys)).agg(safe_ratio(F.max(num), F.max(den)).alias(alias))
