"""Previous values and increments of cumulative series.

Two notions of "previous" exist. The world monthly and daily reports take the
next smaller value (ordered by the value itself, ties by period), so increments
never go negative; the per-country series take the previous period in calendar
order. Global (unpartitioned) windows run in a single task, so they are applied
only after the input was reduced to one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def previous_by_value(measure: str, period: str) -> Column:
    """The measure of the row just before when rows are sorted by the measure, then the period.

    NULLs sort first in both keys, so the first real period follows a NULL total.
    """
    w = Window.orderBy(F.col(measure).asc_nulls_first(), F.col(period).asc_nulls_first())
    return F.lag(measure).over(w)


def previous_value(measure: str, period: str, order: str = "value") -> Column:
    """The measure of the row just before: by value (ties by period) or by period ('time')."""
    if order == "value":
        return previous_by_value(measure, period)
    if order == "time":
        return F.lag(measure).over(Window.orderBy(F.col(period).asc_nulls_first()))
    raise ValueError(f"unknown order {order!r}")


def with_previous(df: DataFrame, period: str, measures: Sequence[str], order: str = "value") -> DataFrame:
    """Add ``prev_<measure>`` per measure, 0 when missing or NULL.

    ``order='value'`` sorts each measure's own window by that measure (ties by
    period); ``order='time'`` sorts by period.
    """
    out = df
    for m in _keys(measures):
        prev = previous_value(m, period, order)
        out = out.withColumn(f"prev_{m}", F.coalesce(prev, F.lit(0)).cast("bigint"))
    return out


def increments(df: DataFrame, period: str, measures: Sequence[str], order: str = "value") -> DataFrame:
    """Cumulative to new: ``m - IFNULL(previous, 0)``; a NULL total stays NULL."""
    out = with_previous(df, period, measures, order)
    for m in _keys(measures):
        out = out.withColumn(f"new_{m}", F.col(m) - F.col(f"prev_{m}")).drop(f"prev_{m}")
    return out


def change_since_previous(
    df: DataFrame, keys: Sequence[str] | str | None, period: str, measure: str
) -> Column:
    """``measure`` minus its value on the key's latest earlier period present.

    The first period keeps its whole value; NULL when either value is NULL.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(period).asc())
    prev_period = F.lag(period).over(w)
    return F.when(prev_period.isNull(), F.col(measure)).otherwise(
        F.col(measure) - F.lag(measure).over(w)
    )
