"""Dashboard queries over headerless report extracts.

Each function takes one extract's text fields (``_c0``.. ``_c3``), whether read
from CSV files with :func:`epitrend.sources.read_extract` or taken from the
stacked extract table with :func:`epitrend.sources.extract_lines`, and returns a
typed series. Parameters are bound as literals, never pasted into query text.
Numbers are read strictly (see :func:`epitrend.functions.read_double`) and
compared as numbers, never as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.functions.numbers import read_double, read_whole
from epitrend.operators.ordering import top_k
from epitrend.operators.relational import cte_filter, filter_equals, filter_not_null, filter_threshold


def country_cfr_trend(
    lines: DataFrame, country: str = "Junbarnevesh", chronological: bool = False
) -> DataFrame:
    """One country's monthly ratios from the country-month extract, a missing ratio shown as 0.

    Months sort as text, as the labels are written ('10-2020' before '2-2020'),
    or by calendar month when ``chronological``.
    """
    rows = filter_equals(lines, "_c0", country)
    typed = rows.select(
        F.col("_c1").alias("Month"), read_double(F.coalesce(F.col("_c2"), F.lit("0"))).alias("cfr")
    )
    if chronological:
        return typed.orderBy(F.try_to_date(F.col("Month"), "M-yyyy").asc_nulls_first(), "Month")
    return typed.orderBy(F.col("Month").asc_nulls_first())


def _months_above(lines: DataFrame, month: str, min_cfr: float) -> DataFrame:
    cfr = read_double("_c2")
    kept = filter_threshold(lines, cfr, min_cfr, pred=F.col("_c1") == F.lit(month))
    return kept.select(F.col("_c0").alias("Country"), cfr.alias("cfr"))


def month_cfr_ranking(lines: DataFrame, month: str = "8-2020", min_cfr: float = 0.01) -> DataFrame:
    """Countries whose ratio in one month is strictly above the threshold, highest first."""
    return _months_above(lines, month, min_cfr).orderBy(
        F.col("cfr").desc_nulls_last(), F.col("Country").asc_nulls_first()
    )


def country_cfr_lookup(
    lines: DataFrame, country: str = "Junbarnevesh", month: str = "5-2021", min_cfr: float = 0.01
) -> DataFrame:
    """One country's row of the month ranking; empty at or below the threshold."""
    return cte_filter(
        lines,
        lambda df: _months_above(df, month, min_cfr),
        lambda ranked: filter_equals(ranked, "Country", country),
    )


def deaths_leaderboard(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """The countries with the most deaths in the country-deaths extract; lines are not merged."""
    typed = lines.select(F.col("_c0").alias("Country"), read_whole("_c1").alias("Deaths"))
    return top_k(typed, "Deaths", n, ties=["Country"])


def cases_leaderboard(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """The countries with the most cases in the country-cases extract, a missing count as 0."""
    typed = lines.select(
        F.col("_c0").alias("CountryRegion"), read_whole(F.coalesce(F.col("_c1"), F.lit("0"))).alias("Cases")
    )
    return top_k(typed, "Cases", n, ties=["CountryRegion"])


def daily_new_cases_series(lines: DataFrame) -> DataFrame:
    """Every line of the daily new-cases extract, typed, largest first."""
    typed = lines.select(F.col("_c0").alias("Day"), read_whole("_c1").alias("NewCases"))
    return typed.orderBy(F.col("NewCases").desc_nulls_last())


def positive_cfr_countries(lines: DataFrame) -> DataFrame:
    """Countries whose ratio in the country-ratio extract is above 0; unreadable ratios drop out."""
    cfr = read_double("_c1")
    return filter_threshold(lines, cfr, 0.0).select(F.col("_c0").alias("Country"), cfr.alias("cfr"))


def world_cfr_series(lines: DataFrame) -> DataFrame:
    """The world monthly ratio as numbers, a missing ratio as 0, without the empty month."""
    rows = filter_not_null(lines, "_c0")
    return rows.select(
        F.col("_c0").alias("Date"), read_double(F.coalesce(F.col("_c3"), F.lit("0"))).alias("CFR")
    ).orderBy("Date")


def monthly_new_cases_series(lines: DataFrame) -> DataFrame:
    """Monthly world new cases as doubles, without the empty month; NULL stays NULL."""
    rows = filter_not_null(lines, "_c0")
    return rows.select(F.col("_c0").alias("Date"), read_double("_c1").alias("New_Cases"))


def monthly_cumulative_series(lines: DataFrame) -> DataFrame:
    """Monthly world cumulative cases as integers, without the empty month."""
    rows = filter_not_null(lines, "_c0")
    return rows.select(F.col("_c0").alias("Date"), read_whole("_c1").alias("Cumulative_Cases"))


def chart_series(
    lines: DataFrame,
    key: str = "_c0",
    value: str = "_c1",
    key_name: str = "Country",
    value_name: str = "Deaths",
) -> DataFrame:
    """One summed value per key, so repeated keys draw as one bar; unreadable values are skipped."""
    return lines.groupBy(F.col(key).alias(key_name)).agg(F.sum(read_whole(value)).alias(value_name))
