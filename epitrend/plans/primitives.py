"""Each building block applied on its own to the whole observation table.

These are the smallest jobs: one operator over the stored snapshots (or one
extract), useful for checking an operator in isolation and as starting points
for new reports. Parameters are bound as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.functions.formatting import format_ratio
from epitrend.functions.numbers import cast_numeric, difference, floor_count, null_to_zero, safe_ratio
from epitrend.functions.periods import DAY_LABEL, ISO_MONTH, MONTH_LABEL, period_label
from epitrend.operators.aggregates import (
    grand_total,
    latest_by_key,
    peak_by_key,
    peak_by_period,
    ratio_of_peaks,
    sum_to_level,
)
from epitrend.operators.ordering import limit_rows, sort_rows, top_k
from epitrend.operators.relational import (
    cte_filter,
    derive_column,
    filter_equals,
    filter_not_null,
    filter_threshold,
    project_alias,
)
from epitrend.operators.windows import increments, with_previous
from epitrend.plans.world import world_monthly_totals
from epitrend.schema import (
    CONFIRMED,
    COUNTERS,
    COUNTRY,
    DATE,
    DEATHS,
    EXTRACT_FIELDS,
    EXTRACT_NUMBERS,
    LOCATION,
    OBSERVATION_COLUMNS,
    PROVINCE,
    RECOVERED,
    SNO,
)


def projected(obs: DataFrame) -> DataFrame:
    """Selected and renamed columns: Country, Province, Day, Cases."""
    return project_alias(obs, {COUNTRY: "Country", PROVINCE: "Province", DATE: "Day", CONFIRMED: "Cases"})


def with_active(obs: DataFrame) -> DataFrame:
    """All columns plus Active = Confirmed - Deaths - Recovered (NULL when any is NULL)."""
    active = difference(difference(F.col(CONFIRMED).cast("bigint"), DEATHS), RECOVERED)
    return derive_column(obs, "Active", active)


def one_country(obs: DataFrame, country: str = "Junbarnevesh") -> DataFrame:
    """Rows whose country is exactly the given name."""
    return filter_equals(obs, COUNTRY, country)


def high_fatality_rows(obs: DataFrame, min_ratio: float = 0.05) -> DataFrame:
    """Rows whose Deaths / Confirmed is strictly above the threshold."""
    return filter_threshold(obs, safe_ratio(DEATHS, CONFIRMED), min_ratio)


def dated_rows(obs: DataFrame) -> DataFrame:
    """Rows with an observation date."""
    return filter_not_null(obs, DATE)


def large_rows_of_country(obs: DataFrame, country: str = "Junbarnevesh", min_confirmed: int = 1000) -> DataFrame:
    """A named subquery (one country) filtered again (Confirmed above a threshold)."""
    return cte_filter(
        obs,
        lambda df: filter_equals(df, COUNTRY, country),
        lambda df: filter_threshold(df, F.col(CONFIRMED), min_confirmed),
    )


def location_counter_peaks(obs: DataFrame) -> DataFrame:
    """All-time largest value of each counter per exact location."""
    return peak_by_key(obs, LOCATION, COUNTERS)


def location_month_counter_peaks(obs: DataFrame) -> DataFrame:
    """Largest value of each counter per exact location and month (Period = the month's first day)."""
    return peak_by_period(obs, LOCATION, DATE, "month", COUNTERS)


def country_peak_sums(obs: DataFrame) -> DataFrame:
    """Location peaks summed per country."""
    return sum_to_level(peak_by_key(obs, LOCATION, COUNTERS), [COUNTRY], COUNTERS)


def world_peak_confirmed(obs: DataFrame) -> DataFrame:
    """One row: location peaks of Confirmed summed over the world."""
    return grand_total(peak_by_key(obs, LOCATION, [CONFIRMED]), CONFIRMED, "TotalConfirmed")


def location_latest_confirmed(obs: DataFrame) -> DataFrame:
    """Each location's largest Confirmed on its own latest date."""
    daily = peak_by_period(obs, LOCATION, DATE, "day", [CONFIRMED], period=DATE)
    return latest_by_key(daily, LOCATION, DATE, [CONFIRMED])


def country_peak_ratio(obs: DataFrame) -> DataFrame:
    """Largest Deaths over largest Confirmed per country, unordered."""
    return ratio_of_peaks(obs, [COUNTRY], DEATHS, CONFIRMED, "cfr")


def world_monthly_with_previous(obs: DataFrame) -> DataFrame:
    """Monthly world totals with each measure's next smaller value (0 when none)."""
    return with_previous(world_monthly_totals(obs), "Month", ["totCumCases", "totCumDeaths"])


def world_monthly_increments(obs: DataFrame) -> DataFrame:
    """Monthly world totals turned into increments over the next smaller value."""
    return increments(world_monthly_totals(obs), "Month", ["totCumCases", "totCumDeaths"])


def sorted_location_peaks(obs: DataFrame) -> DataFrame:
    """Location peaks sorted by country, then province, NULLs first."""
    return sort_rows(location_counter_peaks(obs), [COUNTRY, PROVINCE])


def top_locations(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k locations with the largest peak Confirmed; ties by country, then province."""
    return top_k(location_counter_peaks(obs), CONFIRMED, k, ties=[COUNTRY, PROVINCE])


def latest_rows(obs: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent snapshots: latest date first, then largest serial number."""
    return limit_rows(obs, n, [F.col(DATE).desc_nulls_last(), F.col(SNO).desc_nulls_last()])


def day_labels(obs: DataFrame) -> DataFrame:
    """Every observation date with its day, month and ISO month labels."""
    days = obs.where(F.col(DATE).isNotNull()).select(DATE).distinct()
    return days.select(
        DATE,
        period_label(DATE, DAY_LABEL).alias("Day"),
        period_label(DATE, MONTH_LABEL).alias("Month"),
        period_label(DATE, ISO_MONTH).alias("IsoMonth"),
    )


def floored_location_peaks(obs: DataFrame) -> DataFrame:
    """Location peak Confirmed through FLOOR, which only widens the type to bigint."""
    peaks = peak_by_key(obs, LOCATION, [CONFIRMED], ["MaxConfirmed"])
    return peaks.select(*LOCATION, floor_count("MaxConfirmed").alias("MaxConfirmed"))


def zero_filled(obs: DataFrame) -> DataFrame:
    """Snapshots with NULL counters shown as 0."""
    return obs.select(
        *[null_to_zero(c).alias(c) if c in COUNTERS else F.col(c) for c in OBSERVATION_COLUMNS]
    )


def extract_numbers(extracts: DataFrame) -> DataFrame:
    """Every number field of the extracts' lines: where it stands, its text, and that text as a double."""
    fields = extracts.unpivot(["extract", "line_no"], list(EXTRACT_FIELDS), "Field", "Text")
    numeric = [F.struct(F.lit(name), F.lit(field)) for name, held in EXTRACT_NUMBERS.items() for field in held]
    return fields.where(F.struct("extract", "Field").isin(numeric)).select(
        F.col("extract").alias("Extract"), F.col("line_no").alias("LineNo"), "Field", "Text", cast_numeric("Text").alias("Number")
    )


def world_monthly_ratio(obs: DataFrame) -> DataFrame:
    """Monthly world new cases and deaths (next-smaller steps) and their ratio as a double."""
    steps = world_monthly_increments(obs)
    return steps.select(
        "Month",
        F.col("new_totCumCases").alias("newCases"),
        F.col("new_totCumDeaths").alias("newDeaths"),
        safe_ratio("new_totCumDeaths", "new_totCumCases").alias("ratio"),
    )


def formatted_country_ratio(obs: DataFrame) -> DataFrame:
    """Country ratios of peaks as text with two decimals."""
    return country_peak_ratio(obs).select(COUNTRY, format_ratio("cfr").alias("cfr"))
