"""World-level series: monthly and daily totals, increments and case fatality ratios.

Each report first reduces the snapshots to one row per location and period
(a partial + final hash aggregate), sums them per period, and only then applies
the unpartitioned window that needs global order. After the first aggregate the
data holds one row per location-period; after the second, one row per day or
month, so the single-task window works on a few hundred rows at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.formatting import format_ratio
from epitrend.functions.numbers import null_to_zero, safe_ratio
from epitrend.functions.periods import DAY_LABEL, ISO_MONTH, MONTH_LABEL, period_label
from epitrend.operators.aggregates import peak_by_period
from epitrend.operators.ordering import top_k
from epitrend.operators.windows import change_since_previous, previous_value
from epitrend.schema import CONFIRMED, COUNTRY, DATE, DEATHS, LOCATION, PROVINCE, RECOVERED


def location_month_peaks(obs: DataFrame) -> DataFrame:
    """Largest Confirmed and Deaths per 'yyyy-MM' month and exact location (NULL a value).

    The maximum stands in for the end-of-month cumulative count, so a downward
    correction within the month is ignored.
    """
    return obs.groupBy(
        period_label(DATE, ISO_MONTH).alias("Month"), F.col(COUNTRY), F.col(PROVINCE)
    ).agg(F.max(CONFIRMED).alias("maxCases"), F.max(DEATHS).alias("maxDeaths"))


def world_monthly_totals(obs: DataFrame) -> DataFrame:
    """Location month peaks summed per month (NULL month one group), unordered."""
    return location_month_peaks(obs).groupBy("Month").agg(
        F.sum("maxCases").alias("totCumCases"), F.sum("maxDeaths").alias("totCumDeaths")
    )


def world_monthly_cumulative(obs: DataFrame) -> DataFrame:
    """Location month peaks summed per month (NULL month one group), ascending by month."""
    return world_monthly_totals(obs).orderBy(F.col("Month").asc_nulls_first())


def _with_previous_months(obs: DataFrame, order: str) -> DataFrame:
    totals = world_monthly_totals(obs)
    return totals.select(
        "Month",
        "totCumCases",
        null_to_zero(previous_value("totCumCases", "Month", order)).cast("bigint").alias("prevMonthCases"),
        "totCumDeaths",
        null_to_zero(previous_value("totCumDeaths", "Month", order)).cast("bigint").alias("prevMonthDeaths"),
    )


def world_monthly_previous(obs: DataFrame, order: str = "value") -> DataFrame:
    """Monthly world totals with each measure's previous value, 0 when missing.

    With ``order='value'`` "previous" is the next smaller value of that same
    measure (ties by month), each measure in its own window, so it is not the
    previous calendar month when a total falls; ``order='time'`` takes the
    previous calendar month.
    """
    return _with_previous_months(obs, order).orderBy(F.col("Month").asc_nulls_first())


def world_monthly_cfr(obs: DataFrame, ordered: bool = True, order: str = "value") -> DataFrame:
    """New cases, new deaths and their ratio per month, the ratio as two-decimal text.

    New values are steps from the previous value as in :func:`world_monthly_previous`.
    """
    prev = _with_previous_months(obs, order)
    new_cases = F.col("totCumCases") - F.col("prevMonthCases")
    new_deaths = F.col("totCumDeaths") - F.col("prevMonthDeaths")
    out = prev.select("Month", new_cases.alias("newCases"), new_deaths.alias("newDeaths")).select(
        "Month",
        "newCases",
        "newDeaths",
        format_ratio(safe_ratio("newDeaths", "newCases")).alias("CFR"),
    )
    return out.orderBy(F.col("Month").asc_nulls_first()) if ordered else out


def _monthly_confirmed(obs: DataFrame) -> DataFrame:
    """Per calendar month (NULL one group): location month peaks of Confirmed summed."""
    peaks = peak_by_period(obs, LOCATION, DATE, "month", [CONFIRMED], period="MonthStart")
    return peaks.groupBy("MonthStart").agg(F.sum(CONFIRMED).alias("CumulativeMonthlyCases"))


def monthly_total_cases(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """World cumulative confirmed per 'M-yyyy' month, ascending by value, ties by calendar month."""
    monthly = _monthly_confirmed(obs)
    if ordered:
        monthly = monthly.orderBy(
            F.col("CumulativeMonthlyCases").asc_nulls_first(), F.col("MonthStart").asc_nulls_first()
        )
    return monthly.select(period_label("MonthStart", MONTH_LABEL).alias("Month"), "CumulativeMonthlyCases")


def monthly_new_cases(obs: DataFrame, order: str = "value", ordered: bool = True) -> DataFrame:
    """World new cases per month.

    ``order='value'``: the step from the next smaller monthly total (never negative,
    and the steps add up to the largest total). ``order='time'``: the change from
    the previous calendar month, which falls when locations stop reporting.
    """
    monthly = _monthly_confirmed(obs)
    cum = F.col("CumulativeMonthlyCases")
    new = cum - null_to_zero(previous_value("CumulativeMonthlyCases", "MonthStart", order))
    ordering = (
        [cum.asc_nulls_first(), F.col("MonthStart").asc_nulls_first()]
        if order == "value"
        else [F.col("MonthStart").asc_nulls_first()]
    )
    stepped = monthly.select("MonthStart", cum, new.alias("NewCases"))
    if ordered:
        stepped = stepped.orderBy(*ordering)
    return stepped.select(period_label("MonthStart", MONTH_LABEL).alias("Month"), "NewCases")


def monthly_new_cases_chronological(obs: DataFrame) -> DataFrame:
    """World new cases per month as the change from the previous calendar month."""
    return monthly_new_cases(obs, order="time")


def world_daily_confirmed(obs: DataFrame, keep_null_dates: bool = True) -> DataFrame:
    """Per date: the sum over locations of each location's largest Confirmed that day."""
    src = obs if keep_null_dates else obs.where(F.col(DATE).isNotNull())
    peaks = peak_by_period(src, LOCATION, DATE, "day", [CONFIRMED], period=DATE)
    return peaks.groupBy(DATE).agg(F.sum(CONFIRMED).alias("TotalConfirmed"))


def top_days_by_new_cases(
    obs: DataFrame, n: int | None = 10, ordered: bool = True, order: str = "value"
) -> DataFrame:
    """Days with the largest world increase in confirmed cases.

    With ``order='value'`` the increase is the step from the next smaller daily
    world total (ties by date, NULLs first), so it is never negative;
    ``order='time'`` takes the change from the previous reported day. Ties in
    the result go to the earlier date.
    """
    daily = world_daily_confirmed(obs)
    new = F.col("TotalConfirmed") - null_to_zero(previous_value("TotalConfirmed", DATE, order))
    stepped = daily.select(DATE, new.alias("NewCases"))
    ranked = stepped if n is None and not ordered else top_k(stepped, "NewCases", n, ties=[DATE])
    return ranked.select(period_label(DATE, DAY_LABEL).alias("Day"), "NewCases")


def world_daily_new_cases(obs: DataFrame) -> DataFrame:
    """World confirmed total and its change from the previous reported day, in calendar order."""
    daily = world_daily_confirmed(obs, keep_null_dates=False)
    return daily.select(
        DATE, "TotalConfirmed", change_since_previous(daily, None, DATE, "TotalConfirmed").alias("NewCases")
    ).orderBy(DATE)


def world_daily_totals(obs: DataFrame) -> DataFrame:
    """Daily world cumulative counts, active cases, case fatality ratio and reporting locations."""
    peaks = peak_by_period(
        obs.where(F.col(DATE).isNotNull()), LOCATION, DATE, "day", [CONFIRMED, DEATHS, RECOVERED], period=DATE
    )
    daily = peaks.groupBy(DATE).agg(
        F.sum(CONFIRMED).alias("TotalConfirmed"),
        F.sum(DEATHS).alias("TotalDeaths"),
        F.sum(RECOVERED).alias("TotalRecovered"),
        F.count(F.lit(1)).alias("Locations"),
    )
    active = null_to_zero("TotalConfirmed") - null_to_zero("TotalDeaths") - null_to_zero("TotalRecovered")
    return daily.select(
        DATE,
        "TotalConfirmed",
        "TotalDeaths",
        "TotalRecovered",
        active.cast("bigint").alias("Active"),
        safe_ratio("TotalDeaths", "TotalConfirmed").alias("CFR"),
        "Locations",
    ).orderBy(DATE)


def worldwide_cases(obs: DataFrame) -> DataFrame:
    """World confirmed cases on the latest observation date, over the locations reporting that day.

    The latest date is a scalar subquery; Spark runs it first and the outer scan
    filters on its value, so only that day's rows reach the aggregate.
    """
    latest = obs.agg(F.max(DATE)).scalar()
    day = obs.where(F.col(DATE) == latest)
    peaks = day.groupBy(*LOCATION).agg(F.max(CONFIRMED).alias(CONFIRMED))
    return peaks.agg(F.sum(CONFIRMED).cast("bigint").alias("WorldwideCases"))


def world_daily_totals_carried(obs: DataFrame) -> DataFrame:
    """World totals for every calendar day, each location's last known counts carried forward.

    Rather than expanding locations x days, each location contributes only its
    changes: on a date where a counter is known, the step from its previous known
    value (its whole value the first time). The carried world total of a day is
    the running sum of all steps up to that day, and days without any report
    repeat the totals of the last one with reports. So one pass over the rows
    serves both counters, and the one global window runs over one row per day.
    """
    dated = obs.where(F.col(DATE).isNotNull())
    peaks = peak_by_period(dated, LOCATION, DATE, "day", [CONFIRMED, DEATHS], period=DATE)
    earlier = Window.partitionBy(*LOCATION).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    steps = peaks.select(
        DATE, *[(F.col(m) - null_to_zero(F.last(m, ignorenulls=True).over(earlier))).alias(m) for m in (CONFIRMED, DEATHS)]
    )
    daily = steps.groupBy(DATE).agg(
        F.sum(CONFIRMED).alias(CONFIRMED), F.sum(DEATHS).alias(DEATHS), F.count(F.lit(1)).alias("Reporting")
    )
    by_day = Window.orderBy(DATE)
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = daily.select(
        F.col(DATE).alias("reported"),
        null_to_zero(F.sum(CONFIRMED).over(running)).cast("bigint").alias("CarriedConfirmed"),
        null_to_zero(F.sum(DEATHS).over(running)).cast("bigint").alias("CarriedDeaths"),
        "Reporting",
        F.coalesce(F.date_sub(F.lead(DATE).over(by_day), 1), DATE).alias("until"),
    )
    return reported.select("*", F.explode(F.sequence("reported", "until")).alias(DATE)).select(
        DATE,
        "CarriedConfirmed",
        "CarriedDeaths",
        F.when(F.col(DATE) == F.col("reported"), F.col("Reporting")).otherwise(0).cast("bigint").alias("Reporting"),
    ).orderBy(DATE)
