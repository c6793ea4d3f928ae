"""Country- and location-level reports: rankings, ratios and daily or monthly series.

Per-country series are built from one row per country and period (after two
partial + final aggregates), so windows partitioned by country hold at most one
row per day of the country's history, whatever share of the raw rows the
country has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.numbers import safe_ratio
from epitrend.functions.periods import ISO_MONTH, MONTH_LABEL, month_start, period_label
from epitrend.operators.aggregates import latest_by_key, peak_by_key, peak_by_period, ratio_of_peaks
from epitrend.operators.ordering import top_k
from epitrend.operators.windows import change_since_previous
from epitrend.plans.totals import country_peak_deaths
from epitrend.schema import CONFIRMED, COUNTRY, DATE, DEATHS, LOCATION, PROVINCE, RECOVERED


def top_countries_by_deaths(obs: DataFrame, n: int | None = 5, ordered: bool = True) -> DataFrame:
    """Countries by the sum of their locations' peak deaths, largest first; ties by name.

    With ``n=None`` and ``ordered=False`` every country is returned unsorted.
    """
    totals = country_peak_deaths(obs)
    return totals if n is None and not ordered else top_k(totals, "MaxDeaths", n, ties=[COUNTRY])


def top_countries_by_cases(obs: DataFrame, n: int | None = 20, ordered: bool = True) -> DataFrame:
    """Countries by confirmed cases on each country's own latest reporting day.

    Locations silent on that day do not count. A country without a dated row
    gets NULL and ranks last.
    """
    peaks = peak_by_period(obs, LOCATION, DATE, "day", [CONFIRMED], period=DATE)
    per_day = peaks.groupBy(COUNTRY, DATE).agg(F.sum(CONFIRMED).alias("Cases"))
    latest = latest_by_key(per_day, [COUNTRY], DATE, ["Cases"]).select(COUNTRY, "Cases")
    return latest if n is None and not ordered else top_k(latest, "Cases", n, ties=[COUNTRY])


def top_location_by_cases(obs: DataFrame, n: int | None = 1) -> DataFrame:
    """The locations with the highest peak Confirmed, labelled by country only (no country sum)."""
    peaks = peak_by_key(obs, LOCATION, [CONFIRMED], ["MaxConfirmed"])
    ranked = top_k(peaks, "MaxConfirmed", n, ties=[COUNTRY, PROVINCE])
    return ranked.select(COUNTRY, F.col("MaxConfirmed").cast("bigint").alias("MaxConfirmed"))


def cfr_by_country(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """Largest Deaths over largest Confirmed per country, highest first.

    The two maxima may come from different provinces and days; provinces are not
    summed, so this is not deaths over the country's total cases.
    """
    ratios = ratio_of_peaks(obs, [COUNTRY], DEATHS, CONFIRMED, "country_mortality_rate")
    if not ordered:
        return ratios
    return ratios.orderBy(F.col("country_mortality_rate").desc_nulls_last(), F.col(COUNTRY).asc_nulls_first())


def cfr_by_country_month(obs: DataFrame, chronological: bool = False, ordered: bool = True) -> DataFrame:
    """Cumulative case fatality ratio per country and calendar month, labelled 'M-yyyy'.

    Rows sort by country, then by the label as text ('1-2021' before '10-2020'),
    or by calendar month when ``chronological``.
    """
    ratios = ratio_of_peaks(
        obs.withColumn("MonthStart", month_start(DATE)), [COUNTRY, "MonthStart"], DEATHS, CONFIRMED,
        "country_mortality_rate",
    )
    labelled = ratios.withColumn("Month", period_label("MonthStart", MONTH_LABEL))
    if not ordered:
        return labelled.select(COUNTRY, "Month", "country_mortality_rate")
    second = "MonthStart" if chronological else "Month"
    return labelled.orderBy(F.col(COUNTRY).asc_nulls_first(), F.col(second).asc_nulls_first()).select(
        COUNTRY, "Month", "country_mortality_rate"
    )


def recovery_rate_by_country(obs: DataFrame) -> DataFrame:
    """Largest Recovered over largest Confirmed per country, highest first."""
    ratios = ratio_of_peaks(obs, [COUNTRY], RECOVERED, CONFIRMED, "recovery_rate")
    return ratios.orderBy(F.col("recovery_rate").desc_nulls_last(), F.col(COUNTRY).asc_nulls_first())


def location_peaks(obs: DataFrame) -> DataFrame:
    """Per exact location: counter peaks, first and last report date and stored rows."""
    return obs.groupBy(*LOCATION).agg(
        F.max(CONFIRMED).alias("MaxConfirmed"),
        F.max(DEATHS).alias("MaxDeaths"),
        F.max(RECOVERED).alias("MaxRecovered"),
        F.min(DATE).alias("FirstDate"),
        F.max(DATE).alias("LastDate"),
        F.count(F.lit(1)).alias("Rows"),
    )


def country_daily_totals(obs: DataFrame) -> DataFrame:
    """Per country and date: sums of each location's largest counters that day, and reporting locations."""
    peaks = peak_by_period(
        obs.where(F.col(DATE).isNotNull()), LOCATION, DATE, "day", [CONFIRMED, DEATHS, RECOVERED], period=DATE
    )
    return peaks.groupBy(COUNTRY, DATE).agg(
        F.sum(CONFIRMED).alias(CONFIRMED),
        F.sum(DEATHS).alias(DEATHS),
        F.sum(RECOVERED).alias(RECOVERED),
        F.count(F.lit(1)).alias("Locations"),
    )


def country_daily_new_cases(obs: DataFrame) -> DataFrame:
    """Daily change of a country's totals from its previous reported day; may be negative."""
    daily = country_daily_totals(obs)
    return daily.select(
        COUNTRY,
        DATE,
        CONFIRMED,
        change_since_previous(daily, [COUNTRY], DATE, CONFIRMED).alias("NewCases"),
        DEATHS,
        change_since_previous(daily, [COUNTRY], DATE, DEATHS).alias("NewDeaths"),
    )


def country_monthly_new_cases(obs: DataFrame) -> DataFrame:
    """Monthly new cases, new deaths and their ratio per country, in calendar order."""
    dated = obs.where(F.col(DATE).isNotNull())
    peaks = dated.groupBy(period_label(DATE, ISO_MONTH).alias("Month"), *LOCATION).agg(
        F.max(CONFIRMED).alias("c"), F.max(DEATHS).alias("d")
    )
    monthly = peaks.groupBy(COUNTRY, "Month").agg(F.sum("c").alias("CumCases"), F.sum("d").alias("CumDeaths"))
    with_new = monthly.select(
        COUNTRY,
        "Month",
        "CumCases",
        change_since_previous(monthly, [COUNTRY], "Month", "CumCases").alias("NewCases"),
        "CumDeaths",
        change_since_previous(monthly, [COUNTRY], "Month", "CumDeaths").alias("NewDeaths"),
    )
    cfr = F.when(
        (F.col("NewCases") > 0) & F.col("NewDeaths").isNotNull(), safe_ratio("NewDeaths", "NewCases")
    )
    return with_new.withColumn("CFR", cfr)


def country_rolling_average(obs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of a country's daily new cases over the last ``days`` calendar days.

    Days the country did not report are absent, not zero. The frame is a range
    over the day number, so gaps shrink the window instead of reaching further back.
    """
    new = country_daily_new_cases(obs).withColumn("_day", F.unix_date(DATE))
    w = Window.partitionBy(COUNTRY).orderBy("_day").rangeBetween(-(days - 1), 0)
    return new.select(
        COUNTRY,
        DATE,
        F.avg("NewCases").over(w).alias("AvgNewCases7"),
        F.count("NewCases").over(w).cast("int").alias("Days"),
    )


def country_milestones(obs: DataFrame) -> DataFrame:
    """Per country: first report, first case, first death and the day 1,000 cases were reached."""
    daily = country_daily_totals(obs)
    return daily.groupBy(COUNTRY).agg(
        F.min(DATE).alias("FirstReportDate"),
        F.min(F.when(F.col(CONFIRMED) > 0, F.col(DATE))).alias("FirstCaseDate"),
        F.min(F.when(F.col(DEATHS) > 0, F.col(DATE))).alias("FirstDeathDate"),
        F.min(F.when(F.col(CONFIRMED) >= 1000, F.col(DATE))).alias("Date1000"),
    )


def country_peak_day(obs: DataFrame) -> DataFrame:
    """Per country, the largest daily new cases and the earliest day it occurred.

    One aggregate: the maximum of (NewCases, -day) picks the largest value and,
    among equal values, the earliest date.
    """
    new = country_daily_new_cases(obs)
    best = F.max(F.struct(F.col("NewCases"), (-F.unix_date(DATE)).alias("neg_day"), F.col(DATE)))
    peak = new.groupBy(COUNTRY).agg(best.alias("b"))
    has = F.col("b.NewCases").isNotNull()
    return peak.select(
        COUNTRY, F.when(has, F.col(f"b.{DATE}")).alias("PeakDate"), F.col("b.NewCases").alias("PeakNewCases")
    )


def monthly_country_ranking(obs: DataFrame, top: int = 10) -> DataFrame:
    """For each month, the countries with the most new cases; tied ranks may give more than ``top`` rows."""
    monthly = country_monthly_new_cases(obs).where(F.col("NewCases").isNotNull())
    w = Window.partitionBy("Month").orderBy(F.col("NewCases").desc())
    ranked = monthly.select("Month", COUNTRY, "NewCases", F.rank().over(w).cast("int").alias("Rank"))
    return ranked.where(F.col("Rank") <= top)


def country_weekly_new_cases(obs: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per country (weeks start on Monday), in calendar order.

    Each location's largest count in the week is summed over the country's
    locations; the change is taken from the country's previous week present,
    the first week keeping its whole value. Weekly steps are steadier than daily
    ones when locations skip days.
    """
    dated = obs.where(F.col(DATE).isNotNull())
    week = F.to_date(F.date_trunc("week", F.col(DATE))).alias("WeekStart")
    peaks = dated.groupBy(week, *LOCATION).agg(F.max(CONFIRMED).alias("c"), F.max(DEATHS).alias("d"))
    weekly = peaks.groupBy(COUNTRY, "WeekStart").agg(F.sum("c").alias("CumCases"), F.sum("d").alias("CumDeaths"))
    return weekly.select(
        COUNTRY,
        "WeekStart",
        "CumCases",
        change_since_previous(weekly, [COUNTRY], "WeekStart", "CumCases").alias("NewCases"),
        "CumDeaths",
        change_since_previous(weekly, [COUNTRY], "WeekStart", "CumDeaths").alias("NewDeaths"),
    )


def country_recovery_trend(obs: DataFrame) -> DataFrame:
    """Monthly share of cumulative cases recovered per country, beside the monthly fatality ratio.

    Per country and 'yyyy-MM' month, each location's largest Recovered, Deaths
    and Confirmed in the month are summed over the country's locations;
    RecoveryRate and FatalityRate divide the recovered and death sums by the
    confirmed sum (NULL when it is 0 or NULL).
    """
    dated = obs.where(F.col(DATE).isNotNull())
    peaks = dated.groupBy(period_label(DATE, ISO_MONTH).alias("Month"), *LOCATION).agg(
        F.max(CONFIRMED).alias("c"), F.max(DEATHS).alias("d"), F.max(RECOVERED).alias("r")
    )
    monthly = peaks.groupBy(COUNTRY, "Month").agg(
        F.sum("c").alias("CumCases"), F.sum("d").alias("CumDeaths"), F.sum("r").alias("CumRecovered")
    )
    return monthly.select(
        COUNTRY,
        "Month",
        "CumCases",
        "CumRecovered",
        safe_ratio("CumRecovered", "CumCases").alias("RecoveryRate"),
        safe_ratio("CumDeaths", "CumCases").alias("FatalityRate"),
    )
