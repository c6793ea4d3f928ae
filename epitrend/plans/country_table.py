"""The analysts' country table and the reports read from it.

Stored snapshots and delivered lines are merged per location and day, names are
unified, and each location's last count stands until it reports again. The
merged records are reduced to one row per country and reported day before
anything is filled in; that small table is stored once, and everything after it
costs as much as there are countries and calendar days, however large the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.numbers import middle, null_to_zero
from epitrend.plans.ingest import line_candidates, pick_counts, target_candidates
from epitrend.plans.naming import unify_names
from epitrend.schema import CONFIRMED, COUNTRY, DATE, DEATHS, LOCATION
from epitrend.sources.store import materialise

WEEK = 7


def country_history(target: DataFrame, parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per country and calendar day: standing totals and their change from the day before.

    ``parsed`` holds delivered lines as :func:`epitrend.plans.ingest.parsed_lines`
    gives them; malformed ones take no part. Of a location's records for a day the
    one that :func:`epitrend.plans.ingest.pick_winners` prefers counts, after names
    were unified over both inputs. A country starts on its first reported day and
    runs to the latest day of any country.
    """
    records = unify_names(target_candidates(target).unionByName(line_candidates(parsed)), aliases)
    won = pick_counts(records)
    earlier = Window.partitionBy(*LOCATION).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)

    def step(count: str) -> Column:
        """What a record adds to the location's standing count; nothing when it has no count."""
        return null_to_zero(F.col(count).cast("bigint") - null_to_zero(F.last(count, ignorenulls=True).over(earlier)))

    steps = won.select(COUNTRY, DATE, step(CONFIRMED).alias("more_cases"), step(DEATHS).alias("more_deaths"))
    daily = materialise(
        target.sparkSession,
        steps.groupBy(COUNTRY, DATE).agg(F.sum("more_cases").alias("more_cases"), F.sum("more_deaths").alias("more_deaths")),
    )
    latest = daily.agg(F.max(DATE)).scalar()
    by_day = Window.partitionBy(COUNTRY).orderBy(DATE)
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = daily.select(
        COUNTRY,
        F.col(DATE).alias("reported"),
        F.sum("more_cases").over(running).alias(CONFIRMED),
        F.sum("more_deaths").over(running).alias(DEATHS),
        "more_cases",
        "more_deaths",
        F.coalesce(F.date_sub(F.lead(DATE).over(by_day), 1), latest).alias("until"),
    )
    days = reported.withColumn(DATE, F.explode(F.sequence("reported", "until")))

    def new(steps: str) -> Column:
        return F.when(F.col(DATE) == F.col("reported"), F.col(steps)).otherwise(F.lit(0)).cast("bigint")

    return days.select(
        COUNTRY, DATE, CONFIRMED, DEATHS, new("more_cases").alias("NewCases"), new("more_deaths").alias("NewDeaths")
    )


def _ratio_above_zero(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is not above 0."""
    return F.when(den > 0, num.cast("double") / den)


def situation_report(history: DataFrame) -> DataFrame:
    """Latest totals, the last seven days and their change, per country and for the world (NULL country).

    The world's row comes from the same pass over the last two weeks. The
    reproduction number compares seven days with the seven that ended four days earlier.
    """
    latest = history.agg(F.max(DATE)).scalar()
    recent = history.where(F.col(DATE) >= F.date_sub(latest, 2 * WEEK)).withColumn("ago", F.datediff(latest, DATE))

    def total(count: str, days_ago: int) -> Column:
        return null_to_zero(F.sum(F.when(F.col("ago") == days_ago, F.col(count)))).cast("bigint")

    sums = recent.rollup(COUNTRY).agg(
        F.max(DATE).alias("ReportDate"),
        total(CONFIRMED, 0).alias(CONFIRMED),
        total(DEATHS, 0).alias(DEATHS),
        *[total(CONFIRMED, n).alias(f"c{n}") for n in (4, 7, 11, 14)],
        total(DEATHS, 7).alias("d7"),
    )
    new_cases = F.col(CONFIRMED) - F.col("c7")
    return sums.select(
        COUNTRY,
        "ReportDate",
        CONFIRMED,
        DEATHS,
        new_cases.alias("NewCases7"),
        (F.col(DEATHS) - F.col("d7")).alias("NewDeaths7"),
        (_ratio_above_zero(new_cases, F.col("c7") - F.col("c14")) - 1).alias("WeeklyChange"),
        _ratio_above_zero(new_cases, F.col("c4") - F.col("c11")).alias("Reproduction"),
        _ratio_above_zero(F.col(DEATHS), F.col(CONFIRMED)).alias("CFR"),
    )


def epidemic_waves(history: DataFrame, share: float = 0.25) -> DataFrame:
    """Each country's waves: runs of weeks whose smoothed level is at least ``share`` of its highest.

    A week's level is the median of the weekly cases from two weeks before to two
    weeks after, so one week of late or corrected reports neither starts nor splits a wave.
    """
    weekly = history.groupBy(COUNTRY, F.trunc(DATE, "week").alias("Week")).agg(
        F.sum("NewCases").alias("Cases"), F.sum("NewDeaths").alias("Deaths")
    )
    by_week = Window.partitionBy(COUNTRY).orderBy("Week")
    levels = weekly.withColumn("level", middle(F.collect_list("Cases").over(by_week.rowsBetween(-2, 2))))
    top = F.max("level").over(Window.partitionBy(COUNTRY))
    high = levels.withColumn("high", (F.col("level") > 0) & (F.col("level") >= share * top))
    # Weeks outside a wave counted so far: the same number for all weeks of one run.
    runs = high.withColumn("run", F.count_if(~F.col("high")).over(by_week)).where("high")
    waves = runs.groupBy(COUNTRY, "run").agg(
        F.min("Week").alias("StartWeek"),
        F.max("Week").alias("EndWeek"),
        F.min_by("Week", F.struct(-F.col("level"), F.col("Week"))).alias("PeakWeek"),
        F.sum("Cases").alias("Cases"),
        F.sum("Deaths").alias("Deaths"),
    )
    return waves.select(
        COUNTRY,
        F.row_number().over(Window.partitionBy(COUNTRY).orderBy("StartWeek")).alias("WaveNo"),
        "StartWeek",
        "EndWeek",
        "PeakWeek",
        "Cases",
        "Deaths",
        _ratio_above_zero(F.col("Deaths"), F.col("Cases")).alias("CFR"),
    )


def case_to_death_delay(history: DataFrame, longest: int = 30, fewest_days: int = 30) -> DataFrame:
    """How many days deaths trail cases per country, and its fatality ratio corrected for that delay.

    Weekly deaths are correlated with the weekly cases of 0 to ``longest`` days
    earlier; the delay with the largest coefficient wins, the shortest on ties.
    The sums behind a coefficient are whole numbers and therefore exact, so
    neither ties nor constant series depend on the order in which rows arrive.
    """
    by_day = Window.partitionBy(COUNTRY).orderBy(DATE)
    week = by_day.rowsBetween(1 - WEEK, 0)
    full = F.row_number().over(by_day) >= WEEK

    def weekly(new: str) -> Column:
        return F.sum(new).over(week).cast("decimal(18,0)")

    weeks = history.select(COUNTRY, DATE, full.alias("full"), weekly("NewCases").alias("x"), weekly("NewDeaths").alias("y"))
    ahead = F.collect_list("y").over(by_day.rowsBetween(0, longest))
    pairs = weeks.select(COUNTRY, DATE, "full", "x", ahead.alias("ahead")).where("full").select(
        COUNTRY, "x", F.posexplode("ahead").alias("delay", "y")
    )
    products = {"sx": F.col("x"), "sy": F.col("y")}
    products |= {"sxx": F.col("x") * F.col("x"), "syy": F.col("y") * F.col("y"), "sxy": F.col("x") * F.col("y")}
    sums = pairs.groupBy(COUNTRY, "delay").agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("n"),
        *[F.sum(value).alias(name) for name, value in products.items()],
    )

    def spread(a: str, b: str) -> Column:
        return F.col("n") * F.col(f"s{a}{b}") - F.col(f"s{a}") * F.col(f"s{b}")

    varied = sums.where((F.col("n") >= fewest_days) & (spread("x", "x") > 0) & (spread("y", "y") > 0))
    root = F.sqrt(spread("x", "x").cast("double")) * F.sqrt(spread("y", "y").cast("double"))
    fits = varied.select(COUNTRY, "delay", F.round(spread("x", "y").cast("double") / root, 6).alias("r"))
    best = fits.groupBy(COUNTRY).agg(F.max(F.struct("r", (-F.col("delay")).alias("early"))).alias("best"))
    chosen = best.select(
        F.col(COUNTRY).alias("of"), (-F.col("best.early")).alias("DelayDays"), F.col("best.r").alias("Correlation")
    )
    last = Window.partitionBy(COUNTRY)
    totals = history.select(
        COUNTRY,
        CONFIRMED,
        F.datediff(F.max(DATE).over(last), DATE).alias("ago"),
        F.max_by(DEATHS, DATE).over(last).alias("deaths_now"),
    ).where(F.col("ago") <= longest)
    return chosen.join(totals, (F.col("of") == F.col(COUNTRY)) & (F.col("ago") == F.col("DelayDays"))).select(
        COUNTRY, "DelayDays", "Correlation", _ratio_above_zero(F.col("deaths_now"), F.col(CONFIRMED)).alias("AdjustedCFR")
    )


def month_profiles(history: DataFrame) -> DataFrame:
    """Per country, the share of its new cases that fell in each month of the table, as an array.

    A month with more corrections than cases counts as 0; countries without any
    cases are left out.
    """
    month = F.trunc(DATE, "month")
    months = [r[0] for r in history.select(month.alias("m")).distinct().orderBy("m").collect()]
    counts = [F.greatest(null_to_zero(F.sum(F.when(month == F.lit(m), F.col("NewCases")))), F.lit(0)) for m in months]
    if not months:
        return history.select(COUNTRY, F.array().cast("array<double>").alias("profile")).limit(0)
    cases = history.groupBy(COUNTRY).agg(F.array(*counts).alias("cases"))
    total = reduce(lambda a, b: a + b, [F.get("cases", F.lit(i)) for i in range(len(months))])
    return cases.where(total > 0).select(COUNTRY, F.transform("cases", lambda c: c / total).alias("profile"))
