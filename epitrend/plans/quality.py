"""Data quality: corrections, conflicting snapshots, name variants, gaps, daily profiles, dedupe and cleaning.

All checks are aggregates over exact keys (NULL a value of its own). Where a
check needs distinct rows it groups twice, so both stages combine map-side and a
key holding a large share of the rows never reaches one task unreduced. Windows
run per location after one row per location-day remains. Only the version history
gathers records as they are, by location and day, a key that never holds more than one day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.names import clean_name
from epitrend.functions.numbers import middle
from epitrend.functions.timestamps import parse_update_time
from epitrend.operators.aggregates import peak_by_period
from epitrend.plans.naming import unify_names
from epitrend.schema import (
    CONFIRMED,
    COUNTERS,
    COUNTRY,
    DATE,
    DEATHS,
    LAST_UPDATE,
    LOCATION,
    OBSERVATION_COLUMNS,
    PROVINCE,
    RECOVERED,
    SNO,
)


def downward_corrections(obs: DataFrame) -> DataFrame:
    """Every fall of a cumulative counter against the location's previous day with a value.

    Per location, day and counter the day's largest value is compared with the
    same counter on the latest earlier day that has one. A reset to 0 is a fall.
    """
    peaks = peak_by_period(obs.where(F.col(DATE).isNotNull()), LOCATION, DATE, "day", COUNTERS, period=DATE)
    long = peaks.unpivot([*LOCATION, DATE], list(COUNTERS), "Measure", "Current").where(
        F.col("Current").isNotNull()
    )
    w = Window.partitionBy(*LOCATION, "Measure").orderBy(DATE)
    with_prev = long.select(
        *LOCATION,
        DATE,
        "Measure",
        F.lag(DATE).over(w).alias("PreviousDate"),
        F.lag("Current").over(w).alias("Previous"),
        "Current",
    )
    return with_prev.where(F.col("Current") < F.col("Previous")).select(
        *LOCATION, DATE, "Measure", "PreviousDate", "Previous", "Current"
    )


def conflicting_snapshots(obs: DataFrame) -> DataFrame:
    """Location-days stored more than once, with how many distinct count versions they carry."""
    day_key = [*LOCATION, DATE]
    versions = (
        obs.where(F.col(DATE).isNotNull())
        .groupBy(*day_key, *COUNTERS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = versions.groupBy(*day_key).agg(
        F.sum("n").alias("Rows"),
        F.count(F.lit(1)).alias("Versions"),
        F.min(CONFIRMED).alias("MinConfirmed"),
        F.max(CONFIRMED).alias("MaxConfirmed"),
    )
    return per_day.where(F.col("Rows") > 1).select(
        *day_key, "Rows", "Versions", (F.col("Versions") > 1).alias("Conflict"), "MinConfirmed", "MaxConfirmed"
    )


def country_name_variants(obs: DataFrame) -> DataFrame:
    """Country names published in several spellings that differ only in case, spaces or Unicode form.

    Spellings are counted first (a tiny result), so Unicode normalisation runs
    once per distinct spelling rather than once per row.
    """
    spellings = (
        obs.where(F.col(COUNTRY).isNotNull())
        .groupBy(F.col(COUNTRY).alias("Spelling"))
        .agg(F.count(F.lit(1)).alias("Rows"))
    )
    keyed = spellings.withColumn("NameKey", F.lower(clean_name("Spelling")))
    per_key = F.count(F.lit(1)).over(Window.partitionBy("NameKey"))
    return keyed.withColumn("_n", per_key).where(F.col("_n") >= 2).select("NameKey", "Spelling", "Rows")


def reporting_gaps(obs: DataFrame) -> DataFrame:
    """Per location: reporting span, days reported, days missing and the longest silence."""
    days = obs.where(F.col(DATE).isNotNull()).select(*LOCATION, DATE).distinct()
    w = Window.partitionBy(*LOCATION).orderBy(DATE)
    gaps = days.withColumn("gap", F.datediff(DATE, F.lag(DATE).over(w)) - 1)
    per_loc = gaps.groupBy(*LOCATION).agg(
        F.min(DATE).alias("FirstDate"),
        F.max(DATE).alias("LastDate"),
        F.count(F.lit(1)).alias("ReportedDays"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("LongestGap"),
    )
    missing = (F.datediff("LastDate", "FirstDate") + 1 - F.col("ReportedDays")).cast("bigint")
    return per_loc.select(
        *LOCATION, "FirstDate", "LastDate", "ReportedDays", missing.alias("MissingDays"), "LongestGap"
    )


def daily_quality_profile(obs: DataFrame) -> DataFrame:
    """Per snapshot day (NULL one group): rows, NULL counts, repeated rows, locations, unreadable updates."""
    distinct_rows = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    bad_update = parse_update_time(LAST_UPDATE).isNull()
    per_loc = distinct_rows.groupBy(DATE, *LOCATION).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(CONFIRMED).isNull(), F.col("n"))).alias("nc"),
        F.sum(F.when(F.col(DEATHS).isNull(), F.col("n"))).alias("nd"),
        F.sum(F.when(F.col(RECOVERED).isNull(), F.col("n"))).alias("nr"),
        F.sum(F.when(F.col(PROVINCE).isNull(), F.col("n"))).alias("np"),
        F.sum(F.when(bad_update, F.col("n"))).alias("bu"),
    )
    per_day = per_loc.groupBy(DATE).agg(
        F.sum("n").cast("bigint").alias("Rows"),
        F.sum("nc").alias("nc"),
        F.sum("nd").alias("nd"),
        F.sum("nr").alias("nr"),
        F.sum("np").alias("np"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("Locations"),
        F.sum("bu").alias("bu"),
    )
    zero = F.lit(0)
    return per_day.select(
        DATE,
        "Rows",
        F.coalesce("nc", zero).cast("bigint").alias("NullConfirmed"),
        F.coalesce("nd", zero).cast("bigint").alias("NullDeaths"),
        F.coalesce("nr", zero).cast("bigint").alias("NullRecovered"),
        F.coalesce("np", zero).cast("bigint").alias("NullProvince"),
        (F.col("Rows") - F.col("distinct_rows")).cast("bigint").alias("RepeatRows"),
        F.col("Locations").cast("bigint").alias("Locations"),
        F.coalesce("bu", zero).cast("bigint").alias("BadUpdate"),
    )


def dedupe_location_days(obs: DataFrame) -> DataFrame:
    """One snapshot per location and day: latest readable LastUpdate, then largest SNo.

    One aggregate of ``max(struct(update time, SNo, row))``: unreadable or NULL
    update times and NULL SNo sort lowest. Running it twice gives the same rows.
    """
    dated = obs.where(F.col(DATE).isNotNull())
    best = F.max(
        F.struct(
            parse_update_time(LAST_UPDATE).alias("_t"),
            F.col(SNO).alias("_s"),
            *[F.col(c) for c in OBSERVATION_COLUMNS if c not in LOCATION and c != DATE],
        )
    )
    won = dated.groupBy(DATE, *LOCATION).agg(best.alias("w"))
    return won.select(
        F.col(f"w.{SNO}").cast("bigint").alias(SNO),
        DATE,
        PROVINCE,
        COUNTRY,
        F.col(f"w.{LAST_UPDATE}").alias(LAST_UPDATE),
        *[F.col(f"w.{c}").alias(c) for c in COUNTERS],
    )


def clean_observations(obs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Unify names, parse update times and drop undated or unnamed rows.

    Names are made uniform by :func:`epitrend.plans.naming.unify_names`; update
    times are shown as session-zone timestamps. Cleaning cleaned rows changes nothing.
    """
    clean = unify_names(obs.where(F.col(DATE).isNotNull()), aliases)
    return clean.select(
        F.col(SNO).cast("bigint").alias(SNO),
        DATE,
        PROVINCE,
        COUNTRY,
        parse_update_time(LAST_UPDATE).cast("timestamp").alias(LAST_UPDATE),
        *COUNTERS,
    )


def location_reporting_lag(obs: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per location, how long after the snapshot day its records were last updated.

    The lag of a row is the time from the start of its ObservationDate to its
    LastUpdate, in hours; rows without a date or a readable update time are left
    out. Reports counts such rows, LateReports those later than ``late_hours``.
    """
    updated = parse_update_time(LAST_UPDATE)
    lag = (F.unix_timestamp(updated) - F.unix_timestamp(F.col(DATE).cast("timestamp_ntz"))) / 3600.0
    rows = obs.where(F.col(DATE).isNotNull()).select(*LOCATION, lag.alias("lag")).where(F.col("lag").isNotNull())
    return rows.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("Reports"),
        F.avg("lag").alias("AvgLagHours"),
        F.max("lag").alias("MaxLagHours"),
        F.count(F.when(F.col("lag") > late_hours, 1)).alias("LateReports"),
    )


def suspicious_jumps(obs: DataFrame, factor: float = 10.0, steps: int = 28) -> DataFrame:
    """Location days whose confirmed count leaps far beyond the location's usual daily step.

    A day's step is its largest Confirmed less the larger of the two before it,
    so the fall after an over-report does not make the next day look steep. The
    step is judged against the median of the ``steps`` steps before it and their
    median absolute deviation, both kept in an array no longer than that. A
    location has one row per reported day here, so its window never outgrows the calendar.
    """
    peaks = peak_by_period(obs.where(F.col(DATE).isNotNull()), LOCATION, DATE, "day", [CONFIRMED], period=DATE)
    by_day = Window.partitionBy(*LOCATION).orderBy(DATE)
    known = peaks.where(F.col(CONFIRMED).isNotNull())
    before = F.greatest(F.lag(CONFIRMED, 1).over(by_day), F.lag(CONFIRMED, 2).over(by_day))
    step = F.when(F.lag(CONFIRMED, 2).over(by_day).isNotNull(), F.col(CONFIRMED).cast("bigint") - before)
    stepped = known.select(*LOCATION, DATE, CONFIRMED, step.alias("Step"))
    judged = (
        stepped.withColumn("recent", F.collect_list("Step").over(by_day.rowsBetween(-steps, -1)))
        .where(F.size("recent") == steps)
        .withColumn("Usual", middle(F.col("recent")))
        .withColumn("Spread", middle(F.transform("recent", lambda s: F.abs(s - F.col("Usual")))))
        .drop("recent")
    )
    # Read backwards, the later days are a running frame, which costs one step a row. This window stands last: a
    # filter does not move below it, where it would work out the medians again and again.
    later = Window.partitionBy(*LOCATION).orderBy(F.col(DATE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    known_end = judged.withColumn("Reverted", F.coalesce(F.min(CONFIRMED).over(later) < F.col(CONFIRMED), F.lit(False)))
    limit = F.col("Usual") + factor * F.greatest(F.col("Spread"), F.lit(1.0))
    return known_end.where(F.col("Step") > limit).select(
        *LOCATION, DATE, CONFIRMED, "Step", "Usual", "Spread", "Reverted"
    )


def snapshot_history(obs: DataFrame) -> DataFrame:
    """Every version of each location day's counts with the time it was valid.

    Records of a location day follow each other by update time (unreadable ones
    share one earliest time), and of equal times the largest SNo counts. A record
    that repeats the counts before it starts no version. A version is valid until
    the next one starts; the current version has no end.

    Records are dealt out by location day once, and every later step finds those of
    a day together. Nothing is combined before that: most location days have a
    single record, and sorting every row for it would spill on large tables.
    Records with the same number are copies, so only unnumbered ones take along the
    text of their update time, which decides between them.
    """
    key = [DATE, *LOCATION]
    unnumbered = F.when(F.col(SNO).isNull(), F.col(LAST_UPDATE)).alias("text")
    published = obs.where(F.col(DATE).isNotNull()).select(
        *key, parse_update_time(LAST_UPDATE).alias("t"), SNO, unnumbered, *COUNTERS
    )
    record = F.max(F.struct(SNO, "text", *COUNTERS)).alias("r")
    records = published.repartition(*key).groupBy(*key, "t").agg(record)
    in_time = Window.partitionBy(*key).orderBy(F.col("t").asc_nulls_first())
    counts = F.struct(*[F.col(f"r.{c}").alias(c) for c in COUNTERS])
    versions = (
        records.select(*key, "t", counts.alias("v"))
        .withColumn("old", F.lag("v").over(in_time))
        .where(~F.col("v").eqNullSafe(F.col("old")))
    )
    return versions.select(
        *key,
        *[F.col(f"v.{c}").alias(c) for c in COUNTERS],
        F.col("t").cast("timestamp").alias("ValidFrom"),
        F.lead("t").over(in_time).cast("timestamp").alias("ValidTo"),
    )
