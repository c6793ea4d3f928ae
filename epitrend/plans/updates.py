"""Stored tables updated in place from delivered lines: location-day snapshots, quarantine, monthly totals.

The pure merge rules live in :mod:`epitrend.plans.ingest`; here they are applied
to stored, partitioned tables so that an update reads and rewrites only the
day, landing-day or month partitions its lines touch. Every update is
idempotent: re-running it with the same lines leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.functions.timestamps import parse_update_time
from epitrend.plans.ingest import (
    PAYLOAD,
    line_candidates,
    parsed_lines,
    pick_winners,
    rejected_lines,
    target_candidates,
    world_monthly_totals,
)
from epitrend.schema import CONFIRMED, COUNTRY, DATE, DEATHS, LAST_UPDATE, PROVINCE, RECOVERED
from epitrend.sources.store import materialise, read_or_empty, replace_partitions, stage_once


# Stored location-day table: one row per key, partitioned by ObservationDate.
LOCATION_DAY_SCHEMA = T.StructType(
    [
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(PROVINCE, T.StringType()),
        T.StructField(LAST_UPDATE, T.StringType()),
        T.StructField(CONFIRMED, T.IntegerType()),
        T.StructField(DEATHS, T.IntegerType()),
        T.StructField(RECOVERED, T.IntegerType()),
        T.StructField("FromUpdate", T.BooleanType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("SNo", T.LongType()),
        T.StructField(DATE, T.DateType()),
    ]
)

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("totCumCases", T.LongType()),
        T.StructField("totCumDeaths", T.LongType()),
        T.StructField("Month", T.StringType()),
    ]
)


def _stored_candidates(stored: DataFrame) -> DataFrame:
    """Rows of the stored location-day table, competing as they were first merged."""
    from_line = F.col("FromUpdate")
    return stored.select(
        DATE,
        COUNTRY,
        PROVINCE,
        F.when(from_line, 1).otherwise(0).alias("src"),
        F.when(from_line, F.col("landed_at")).otherwise(parse_update_time(LAST_UPDATE)).alias("o1"),
        F.when(from_line, F.col("line_no")).otherwise(F.col("SNo")).alias("o2"),
        *PAYLOAD,
        "file_name",
        "landed_at",
    )


def _stored_shape(winners: DataFrame) -> DataFrame:
    return winners.select(
        COUNTRY,
        PROVINCE,
        *PAYLOAD,
        "FromUpdate",
        "file_name",
        "landed_at",
        F.when(F.col("FromUpdate"), F.col("_o2")).alias("line_no"),
        F.when(~F.col("FromUpdate"), F.col("_o2")).alias("SNo"),
        DATE,
    )


def create_location_day_table(spark: SparkSession, target: DataFrame, path: str) -> None:
    """Store snapshots as a location-day table (one row per key), replacing what is there."""
    winners = pick_winners(target_candidates(target))
    _stored_shape(winners).write.mode("overwrite").partitionBy(DATE).parquet(path)


def read_location_day_table(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, LOCATION_DAY_SCHEMA)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("landed_day", T.DateType()),
    ]
)


def _stage(spark: SparkSession, df: DataFrame, staging_path: str | None, name: str) -> DataFrame:
    return stage_once(spark, df, f"{staging_path}/{name}") if staging_path else materialise(spark, df)


def upsert_quarantine(spark: SparkSession, path: str, rejected: DataFrame, staging_path: str | None = None) -> None:
    """Add rejected lines to the quarantine table, partitioned by landing day.

    Only the landing days of the new rows are read and rewritten, and a line
    already held (same file, landing time and line number) is kept once, so
    re-running with the same lines changes nothing.
    """
    fresh = rejected.withColumn("landed_day", F.to_date("landed_at"))
    days = fresh.select("landed_day").distinct()
    held = read_or_empty(spark, path, QUARANTINE_SCHEMA).join(F.broadcast(days), "landed_day", "left_semi")
    merged = held.unionByName(fresh).dropDuplicates(["file_name", "landed_at", "line_no"])
    staged = _stage(spark, merged.select(*QUARANTINE_SCHEMA.names), staging_path, "quarantine")
    replace_partitions(staged, path, ["landed_day"])


def upsert_daily_updates(
    spark: SparkSession,
    path: str,
    lines: DataFrame,
    quarantine_path: str | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Merge delivered lines into the stored location-day table in place.

    Only the day partitions the lines touch are read and rewritten; re-running
    with the same lines leaves the table unchanged. Malformed lines are added to
    the quarantine table at ``quarantine_path`` (partitioned by landing day).
    The lines are parsed once and kept for both outputs. Returns the touched
    days, already computed.

    With a ``staging_path`` of its own, an update that stopped halfway through
    replacing partitions loses nothing when it is repeated with the same lines.
    """
    parsed = parsed_lines(lines).persist()
    try:
        updates = line_candidates(parsed)
        touched = materialise(spark, updates.select(DATE).distinct())
        stored = read_location_day_table(spark, path)
        affected = stored.join(F.broadcast(touched), DATE, "left_semi")
        merged = _stored_shape(pick_winners(_stored_candidates(affected).unionByName(updates)))
        replace_partitions(_stage(spark, merged, staging_path, "location_days"), path, [DATE])
        if quarantine_path is not None:
            upsert_quarantine(spark, quarantine_path, rejected_lines(parsed), staging_path)
    finally:
        parsed.unpersist()
    return touched


def refresh_stored_monthly_totals(
    spark: SparkSession, location_day_path: str, monthly_path: str, lines: DataFrame
) -> DataFrame:
    """Merge lines into the location-day table, then rewrite only the months they touch.

    Months without lines keep their stored values, and the first refresh of an
    empty monthly table writes all months; the result equals a full
    recomputation. A re-run without new lines rewrites nothing.
    """
    touched = upsert_daily_updates(spark, location_day_path, lines)
    # Every day of every touched month (at most 31 per month): joining on the
    # partition column lets dynamic partition pruning read only those days.
    month_days = touched.select(
        F.explode(F.sequence(F.trunc(DATE, "month"), F.last_day(DATE))).alias(DATE)
    ).distinct()
    days = read_location_day_table(spark, location_day_path)
    if read_or_empty(spark, monthly_path, MONTHLY_SCHEMA).isEmpty():
        affected = days  # the first refresh fills every month
    else:
        affected = days.join(F.broadcast(month_days), DATE, "left_semi")
    fresh = world_monthly_totals(affected).select("totCumCases", "totCumDeaths", "Month")
    replace_partitions(materialise(spark, fresh), monthly_path, ["Month"])
    stored = read_or_empty(spark, monthly_path, MONTHLY_SCHEMA)
    return stored.select("Month", "totCumCases", "totCumDeaths").orderBy("Month")
