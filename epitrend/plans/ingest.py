"""Ingest of delivered daily report lines: typed load, quarantine, audit, merge and refresh.

Lines arrive as rows of (file_name, line_no, line, landed_at). Parsing and
validation are Spark expressions (see :mod:`epitrend.sources.lines`); merging
keeps, per location and day, the record that wins an ordering, computed as one
``max(struct(...))`` aggregate so a hot key is combined map-side and never
gathered into a single task. Applying these rules to stored tables in place is
:mod:`epitrend.plans.updates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.csvline import split_csv_fields
from epitrend.functions.periods import ISO_MONTH, period_label
from epitrend.functions.timestamps import parse_update_time
from epitrend.schema import (
    CONFIRMED,
    COUNTRY,
    DATE,
    DEATHS,
    LAST_UPDATE,
    LOCATION,
    OBSERVATION_COLUMNS,
    PROVINCE,
    RECOVERED,
)
from epitrend.sources.lines import is_data_line, parse_record, rejection_reason

KEY = (DATE, COUNTRY, PROVINCE)
PAYLOAD = (LAST_UPDATE, CONFIRMED, DEATHS, RECOVERED)


def landing_time(column: str = "landed_at") -> Column:
    """A landing time as shown in results: a session-zone timestamp with the same wall-clock value.

    Landing times are read without a zone, and dates are taken from them in that
    form; only results present them as ordinary timestamps.
    """
    return F.col(column).cast("timestamp").alias(column)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not a header, not empty) with ``reason`` and the eight typed columns."""
    data = lines.where(is_data_line())
    return parse_record(data, "line")


def ingest_observation_files(lines: DataFrame) -> DataFrame:
    """Every data line as one typed observation row; a malformed line gives NULL in all eight columns."""
    return parsed_lines(lines).select("file_name", "line_no", landing_time(), *OBSERVATION_COLUMNS)


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed data line per delivery, unchanged, with the reason it was rejected."""
    return rejected_lines(parsed_lines(lines)).select(
        "file_name", "line_no", landing_time(), "line", "reason"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines among already-parsed lines, with their reason, landing time kept zone-less."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "landed_at", "line", "reason")


def report_date(file_name: Column | str) -> Column:
    """The MM-DD-YYYY date before the first dot of the file name's last path part."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    last = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.try_to_date(F.substring_index(last, ".", 1), "MM-dd-yyyy")


def late_file_audit(lines: DataFrame) -> DataFrame:
    """One row per delivery: report day, landing delay, re-delivery flag, data and malformed lines.

    One aggregate per delivery counts data and malformed lines; the re-delivery
    flag is a window over the (few) deliveries of each file name.
    """
    data = is_data_line()
    bad = data & rejection_reason(split_csv_fields("line")).isNotNull()
    per_delivery = lines.groupBy("file_name", "landed_at").agg(
        F.count(F.when(data, 1)).alias("DataLines"), F.count(F.when(bad, 1)).alias("MalformedLines")
    )
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    day = report_date("file_name")
    return per_delivery.select(
        "file_name",
        landing_time(),
        day.alias("ReportDate"),
        F.datediff(F.to_date("landed_at"), day).cast("int").alias("DelayDays"),
        (F.col("landed_at") > first).alias("Redelivery"),
        "DataLines",
        "MalformedLines",
    )


def _trimmed_key() -> list[Column]:
    return [F.col(DATE), F.trim(F.col(COUNTRY)).alias(COUNTRY), F.trim(F.col(PROVINCE)).alias(PROVINCE)]


def update_candidates(lines: DataFrame) -> DataFrame:
    """Well-formed dated lines with a country, shaped for merging: key, order and payload."""
    return line_candidates(parsed_lines(lines))


def line_candidates(parsed: DataFrame) -> DataFrame:
    """Candidates for merging from already-parsed lines (see :func:`update_candidates`)."""
    good = parsed.where(
        F.col("reason").isNull() & F.col(DATE).isNotNull() & F.col(COUNTRY).isNotNull()
    )
    return good.select(
        *_trimmed_key(),
        F.lit(1).alias("src"),
        F.col("landed_at").alias("o1"),
        F.col("line_no").alias("o2"),
        *PAYLOAD,
        "file_name",
        "landed_at",
    )


def target_candidates(target: DataFrame) -> DataFrame:
    """Stored snapshots with a date and country, shaped for merging; latest LastUpdate, then SNo wins."""
    kept = target.where(F.col(DATE).isNotNull() & F.col(COUNTRY).isNotNull())
    return kept.select(
        *_trimmed_key(),
        F.lit(0).alias("src"),
        parse_update_time(LAST_UPDATE).alias("o1"),
        F.col("SNo").cast("bigint").alias("o2"),
        *PAYLOAD,
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )


def pick_counts(candidates: DataFrame) -> DataFrame:
    """Confirmed and Deaths of the rows that :func:`pick_winners` prefers, for reports that need no more.

    Most location days have a single record, so combining before the shuffle would
    sort, and on large tables spill, every row for nothing: records are dealt out
    first. They go by location and come out in order of location and day, so that
    changes from one day to the next need neither another shuffle nor another sort.
    Records with the same number are copies, so only unnumbered ones take along
    the text of their update time, which decides between them.
    """
    unnumbered = F.when(F.col("o2").isNull(), F.col(LAST_UPDATE)).alias("text")
    order_and_counts = ["src", "o1", "o2", "file_name", "text", CONFIRMED, DEATHS]
    dealt = candidates.withColumn("text", unnumbered).select(*KEY, *order_and_counts).repartition(*LOCATION)
    won = dealt.groupBy(*LOCATION, DATE).agg(F.max(F.struct(*order_and_counts)).alias("w"))
    return won.select(*KEY, f"w.{CONFIRMED}", f"w.{DEATHS}")


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One row per key: the largest (src, o1, o2, file_name), NULLs smallest; lines (src 1) beat stored rows."""
    order_and_payload = F.struct("src", "o1", "o2", "file_name", *PAYLOAD, "landed_at")
    won = candidates.groupBy(*KEY).agg(F.max(order_and_payload).alias("w"))
    return won.select(
        *KEY,
        *[F.col(f"w.{c}").alias(c) for c in PAYLOAD],
        (F.col("w.src") == 1).alias("FromUpdate"),
        F.col("w.file_name").alias("file_name"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.o2").alias("_o2"),
    )


def merge_parsed_lines(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """:func:`merge_daily_updates` for lines that were parsed before."""
    merged = pick_winners(target_candidates(target).unionByName(line_candidates(parsed)))
    return merged.select(*KEY, *PAYLOAD, "FromUpdate")


def merge_daily_updates(target: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert delivered lines into the snapshots by (date, trimmed country, trimmed province).

    A key with lines takes the line that landed last (then the largest line
    number); otherwise the stored row with the latest LastUpdate (then SNo).
    Malformed lines are ignored here; :func:`quarantine_malformed_lines` keeps them.
    """
    return merge_parsed_lines(target, parsed_lines(lines))


def world_monthly_totals(location_days: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month: location month peaks of Confirmed and Deaths summed over locations."""
    peaks = location_days.groupBy(period_label(DATE, ISO_MONTH).alias("Month"), COUNTRY, PROVINCE).agg(
        F.max(CONFIRMED).alias("c"), F.max(DEATHS).alias("d")
    )
    return (
        peaks.groupBy("Month")
        .agg(F.sum("c").alias("totCumCases"), F.sum("d").alias("totCumDeaths"))
        .orderBy("Month")
    )


def snapshot_monthly_totals(target: DataFrame) -> DataFrame:
    """World monthly totals of stored snapshots alone, the latest row of each location day counting."""
    return world_monthly_totals(pick_winners(target_candidates(target)))


def touched_monthly_totals(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """World monthly totals after merging parsed lines, for only the months that the lines touch."""
    month = F.trunc(DATE, "month")
    touched = line_candidates(parsed).select(month.alias("month")).distinct()
    # One row per month of the calendar, so small whatever the number of lines.
    affected = target.join(F.broadcast(touched), month == F.col("month"), "left_semi")
    return world_monthly_totals(merge_parsed_lines(affected, parsed))


def refresh_monthly_totals(target: DataFrame, lines: DataFrame) -> DataFrame:
    """World monthly totals of the merged snapshots; equal to a full recomputation."""
    return world_monthly_totals(merge_daily_updates(target, lines))
