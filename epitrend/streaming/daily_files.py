"""Streaming ingest of delivered report lines.

The stream reads landed line batches (rows of file_name, line_no, line,
landed_at) from a landing folder. Each micro-batch is merged into stored,
day-partitioned tables with ``foreachBatch``: only the days a batch touches are
read and rewritten, and the merge is idempotent (a winner is picked by
landed_at and line number, a maximum by a maximum), so replaying a batch after
a failure or restart changes nothing. Merged rows are staged beside the query's
checkpoint under the batch's number, so a batch that stopped while partitions
were being replaced is finished from there. Together with the query's checkpoint this
gives each line exactly one effect, and the final state does not depend on how
the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epitrend.plans.ingest import landing_time, parsed_lines
from epitrend.plans.updates import read_location_day_table, upsert_daily_updates
from epitrend.schema import CONFIRMED, COUNTRY, DATE, DEATHS, LAST_UPDATE, LINES_SCHEMA, LOCATION, PROVINCE, RECOVERED
from epitrend.sources.store import materialise, read_or_empty, replace_partitions, stage_once


def read_landed_lines(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed line batches (Parquet files) from a landing folder."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def _staging(checkpoint_path: str, epoch_id: int) -> str:
    """Where a micro-batch stages its merged rows; a replay of the batch finds them there."""
    return f"{checkpoint_path}/staged/{epoch_id}"


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


def stream_daily_files(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest snapshot per (day, trimmed country, trimmed province) as lines land.

    Late files still replace older values because winners are chosen by
    landed_at, then line number, not by arrival. Malformed lines go to the
    quarantine table.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        staging = _staging(checkpoint_path, epoch_id)
        upsert_daily_updates(batch.sparkSession, table_path, batch, quarantine_path, staging)

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    return _run(writer, available_now)


def latest_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    """Current state of the location-day table written by :func:`stream_daily_files`."""
    stored = read_location_day_table(spark, table_path)
    return stored.select(
        DATE, COUNTRY, PROVINCE, LAST_UPDATE, CONFIRMED, DEATHS, RECOVERED, "file_name", landing_time()
    )


LOCATION_MAX_SCHEMA = T.StructType(
    [
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(PROVINCE, T.StringType()),
        T.StructField("MaxConfirmed", T.IntegerType()),
        T.StructField("MaxDeaths", T.IntegerType()),
        T.StructField(DATE, T.DateType()),
    ]
)

DAY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("TotalConfirmed", T.LongType()),
        T.StructField("TotalDeaths", T.LongType()),
        T.StructField("Locations", T.LongType()),
        T.StructField(DATE, T.DateType()),
    ]
)


def _location_maxima(lines: DataFrame) -> DataFrame:
    good = parsed_lines(lines).where(F.col("reason").isNull() & F.col(DATE).isNotNull())
    return good.groupBy(DATE, *LOCATION).agg(
        F.max(CONFIRMED).alias("MaxConfirmed"), F.max(DEATHS).alias("MaxDeaths")
    )


def _day_totals(maxima: DataFrame) -> DataFrame:
    return maxima.groupBy(DATE).agg(
        F.sum("MaxConfirmed").alias("TotalConfirmed"),
        F.sum("MaxDeaths").alias("TotalDeaths"),
        F.count(F.lit(1)).alias("Locations"),
    )


def stream_world_daily_totals(
    lines: DataFrame,
    location_path: str,
    totals_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """World totals per report day as lines land; late files update the days they report.

    Per batch: the batch's location-day maxima are merged (by maximum) into a
    day-partitioned table of location maxima, and the totals of the touched
    days are recomputed from it and replace those days in the totals table.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = materialise(spark, _location_maxima(batch))
        touched = fresh.select(DATE).distinct()
        stored = read_or_empty(spark, location_path, LOCATION_MAX_SCHEMA)
        affected = stored.join(F.broadcast(touched), DATE, "left_semi")
        merged = (
            affected.unionByName(fresh)
            .groupBy(DATE, *LOCATION)
            .agg(F.max("MaxConfirmed").alias("MaxConfirmed"), F.max("MaxDeaths").alias("MaxDeaths"))
            .select(*LOCATION, "MaxConfirmed", "MaxDeaths", DATE)
        )
        merged = stage_once(spark, merged, f"{_staging(checkpoint_path, epoch_id)}/location_maxima")
        replace_partitions(merged, location_path, [DATE])
        totals = _day_totals(merged).select("TotalConfirmed", "TotalDeaths", "Locations", DATE)
        replace_partitions(totals, totals_path, [DATE])

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    return _run(writer, available_now)


def world_daily_totals_state(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current per-day totals written by :func:`stream_world_daily_totals`."""
    stored = read_or_empty(spark, totals_path, DAY_TOTALS_SCHEMA)
    return stored.select(DATE, "TotalConfirmed", "TotalDeaths", "Locations")


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Well-formed dated lines with ``in_time``: whether the report day had begun when the line landed."""
    good = parsed_lines(lines).where(F.col("reason").isNull() & F.col(DATE).isNotNull())
    return good.withColumn("in_time", F.coalesce(F.col(DATE) <= F.to_date("landed_at"), F.lit(False)))


def stream_future_dated_lines(
    lines: DataFrame, future_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Store the lines that :func:`stream_closed_day_totals` leaves out because they are dated after their landing day."""
    ahead = _dated_lines(lines).where(~F.col("in_time")).select("file_name", "line_no", "landed_at", "line", DATE)
    writer = ahead.writeStream.format("parquet").option("path", future_path).option("checkpointLocation", checkpoint_path)
    return _run(writer, available_now)


def stream_closed_day_totals(
    lines: DataFrame,
    totals_path: str,
    checkpoint_path: str,
    lateness: str = "3 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each report day's world totals once, when the day is closed by a lateness limit.

    Event time is the report day. The watermark trails the latest day seen by
    ``lateness``; a location-day is final once the watermark passes the end of
    its day, and lines arriving for a closed day are dropped. In append mode a
    day's location maxima all leave the state store in the same micro-batch,
    so the batch sums them into that day's final totals.

    A line dated after its landing day would close days that are still being
    reported, so such lines take no part; :func:`stream_future_dated_lines`
    stores them.
    """
    good = _dated_lines(lines).where("in_time")
    # Event time: the report day's start as a UTC instant, so one-day windows
    # (aligned to UTC) hold exactly one report day whatever the session zone.
    day_start = F.timestamp_seconds(F.unix_date(F.col(DATE)).cast("bigint") * 86400)
    timed = good.withColumn("day_start", day_start).withWatermark("day_start", lateness)
    maxima = timed.groupBy(F.window("day_start", "1 day").alias("w"), *LOCATION).agg(
        F.max(CONFIRMED).alias("MaxConfirmed"), F.max(DEATHS).alias("MaxDeaths")
    )

    def emit(batch: DataFrame, epoch_id: int) -> None:
        day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
        closed = batch.select(day.alias(DATE), *LOCATION, "MaxConfirmed", "MaxDeaths")
        totals = _day_totals(closed).select("TotalConfirmed", "TotalDeaths", "Locations", DATE)
        replace_partitions(totals, totals_path, [DATE])

    writer = (
        maxima.writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint_path)
    )
    return _run(writer, available_now)
