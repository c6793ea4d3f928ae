"""Writing and updating stored tables: partition upserts, monthly refresh and extract export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epitrend import jobs
from epitrend.plans import  ingest, quality, updates
from epitrend.schema import ALIASES_SCHEMA, LINES_SCHEMA, OBSERVATION_SCHEMA
from epitrend.sources.tables import read_observation_lines, read_observations
from tests.compare import rows_equal


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_equals_merge_and_is_idempotent(spark, sf001, workdir):
    obs = read_observations(spark, sf001)
    lines = read_observation_lines(spark, sf001)
    table = str(workdir / "location_days")
    updates.create_location_day_table(spark, obs, table)
    first, second = lines.where(F.col("landed_at") < "2021-04-15"), lines.where(F.col("landed_at") >= "2021-04-15")
    updates.upsert_daily_updates(spark, table, second, str(workdir / "quarantine"))
    updates.upsert_daily_updates(spark, table, first, str(workdir / "quarantine"))
    cols = ["ObservationDate", "CountryOrRegion", "ProvinceOrState", "LastUpdate", "Confirmed", "Deaths", "Recovered", "FromUpdate"]
    stored = updates.read_location_day_table(spark, table).select(*cols)
    expected = ingest.merge_daily_updates(obs, lines)
    ok, why = rows_equal(rows(stored), rows(expected))
    assert ok, why
    before = rows(stored)
    updates.upsert_daily_updates(spark, table, lines, str(workdir / "quarantine"))
    ok, why = rows_equal(rows(updates.read_location_day_table(spark, table).select(*cols)), before)
    assert ok, why
    quarantined = spark.read.parquet(str(workdir / "quarantine")).drop("landed_day")
    ok, why = rows_equal(rows(quarantined), rows(ingest.quarantine_malformed_lines(lines)))
    assert ok, why


def test_refresh_rewrites_only_touched_months(spark, sf001, workdir):
    obs = read_observations(spark, sf001)
    lines = read_observation_lines(spark, sf001)
    days, monthly = str(workdir / "days"), str(workdir / "monthly")
    updates.create_location_day_table(spark, obs, days)
    ingest.world_monthly_totals(updates.read_location_day_table(spark, days)).select(
        "totCumCases", "totCumDeaths", "Month"
    ).write.partitionBy("Month").parquet(monthly)
    untouched_before = rows(spark.read.parquet(monthly).where(F.col("Month") < "2021-02").orderBy("Month"))
    got = updates.refresh_stored_monthly_totals(spark, days, monthly, lines)
    ok, why = rows_equal(rows(got), rows(ingest.refresh_monthly_totals(obs, lines)))
    assert ok, why
    untouched_after = rows(spark.read.parquet(monthly).where(F.col("Month") < "2021-02").orderBy("Month"))
    assert untouched_after == untouched_before
    empty = lines.where(F.lit(False))
    again = updates.refresh_stored_monthly_totals(spark, days, monthly, empty)
    assert rows(again) == rows(got)


def test_ingest_rows_and_quarantine_partition_the_data_lines(spark, sf001):
    lines = read_observation_lines(spark, sf001)
    typed = ingest.ingest_observation_files(lines)
    data_lines = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).count()
    assert typed.count() == data_lines
    bad = ingest.quarantine_malformed_lines(lines)
    all_null = typed.where(F.col("SNo").isNull() & F.col("ObservationDate").isNull() & F.col("Confirmed").isNull()
                           & F.col("CountryOrRegion").isNull() & F.col("LastUpdate").isNull())
    assert all_null.count() >= bad.count() > 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"field_count", "bad_date", "bad_number"}
    audit = ingest.late_file_audit(lines)
    assert audit.agg(F.sum("DataLines")).collect()[0][0] == data_lines
    assert audit.agg(F.sum("MalformedLines")).collect()[0][0] == bad.count()


def test_missing_table_reads_empty_but_other_errors_raise(spark, workdir):
    import pytest
    from pyspark.sql import types as T

    from epitrend.sources.store import read_or_empty

    schema = T.StructType([T.StructField("a", T.IntegerType())])
    assert read_or_empty(spark, str(workdir / "absent"), schema).count() == 0
    with pytest.raises(Exception):
        read_or_empty(spark, "bad://scheme/path", schema)


def test_cleaning_twice_changes_nothing(spark):
    """Made-up names: an alias of an alias, two aliases of each other, padding and case."""
    names = ["old", " Old ", "middle", "New", "new", "new", "left", "Right", "  ", "plain"]
    days = [(i, dt.date(2021, 1, 1), " ", n, "2021-01-02 03:00:00", i, 0, 0) for i, n in enumerate(names)]
    obs = spark.createDataFrame(days, OBSERVATION_SCHEMA)
    aliases = spark.createDataFrame(
        [("old", "Middle"), ("middle", "New"), ("left", "Right"), ("right", "Left")], ALIASES_SCHEMA
    )
    once = quality.clean_observations(obs, aliases)
    assert {r["CountryOrRegion"] for r in once.collect()} == {"New", "Left", "", "plain"}
    again = once.withColumn("LastUpdate", F.date_format("LastUpdate", "yyyy-MM-dd HH:mm:ss"))
    ok, why = rows_equal(rows(quality.clean_observations(again, aliases)), rows(once))
    assert ok, why


def test_later_update_wins_in_every_time_zone(spark):
    """02:30 on 14 March 2021 does not exist in New York; 03:10 is later all the same."""
    day = dt.date(2021, 3, 13)
    texts = ["2021-03-14 02:30:00", "03/14/2021 03:10", "2021-02-30 10:00:00"]
    obs = spark.createDataFrame([(9 - i, day, None, "A", t, i, 0, 0) for i, t in enumerate(texts)], OBSERVATION_SCHEMA)
    no_lines = spark.createDataFrame([], LINES_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r["Confirmed"] for r in quality.dedupe_location_days(obs).collect()] == [1]
            assert [r["Confirmed"] for r in ingest.merge_daily_updates(obs, no_lines).collect()] == [1]
            assert [r["totCumCases"] for r in ingest.refresh_monthly_totals(obs, no_lines).collect()] == [1]
            assert quality.location_reporting_lag(obs).first()["MaxLagHours"] == 27 + 1 / 6
            # Unreadable, 02:30 and 03:10 follow each other.
            versions = {r["Confirmed"]: r["ValidTo"] is None for r in quality.snapshot_history(obs).collect()}
            assert versions == {2: False, 0: False, 1: True}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_current_versions_hold_the_deduplicated_counts(spark, sf001):
    obs = read_observations(spark, sf001)
    current = quality.snapshot_history(obs).where("ValidTo IS NULL")
    cols = ["ObservationDate", "CountryOrRegion", "ProvinceOrState", "Confirmed", "Deaths", "Recovered"]
    ok, why = rows_equal(rows(current.select(*cols)), rows(quality.dedupe_location_days(obs).select(*cols)))
    assert ok, why


def test_snapshot_history_shuffles_each_record_once_and_unsorted(spark, sf0001):
    plan = quality.snapshot_history(read_observations(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan[plan.rfind("Exchange hashpartitioning") :]


def test_versions_of_unnumbered_and_repeated_records(spark):
    """Made-up records of one location day: repeats, a tie without numbers, and a repeated count."""
    day = dt.date(2021, 1, 1)
    updates = [(1, "2021-01-02 01:00:00", 5), (1, "2021-01-02 01:00:00", 5), (None, "01/02/2021 02:00", 9)]
    updates += [(None, "2021-01-02 02:00:00", 6), (7, "2021-01-02 03:00:00", 6), (None, "b", 1), (None, "a", 2)]
    obs = spark.createDataFrame([(n, day, None, "A", t, c, 0, 0) for n, t, c in updates], OBSERVATION_SCHEMA)
    got = quality.snapshot_history(obs.repartition(4)).orderBy("ValidFrom").collect()
    assert [r["Confirmed"] for r in got] == [1, 5, 6]
    assert [r["ValidTo"] for r in got] == [got[1]["ValidFrom"], got[2]["ValidFrom"], None]


def test_extract_tables_last_and_are_replaced(spark, sf001):
    for _ in range(2):
        report = {r["TableName"]: r["LoadedRows"] for r in jobs.load_extract_tables(spark, sf001).collect()}
    assert len(report) == 8
    later = spark.newSession()
    for name, held in report.items():
        assert later.table(name).count() == held
    assert later.table("world_monthly_cfr").schema.simpleString() == "struct<_c0:string,_c1:double,_c2:double,_c3:double>"


def test_monthly_refresh_replaces_only_touched_months(spark, sf0001):
    obs, lines = read_observations(spark, sf0001), read_observation_lines(spark, sf0001)
    before = {r["Month"]: r for r in ingest.snapshot_monthly_totals(obs).collect()}
    fresh = {r["Month"]: r for r in ingest.touched_monthly_totals(obs, ingest.parsed_lines(lines)).collect()}
    assert fresh and set(before) - set(fresh)
    want = {r["Month"]: r for r in ingest.refresh_monthly_totals(obs, lines).collect()}
    assert {**before, **fresh} == want
    for _ in range(2):
        assert {r["Month"]: r for r in jobs.refresh_monthly_totals(spark, sf0001).collect()} == want
    assert {r["Month"]: r["totCumCases"] for r in spark.table("world_monthly_totals").collect()} == {
        month: r["totCumCases"] for month, r in want.items()
    }
