"""Streams over landed lines: what closes a day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from epitrend import streaming
from epitrend.plans import updates
from epitrend.schema import LINES_SCHEMA
from epitrend.streaming import daily_files


def test_a_line_dated_far_ahead_closes_no_day(spark, workdir):
    # Made-up reports of ten days in March 2020, with one line wrongly dated 2099 on the first day.
    landing = str(workdir / "landing")
    for day in range(1, 11):
        lines = [f"{day},2020-03-{day:02},x,Land,2020-03-{day:02} 10:00:00,{day * 10},0,0"]
        lines += ["99,2099-03-01,x,Land,2020-03-01 10:00:00,7,0,0"] if day == 1 else []
        rows = [("03.csv", i, line, dt.datetime(2020, 3, day, 20)) for i, line in enumerate(lines, 2)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    landed = streaming.read_landed_lines(spark, landing, files_per_batch=1)
    streaming.stream_closed_day_totals(landed, str(workdir / "totals"), str(workdir / "a")).awaitTermination()
    totals = streaming.world_daily_totals_state(spark, str(workdir / "totals")).orderBy("ObservationDate").collect()
    assert [(r.ObservationDate.day, r.TotalConfirmed) for r in totals] == [(day, day * 10) for day in range(1, 7)]
    streaming.stream_future_dated_lines(landed, str(workdir / "future"), str(workdir / "b")).awaitTermination()
    assert [r.ObservationDate.year for r in spark.read.parquet(str(workdir / "future")).collect()] == [2099]


@pytest.mark.parametrize("module, stream", [(updates, "snapshots"), (daily_files, "totals")])
def test_a_swap_of_partitions_that_stops_halfway_loses_no_line(spark, workdir, monkeypatch, module, stream):
    # Made-up reports of one day: three places in the first delivery, one of them again in the second.
    landing, table, other, progress = (str(workdir / name) for name in ("landing", "table", "other", "progress"))

    def land(hour: int, counts: dict[str, int]) -> None:
        lines = [f"1,2020-03-01,{place},Land,2020-03-01 10:00:00,{n},0,0" for place, n in counts.items()]
        rows = [("03.csv", i, line, dt.datetime(2020, 3, 1, hour)) for i, line in enumerate(lines, 2)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run() -> None:
        start = streaming.stream_daily_files if stream == "snapshots" else streaming.stream_world_daily_totals
        start(streaming.read_landed_lines(spark, landing), table, other, progress).awaitTermination()

    def stop_halfway(df, path, partition_cols):
        """The old rows of the day are gone, and the new ones are not there yet."""
        spark.createDataFrame([], "Confirmed int").write.mode("overwrite").parquet(f"{path}/ObservationDate=2020-03-01")
        raise RuntimeError("stopped")

    land(20, {"a": 1, "b": 2, "c": 3})
    run()
    land(21, {"b": 20})
    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
        broken.setattr(module, "replace_partitions", stop_halfway)
        run()
    run()
    if stream == "snapshots":
        kept = streaming.latest_snapshots(spark, table).collect()
        assert sorted((r.ProvinceOrState, r.Confirmed) for r in kept) == [("a", 1), ("b", 20), ("c", 3)]
    else:
        (day,) = streaming.world_daily_totals_state(spark, other).collect()
        assert (day.TotalConfirmed, day.Locations) == (24, 3)
