"""A location holding most rows is combined before any shuffle, and results stay whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epitrend.plans import countries, ingest, quality, world
from epitrend.sources.tables import read_observations


def skewed(spark, base):
    """The real table plus many made-up repeats of one location's snapshots (a hot key)."""
    hot = base.where(F.col("CountryOrRegion") == "Junbarnevesh")
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
    return base.unionByName(copies)


def exchanged_after_partial(plan: str, func: str) -> bool:
    """The plan aggregates partially (map-side) before its first shuffle."""
    first_exchange = plan.rfind("Exchange hashpartitioning")
    return first_exchange != -1 and f"partial_{func}" in plan[first_exchange:]


def test_hot_location_is_combined_map_side(spark, sf001):
    base = read_observations(spark, sf001)
    obs = skewed(spark, base)
    for report, func in (
        (world.world_monthly_cfr, "max"),
        (countries.top_countries_by_deaths, "max"),
        (quality.dedupe_location_days, "max"),
    ):
        plan = report(obs)._jdf.queryExecution().executedPlan().toString()
        assert exchanged_after_partial(plan, func), report.__name__
    assert world.world_monthly_cfr(obs).collect() == world.world_monthly_cfr(base).collect()
    assert sorted(quality.dedupe_location_days(obs).collect()) == sorted(quality.dedupe_location_days(base).collect())


def test_repeats_do_not_change_merge(spark, sf001):
    from epitrend.sources.tables import read_observation_lines

    base = read_observations(spark, sf001)
    lines = read_observation_lines(spark, sf001)
    merged = ingest.merge_daily_updates(base, lines)
    again = ingest.merge_daily_updates(skewed(spark, base), lines.unionByName(lines))
    assert merged.count() == again.count()
    assert merged.exceptAll(again).count() == 0
    assert merged.where(F.col("ObservationDate") > dt.date(2021, 2, 24)).where("FromUpdate").count() > 0
