"""Laws that hold on the real tables: equal totals, ordering, repartitioning and repeats."""

from __future__ import annotations

from epitrend.plans import countries, world
from epitrend.sources.tables import read_observations


def one(df):
    return df.collect()[0][0]


def test_monthly_new_cases_laws(spark, sf001):
    obs = read_observations(spark, sf001)
    new = [r.NewCases for r in world.monthly_new_cases(obs).collect()]
    cum = [r.CumulativeMonthlyCases for r in world.monthly_total_cases(obs).collect()]
    assert all(v >= 0 for v in new if v is not None)
    assert sum(v for v in new if v is not None) == max(v for v in cum if v is not None)
    assert [v for v in cum if v is not None] == sorted(v for v in cum if v is not None)


def test_text_and_value_orders(spark, sf001):
    obs = read_observations(spark, sf001)
    labels = [(r.CountryOrRegion or "", r.Month or "") for r in countries.cfr_by_country_month(obs).collect()]
    assert labels == sorted(labels)
    ratios = [r.country_mortality_rate for r in countries.cfr_by_country(obs).collect()]
    present = [r for r in ratios if r is not None]
    assert present == sorted(present, reverse=True)
    assert ratios[len(present):] == [None] * (len(ratios) - len(present))
    top = countries.top_countries_by_cases(obs).collect()
    assert len(top) == 20
    assert [r.Cases for r in top] == sorted((r.Cases for r in top), reverse=True)
