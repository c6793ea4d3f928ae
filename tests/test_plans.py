"""Physical plans: scans read only the needed columns, filters reach the scan, no Python in core reports."""

from __future__ import annotations

import re

import pytest

from epitrend import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(plan: str) -> set[str]:
    fields = set()
    for m in re.finditer(r"ReadSchema: struct<([^>]*)>", plan):
        fields |= {f.split(":")[0] for f in m.group(1).split(",") if f}
    return fields


@pytest.mark.parametrize(
    "job, columns",
    [
        ("total_deaths", {"CountryOrRegion", "ProvinceOrState", "Deaths"}),
        ("raw_confirmed_sum", {"Confirmed"}),
        ("world_monthly_cfr", {"ObservationDate", "CountryOrRegion", "ProvinceOrState", "Confirmed", "Deaths"}),
        ("cfr_by_country", {"CountryOrRegion", "Confirmed", "Deaths"}),
        ("late_file_audit", {"file_name", "line_no", "line", "landed_at"}),
    ],
)
def test_scan_reads_only_needed_columns(spark, sf001, job, columns):
    plan = executed(getattr(jobs, job)(spark, sf001))
    assert read_schema(plan) == columns


def test_filters_reach_the_scan(spark, sf001):
    plan = executed(jobs.filter_equals(spark, sf001))
    assert "PushedFilters: [IsNotNull(CountryOrRegion), EqualTo(CountryOrRegion,Junbarnevesh)]" in plan
    plan = executed(jobs.month_cfr_ranking(spark, sf001))
    assert "EqualTo(extract,country_month_cfr.csv)" in plan
    plan = executed(jobs.worldwide_cases(spark, sf001))
    assert "dynamicpruning" in plan.lower() or "ObservationDate = ReusedSubquery" in plan or "Subquery" in plan


@pytest.mark.parametrize(
    "job",
    ["world_monthly_cfr", "top_countries_by_cases", "country_daily_new_cases", "merge_daily_updates",
     "daily_quality_profile", "world_daily_totals_carried", "export_report_extracts"],
)
def test_core_reports_stay_in_the_jvm(spark, sf001, job):
    plan = executed(getattr(jobs, job)(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
