"""Job entry points: each reads the tables it needs from a table folder and returns its report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``observations.parquet``, ``observation_lines.parquet``,
``report_extracts.parquet``, ``country_aliases.parquet``). Most jobs only return
their report and leave the action (show, write, count) to the caller; those that
keep tables or files say so. Keyword parameters of a
report (a country, a month, a threshold, ``n``, ``order``) pass through, for
example ``month_cfr_ranking(spark, tables_dir, month="5-2021", min_cfr=0.02)``.
Run one from the shell with ``python -m epitrend <job> <tables_dir> [--param k=v]``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from epitrend.plans import (
    countries,
    country_table,
    curve_groups,
    dashboard,
    export,
    extract_tables,
    ingest,
    primitives,
    quality,
    totals,
    trends,
    world,
)
from epitrend.schema import COUNTRY
from epitrend.sources import tables as stored
from epitrend.sources.csv_files import register_views as register_named_views
from epitrend.sources.store import materialise, replace_table_partitions, require_checkpoint_dir, save_table


def location_month_peaks(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Largest Confirmed and Deaths per 'yyyy-MM' month and exact location (NULL a value)."""
    return world.location_month_peaks(stored.read_observations(spark, tables_dir), **params)


def world_monthly_cumulative(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location month peaks summed per month (NULL month one group), ascending by month."""
    return world.world_monthly_cumulative(stored.read_observations(spark, tables_dir), **params)


def world_monthly_previous(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world totals with each measure's previous value, 0 when missing."""
    return world.world_monthly_previous(stored.read_observations(spark, tables_dir), **params)


def world_monthly_cfr(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """New cases, new deaths and their ratio per month, the ratio as two-decimal text."""
    return world.world_monthly_cfr(stored.read_observations(spark, tables_dir), **params)


def monthly_total_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World cumulative confirmed per 'M-yyyy' month, ascending by value, ties by calendar month."""
    return world.monthly_total_cases(stored.read_observations(spark, tables_dir), **params)


def monthly_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World new cases per month."""
    return world.monthly_new_cases(stored.read_observations(spark, tables_dir), **params)


def monthly_new_cases_chronological(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World new cases per month as the change from the previous calendar month."""
    return world.monthly_new_cases_chronological(stored.read_observations(spark, tables_dir), **params)


def top_days_by_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Days with the largest world increase in confirmed cases."""
    return world.top_days_by_new_cases(stored.read_observations(spark, tables_dir), **params)


def world_daily_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World confirmed total and its change from the previous reported day, in calendar order."""
    return world.world_daily_new_cases(stored.read_observations(spark, tables_dir), **params)


def world_daily_totals(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Daily world cumulative counts, active cases, case fatality ratio and reporting locations."""
    return world.world_daily_totals(stored.read_observations(spark, tables_dir), **params)


def world_daily_totals_carried(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World totals for every calendar day, each location's last known counts carried forward."""
    return world.world_daily_totals_carried(stored.read_observations(spark, tables_dir), **params)


def worldwide_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World confirmed cases on the latest observation date, over the locations reporting that day."""
    return world.worldwide_cases(stored.read_observations(spark, tables_dir), **params)


def total_deaths(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Sum over all exact locations of each location's highest reported Deaths."""
    return totals.total_deaths(stored.read_observations(spark, tables_dir), **params)


def worldwide_deaths(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """World deaths reached through country totals; always equal to total_deaths."""
    return totals.worldwide_deaths(stored.read_observations(spark, tables_dir), **params)


def total_recovered(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Sum over locations of each location's highest Recovered; a later reset to 0 keeps the peak."""
    return totals.total_recovered(stored.read_observations(spark, tables_dir), **params)


def raw_confirmed_sum(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Plain sum of Confirmed over every row, repeats included: a checksum of the snapshots."""
    return totals.raw_confirmed_sum(stored.read_observations(spark, tables_dir), **params)


def recovered_by_country_peak(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Sum over countries of each country's single largest Recovered, whichever province had it."""
    return totals.recovered_by_country_peak(stored.read_observations(spark, tables_dir), **params)


def top_countries_by_deaths(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Countries by the sum of their locations' peak deaths, largest first; ties by name."""
    return countries.top_countries_by_deaths(stored.read_observations(spark, tables_dir), **params)


def top_countries_by_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Countries by confirmed cases on each country's own latest reporting day."""
    return countries.top_countries_by_cases(stored.read_observations(spark, tables_dir), **params)


def top_location_by_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The locations with the highest peak Confirmed, labelled by country only (no country sum)."""
    return countries.top_location_by_cases(stored.read_observations(spark, tables_dir), **params)


def cfr_by_country(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Largest Deaths over largest Confirmed per country, highest first."""
    return countries.cfr_by_country(stored.read_observations(spark, tables_dir), **params)


def cfr_by_country_month(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Cumulative case fatality ratio per country and calendar month, labelled 'M-yyyy'."""
    return countries.cfr_by_country_month(stored.read_observations(spark, tables_dir), **params)


def recovery_rate_by_country(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Largest Recovered over largest Confirmed per country, highest first."""
    return countries.recovery_rate_by_country(stored.read_observations(spark, tables_dir), **params)


def location_peaks(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per exact location: counter peaks, first and last report date and stored rows."""
    return countries.location_peaks(stored.read_observations(spark, tables_dir), **params)


def country_daily_totals(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per country and date: sums of each location's largest counters that day, and reporting locations."""
    return countries.country_daily_totals(stored.read_observations(spark, tables_dir), **params)


def country_daily_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Daily change of a country's totals from its previous reported day; may be negative."""
    return countries.country_daily_new_cases(stored.read_observations(spark, tables_dir), **params)


def country_monthly_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly new cases, new deaths and their ratio per country, in calendar order."""
    return countries.country_monthly_new_cases(stored.read_observations(spark, tables_dir), **params)


def country_rolling_average(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Trailing mean of a country's daily new cases over the last ``days`` calendar days."""
    return countries.country_rolling_average(stored.read_observations(spark, tables_dir), **params)


def country_milestones(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per country: first report, first case, first death and the day 1,000 cases were reached."""
    return countries.country_milestones(stored.read_observations(spark, tables_dir), **params)


def country_peak_day(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per country, the largest daily new cases and the earliest day it occurred."""
    return countries.country_peak_day(stored.read_observations(spark, tables_dir), **params)


def monthly_country_ranking(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """For each month, the countries with the most new cases; tied ranks may give more than ``top`` rows."""
    return countries.monthly_country_ranking(stored.read_observations(spark, tables_dir), **params)


def _extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stored.extract_lines(stored.read_report_extracts(spark, tables_dir), name)


def country_cfr_trend(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One country's monthly ratios from the country-month extract, a missing ratio shown as 0."""
    return dashboard.country_cfr_trend(_extract(spark, tables_dir, "country_month_cfr.csv"), **params)


def month_cfr_ranking(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Countries whose ratio in one month is strictly above the threshold, highest first."""
    return dashboard.month_cfr_ranking(_extract(spark, tables_dir, "country_month_cfr.csv"), **params)


def country_cfr_lookup(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One country's row of the month ranking; empty at or below the threshold."""
    return dashboard.country_cfr_lookup(_extract(spark, tables_dir, "country_month_cfr.csv"), **params)


def deaths_leaderboard(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The countries with the most deaths in the country-deaths extract; lines are not merged."""
    return dashboard.deaths_leaderboard(_extract(spark, tables_dir, "country_deaths.csv"), **params)


def cases_leaderboard(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The countries with the most cases in the country-cases extract, a missing count as 0."""
    return dashboard.cases_leaderboard(_extract(spark, tables_dir, "country_cases.csv"), **params)


def daily_new_cases_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every line of the daily new-cases extract, typed, largest first."""
    return dashboard.daily_new_cases_series(_extract(spark, tables_dir, "daily_new_cases.csv"), **params)


def positive_cfr_countries(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Countries whose ratio in the country-ratio extract is above 0; unreadable ratios drop out."""
    return dashboard.positive_cfr_countries(_extract(spark, tables_dir, "country_cfr.csv"), **params)


def world_cfr_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The world monthly ratio as numbers, a missing ratio as 0, without the empty month."""
    return dashboard.world_cfr_series(_extract(spark, tables_dir, "world_monthly_cfr.csv"), **params)


def monthly_new_cases_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world new cases as doubles, without the empty month; NULL stays NULL."""
    return dashboard.monthly_new_cases_series(_extract(spark, tables_dir, "monthly_new_cases.csv"), **params)


def monthly_cumulative_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world cumulative cases as integers, without the empty month."""
    return dashboard.monthly_cumulative_series(
        _extract(spark, tables_dir, "monthly_cumulative_cases.csv"),
        **params,
    )


def chart_series(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One summed value per key, so repeated keys draw as one bar; unreadable values are skipped."""
    return dashboard.chart_series(_extract(spark, tables_dir, "country_deaths.csv"), **params)


def ingest_observation_files(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every data line as one typed observation row; a malformed line gives NULL in all eight columns."""
    return ingest.ingest_observation_files(stored.read_observation_lines(spark, tables_dir), **params)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every malformed data line per delivery, unchanged, with the reason it was rejected."""
    return ingest.quarantine_malformed_lines(stored.read_observation_lines(spark, tables_dir), **params)


def late_file_audit(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One row per delivery: report day, landing delay, re-delivery flag, data and malformed lines."""
    return ingest.late_file_audit(stored.read_observation_lines(spark, tables_dir), **params)


def merge_daily_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert delivered lines into the snapshots by (date, trimmed country, trimmed province).

    The merged snapshots replace the table ``location_days``, and malformed lines
    the table ``quarantined_lines``; a re-run with the same lines leaves both unchanged.
    """
    parsed = materialise(spark, ingest.parsed_lines(stored.read_observation_lines(spark, tables_dir)))
    save_table(ingest.rejected_lines(parsed), "quarantined_lines")
    return save_table(ingest.merge_parsed_lines(_obs(spark, tables_dir), parsed), "location_days")


def refresh_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World monthly totals, kept as table ``world_monthly_totals`` and brought up to date with the delivered lines.

    The table starts with the totals of the stored snapshots. Then only the months
    that the lines touch are computed again and replaced, which gives the same
    totals as computing all of them from the merged snapshots.
    """
    snapshots = _obs(spark, tables_dir)
    parsed = materialise(spark, ingest.parsed_lines(stored.read_observation_lines(spark, tables_dir)).drop("line"))
    save_table(ingest.snapshot_monthly_totals(snapshots).coalesce(1), "world_monthly_totals", ["Month"])
    fresh = ingest.touched_monthly_totals(snapshots, parsed)
    totals = replace_table_partitions(fresh, "world_monthly_totals", ["Month"])
    return totals.select("Month", "totCumCases", "totCumDeaths").orderBy("Month")


def downward_corrections(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every fall of a cumulative counter against the location's previous day with a value."""
    return quality.downward_corrections(stored.read_observations(spark, tables_dir), **params)


def conflicting_snapshots(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location-days stored more than once, with how many distinct count versions they carry."""
    return quality.conflicting_snapshots(stored.read_observations(spark, tables_dir), **params)


def country_name_variants(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Country names published in several spellings that differ only in case, spaces or Unicode form."""
    return quality.country_name_variants(stored.read_observations(spark, tables_dir), **params)


def reporting_gaps(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per location: reporting span, days reported, days missing and the longest silence."""
    return quality.reporting_gaps(stored.read_observations(spark, tables_dir), **params)


def daily_quality_profile(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per snapshot day (NULL one group): rows, NULL counts, repeated rows, locations, unreadable updates."""
    return quality.daily_quality_profile(stored.read_observations(spark, tables_dir), **params)


def dedupe_location_days(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One snapshot per location and day: latest readable LastUpdate, then largest SNo."""
    return quality.dedupe_location_days(stored.read_observations(spark, tables_dir), **params)


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unify names, parse update times, drop undated or unnamed rows, and keep the result as table ``clean_observations``."""
    clean = quality.clean_observations(_obs(spark, tables_dir), stored.read_country_aliases(spark, tables_dir))
    return save_table(clean, "clean_observations")


def suspicious_jumps(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location days whose confirmed count leaps far beyond the location's usual daily step."""
    return quality.suspicious_jumps(_obs(spark, tables_dir), **params)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each location day with the time it was valid, kept as table ``snapshot_history``."""
    return save_table(quality.snapshot_history(_obs(spark, tables_dir)), "snapshot_history")


def _country_days(spark: SparkSession, tables_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    if parsed is None:
        parsed = materialise(
            spark, ingest.parsed_lines(stored.read_observation_lines(spark, tables_dir)).drop("line")
        )
    return country_table.country_history(
        _obs(spark, tables_dir), parsed, stored.read_country_aliases(spark, tables_dir)
    )


def country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country and calendar day from stored and delivered data, kept as table ``country_history``.

    Malformed lines replace the table ``quarantined_lines``.
    """
    parsed = materialise(spark, ingest.parsed_lines(stored.read_observation_lines(spark, tables_dir)))
    save_table(ingest.rejected_lines(parsed), "quarantined_lines")
    return save_table(_country_days(spark, tables_dir, parsed), "country_history")


def situation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, last seven days, weekly change and reproduction number per country and for the world."""
    return country_table.situation_report(_country_days(spark, tables_dir))


def epidemic_waves(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Each country's epidemic waves with their length, size and deadliness."""
    return country_table.epidemic_waves(_country_days(spark, tables_dir), **params)


def case_to_death_delay(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Days by which deaths trail cases per country, and the fatality ratio corrected for them."""
    return country_table.case_to_death_delay(_country_days(spark, tables_dir), **params)


def country_curve_groups(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Countries grouped by how their new cases spread over the months, whatever their size."""
    profiles = country_table.month_profiles(_country_days(spark, tables_dir))
    return curve_groups.group_profiles(profiles, COUNTRY, groups)


def location_series_monotone(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Each location's daily Confirmed repaired into the closest never-decreasing series."""
    return trends.location_series_monotone(stored.read_observations(spark, tables_dir), **params)


def approx_locations_per_day(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Estimated distinct locations reporting each day (HyperLogLog++, relative error ``rsd``)."""
    return trends.approx_locations_per_day(stored.read_observations(spark, tables_dir), **params)


def approx_cfr_quantiles_by_month(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Approximate median and 90th percentile of location month ratios (rank error at most n / accuracy)."""
    return trends.approx_cfr_quantiles_by_month(stored.read_observations(spark, tables_dir), **params)


def country_growth_trend(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Exponential growth of each country's daily new cases over the last ``days`` days."""
    return trends.country_growth_trend(stored.read_observations(spark, tables_dir), **params)


def forecast_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Daily new cases for the next ``horizon`` days per country, from its last ``days`` days."""
    return trends.forecast_new_cases(stored.read_observations(spark, tables_dir), **params)


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def export_report_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight extracts as headerless CSV files and return their lines as (extract, _c0.._c3) text.

    The files go to ``out_dir``, by default a new folder in the session's checkpoint folder.
    """
    out_dir = out_dir or _new_folder(spark, "report-extracts")
    export.write_report_extracts(_obs(spark, tables_dir), out_dir)
    return export.read_report_extracts(spark, out_dir)


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight extracts and return all ten dashboard panels read from those files.

    The files go to ``out_dir``, by default a new folder in the session's checkpoint folder.
    """
    return extract_tables.refresh_dashboard(_obs(spark, tables_dir), out_dir or _new_folder(spark, "report-extracts"))


def load_extract_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each report extract into a lasting typed table and report rows and unreadable numbers."""
    return extract_tables.load_extract_tables(stored.read_report_extracts(spark, tables_dir))


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.read_observations(spark, tables_dir)


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with the fixed eight-column schema."""
    return stored.read_observations(spark, tables_dir)


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table registered as a view and read back through SQL."""
    register_named_views(spark, {"observations": stored.read_observations(spark, tables_dir)})
    return spark.sql("SELECT * FROM observations")


def project_alias(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Selected and renamed columns: Country, Province, Day, Cases."""
    return primitives.projected(_obs(spark, tables_dir), **params)


def derive_column(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """All columns plus Active = Confirmed - Deaths - Recovered (NULL when any is NULL)."""
    return primitives.with_active(_obs(spark, tables_dir), **params)


def filter_equals(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Rows whose country is exactly the given name."""
    return primitives.one_country(_obs(spark, tables_dir), **params)


def filter_threshold(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Rows whose Deaths / Confirmed is strictly above the threshold."""
    return primitives.high_fatality_rows(_obs(spark, tables_dir), **params)


def filter_not_null(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Rows with an observation date."""
    return primitives.dated_rows(_obs(spark, tables_dir), **params)


def cte_filter(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """A named subquery (one country) filtered again (Confirmed above a threshold)."""
    return primitives.large_rows_of_country(_obs(spark, tables_dir), **params)


def peak_by_key(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """All-time largest value of each counter per exact location."""
    return primitives.location_counter_peaks(_obs(spark, tables_dir), **params)


def peak_by_period(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Largest value of each counter per exact location and month (Period = the month's first day)."""
    return primitives.location_month_counter_peaks(_obs(spark, tables_dir), **params)


def sum_to_level(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location peaks summed per country."""
    return primitives.country_peak_sums(_obs(spark, tables_dir), **params)


def grand_total(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One row: location peaks of Confirmed summed over the world."""
    return primitives.world_peak_confirmed(_obs(spark, tables_dir), **params)


def latest_by_key(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Each location's largest Confirmed on its own latest date."""
    return primitives.location_latest_confirmed(_obs(spark, tables_dir), **params)


def ratio_of_peaks(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Largest Deaths over largest Confirmed per country, unordered."""
    return primitives.country_peak_ratio(_obs(spark, tables_dir), **params)


def with_previous(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world totals with each measure's next smaller value (0 when none)."""
    return primitives.world_monthly_with_previous(_obs(spark, tables_dir), **params)


def increments(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world totals turned into increments over the next smaller value."""
    return primitives.world_monthly_increments(_obs(spark, tables_dir), **params)


def sort_rows(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location peaks sorted by country, then province, NULLs first."""
    return primitives.sorted_location_peaks(_obs(spark, tables_dir), **params)


def top_k(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The k locations with the largest peak Confirmed; ties by country, then province."""
    return primitives.top_locations(_obs(spark, tables_dir), **params)


def limit_rows(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The n most recent snapshots: latest date first, then largest serial number."""
    return primitives.latest_rows(_obs(spark, tables_dir), **params)


def period_label(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every observation date with its day, month and ISO month labels."""
    return primitives.day_labels(_obs(spark, tables_dir), **params)


def floor_count(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Location peak Confirmed through FLOOR, which only widens the type to bigint."""
    return primitives.floored_location_peaks(_obs(spark, tables_dir), **params)


def null_to_zero(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Snapshots with NULL counters shown as 0."""
    return primitives.zero_filled(_obs(spark, tables_dir), **params)


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number field of the eight extracts read as a double (unreadable text gives NULL)."""
    return primitives.extract_numbers(stored.read_report_extracts(spark, tables_dir))


def arithmetic(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly world new cases and deaths (next-smaller steps) and their ratio as a double."""
    return primitives.world_monthly_ratio(_obs(spark, tables_dir), **params)


def format_ratio(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Country ratios of peaks as text with two decimals."""
    return primitives.formatted_country_ratio(_obs(spark, tables_dir), **params)


def country_weekly_new_cases(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Weekly new cases and deaths per country (weeks start on Monday), in calendar order."""
    return countries.country_weekly_new_cases(stored.read_observations(spark, tables_dir), **params)


def location_reporting_lag(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per location, how long after the snapshot day its records were last updated."""
    return quality.location_reporting_lag(stored.read_observations(spark, tables_dir), **params)


def country_recovery_trend(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly share of cumulative cases recovered per country, beside the monthly fatality ratio."""
    return countries.country_recovery_trend(stored.read_observations(spark, tables_dir), **params)
