"""The country table and its reports against plain-Python versions over whole small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from epitrend import jobs
from epitrend.plans import country_table, curve_groups, ingest
from epitrend.plans.naming import final_names, unify_names
from epitrend.schema import ALIASES_SCHEMA, LINES_SCHEMA, OBSERVATION_SCHEMA
from epitrend.sources import tables as stored
from epitrend.sources.store import materialise
from tests.compare import rows_equal
from tests.conftest import data_root

DAY = dt.timedelta(days=1)


def clean(name):
    return None if name is None else re.sub(r"^\s+|\s+$", "", unicodedata.normalize("NFC", name))


def update_time(text):
    for form in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M", "%Y-%m-%dT%H:%M:%S"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            pass
    return dt.datetime.min


def country_days(observations, lines, aliases):
    """Country -> day -> (confirmed, deaths), straight from the rules."""
    records = []
    for r in observations:
        order = (0, update_time(r["LastUpdate"]), r["SNo"] or -1, "")
        records.append((order, r["ObservationDate"], r["CountryOrRegion"], r["ProvinceOrState"], r["Confirmed"], r["Deaths"]))
    for r in lines:
        order = (1, r["landed_at"], r["line_no"], r["file_name"])
        records.append((order, r["ObservationDate"], r["CountryOrRegion"], r["ProvinceOrState"], r["Confirmed"], r["Deaths"]))
    records = [r for r in records if r[1] is not None and r[2] is not None]
    known = {clean(a["alias"]).lower(): clean(a["country"]) for a in aliases}
    named = [known.get(clean(r[2]).lower(), clean(r[2])) for r in records]
    written = {}
    for name, _ in sorted(Counter(named).items(), key=lambda item: (-item[1], item[0])):
        written.setdefault(name.lower(), name)
    won = {}
    for name, (order, day, _, province, *counts) in zip(named, records):
        key = written[name.lower()], clean(province) or None, day
        if key not in won or won[key][0] < order:
            won[key] = order, counts
    last = max((day for _, _, day in won), default=None)
    places, first = defaultdict(dict), {}
    for (country, province, day), (_, counts) in won.items():
        places[country, province][day] = counts
        first[country] = min(first.get(country, day), day)
    totals = {c: {start + DAY * n: [0, 0] for n in range((last - start).days + 1)} for c, start in first.items()}
    for (country, _), reported in places.items():
        standing = [0, 0]
        for day, total in totals[country].items():
            for i, count in enumerate(reported.get(day, (None, None))):
                standing[i] = standing[i] if count is None else count
                total[i] += standing[i]
    return totals


def rows_of(totals):
    out = []
    for country, days in totals.items():
        before = (0, 0)
        for day, (cases, deaths) in days.items():
            out.append((country, day, cases, deaths, cases - before[0], deaths - before[1]))
            before = cases, deaths
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    """A folder's country table from Spark, the same from plain Python, and the folder."""
    folder = str(data_root() / request.param)
    parsed = ingest.parsed_lines(stored.read_observation_lines(spark, folder))
    good = parsed.where("reason IS NULL")
    want = country_days(
        stored.read_observations(spark, folder).collect(), good.collect(), stored.read_country_aliases(spark, folder).collect()
    )
    history = country_table.country_history(
        stored.read_observations(spark, folder), parsed, stored.read_country_aliases(spark, folder)
    ).cache()
    yield history, want, folder
    history.unpersist()


def same(got, want):
    ok, why = rows_equal([tuple(r) for r in got.collect()], want)
    assert ok, why


def test_country_history(case):
    history, want, _ = case
    same(history, rows_of(want))


def test_country_history_is_kept_as_a_table(spark, case):
    _, want, folder = case
    for _ in range(2):
        jobs.country_history(spark, folder)
    same(spark.newSession().table("country_history"), rows_of(want))
    lines = stored.read_observation_lines(spark, folder)
    assert spark.newSession().table("quarantined_lines").count() == ingest.quarantine_malformed_lines(lines).count()


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_in_place_while_names_are_unified(spark):
    """Even a name table above the size that Spark sends out by itself moves no rows."""
    rows = spark.range(9).selectExpr("'A' AS CountryOrRegion", "'p' AS ProvinceOrState", "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        named = unify_names(rows, spark.createDataFrame([("a", "B")], ALIASES_SCHEMA))
        assert "Exchange hashpartitioning" not in plan_of(named)
        assert {r["CountryOrRegion"] for r in named.collect()} == {"B"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_counts_are_those_of_the_preferred_records(spark):
    """Made-up records of one location day that tie in update time, some without a number."""
    day, time = dt.date(2021, 1, 1), "2021-01-02 01:00:00"
    records = [(None, time, 3), (None, "01/02/2021 01:00", 8), (None, "", 9)]
    obs = spark.createDataFrame([(n, day, None, "A", t, c, c, 0) for n, t, c in records], OBSERVATION_SCHEMA)
    for rows, confirmed in ((obs, 3), (obs.unionByName(obs.selectExpr("*").fillna({"SNo": 4}).where("Confirmed = 8")), 8)):
        candidates = ingest.target_candidates(rows)
        counts = ingest.pick_counts(candidates)
        assert [r["Confirmed"] for r in ingest.pick_winners(candidates).collect()] == [confirmed]
        assert [tuple(r) for r in counts.collect()] == [(day, "A", None, confirmed, confirmed)]
        # Dealt out before anything is sorted.
        assert "Sort" not in plan_of(counts)[plan_of(counts).rfind("Exchange hashpartitioning") :]


@pytest.mark.parametrize("report", ["situation_report", "epidemic_waves", "country_curve_groups", "case_to_death_delay"])
def test_reports_shuffle_and_sort_each_record_once(spark, sf0001, monkeypatch, report):
    """Records go out by location; only their sums per country and day are shuffled again."""
    plans = []

    def noted(session, frame):
        plans.append(plan_of(frame))
        return materialise(session, frame)

    monkeypatch.setattr(country_table, "materialise", noted)
    getattr(jobs, report)(spark, sf0001)
    (plan,) = plans
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 1


def ratio(num, den):
    return num / den if den > 0 else None


def test_situation_report(case):
    history, want, _ = case
    last = max(day for days in want.values() for day in days)
    world = defaultdict(lambda: [0, 0])
    for days in want.values():
        for day, counts in days.items():
            world[day] = [a + b for a, b in zip(world[day], counts)]
    rows = []
    for country, days in [*want.items(), (None, world)]:
        c, d = ([days.get(last - DAY * n, (0, 0))[i] for n in range(15)] for i in (0, 1))
        change = ratio(c[0] - c[7], c[7] - c[14])
        rows.append(
            (country, last, c[0], d[0], c[0] - c[7], d[0] - d[7], None if change is None else change - 1,
             ratio(c[0] - c[7], c[4] - c[11]), ratio(d[0], c[0]))
        )
    same(country_table.situation_report(history), rows)


def test_epidemic_waves(case):
    history, want, _ = case
    rows = []
    weeks = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for country, day, _, _, cases, deaths in rows_of(want):
        week = weeks[country][day - DAY * day.weekday()]
        week[0] += cases
        week[1] += deaths
    for country, by_week in weeks.items():
        days = sorted(by_week)
        level = [statistics.median(by_week[d][0] for d in days[max(0, i - 2) : i + 3]) for i in range(len(days))]
        high = [x > 0 and x >= max(level) / 4 for x in level] + [False]
        start = number = 0
        for i, is_high in enumerate(high):
            if is_high:
                continue
            if i > start:
                number += 1
                run = range(start, i)
                cases, deaths = (sum(by_week[days[j]][k] for j in run) for k in (0, 1))
                peak = max(run, key=lambda j: (level[j], -j))
                rows.append((country, number, days[start], days[i - 1], days[peak], cases, deaths, ratio(deaths, cases)))
            start = i + 1
    same(country_table.epidemic_waves(history), rows)


def test_case_to_death_delay(case):
    history, want, _ = case
    rows = []
    for country, days in want.items():
        new = [row[4:] for row in rows_of({country: days})]
        cases, deaths = ([sum(n[i] for n in new[d - 6 : d + 1]) for d in range(6, len(new))] for i in (0, 1))
        best = None
        for k in range(31):
            x, y = cases[: len(cases) - k], deaths[k:]
            if len(x) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
                r = round(statistics.correlation(x, y), 6)
                best = max(best or (-2, 0), (r, -k))
        if best:
            totals = list(days.values())
            rows.append((country, -best[1], best[0], ratio(totals[-1][1], totals[-1 + best[1]][0])))
    same(country_table.case_to_death_delay(history), rows)


def test_curve_groups_are_settled(case):
    history, want, _ = case
    months = sorted({day.replace(day=1) for days in want.values() for day in days})
    profiles = {}
    for country, days in want.items():
        sums = Counter()
        for _, day, _, _, cases, _ in rows_of({country: days}):
            sums[day.replace(day=1)] += cases
        shares = [max(sums[m], 0) for m in months]
        if sum(shares):
            profiles[country] = [s / sum(shares) for s in shares]
    check_groups(curve_groups.group_profiles(country_table.month_profiles(history), "CountryOrRegion", 5), profiles, 5)


def check_groups(grouped, profiles, groups):
    rows = [tuple(r) for r in grouped.collect()]
    assert sorted(r[0] for r in rows) == sorted(profiles)
    members = defaultdict(list)
    for key, group, _ in rows:
        members[group].append(profiles[key])
    assert len(members) == min(groups, len({tuple(p) for p in profiles.values()}))
    centres = {g: [statistics.fmean(v) for v in zip(*held)] for g, held in members.items()}
    for key, group, distance in rows:
        away = {g: math.dist(profiles[key], c) for g, c in centres.items()}
        assert abs(away[group] - distance) < 1e-6
        assert away[group] ** 2 <= min(away.values()) ** 2 + 1e-6


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0, 1.0], [0.0, 0.0, 0.1, 5.0, 5.0, 9.0, 9.1], list(range(20))])
def test_groups_of_few_equal_or_spread_series(spark, values):
    profiles = {f"k{i}": [float(v), 0.0] for i, v in enumerate(values)}
    frame = spark.createDataFrame(list(profiles.items()), "k string, profile array<double>")
    check_groups(curve_groups.group_profiles(frame, "k", 3), profiles, 3)


def test_no_dated_records_give_no_rows(spark):
    aliases = spark.createDataFrame([], "alias string, country string")
    parsed = ingest.parsed_lines(spark.createDataFrame([], LINES_SCHEMA))
    undated = spark.createDataFrame([(1, None, None, "A", None, 5, 1, 0)], OBSERVATION_SCHEMA)
    history = country_table.country_history(undated, parsed, aliases)
    profiles = country_table.month_profiles(history)
    assert history.isEmpty() and curve_groups.group_profiles(profiles, "CountryOrRegion").isEmpty()
    for report in (country_table.situation_report, country_table.epidemic_waves, country_table.case_to_death_delay):
        assert report(history).isEmpty()


def test_aliases_are_followed_to_their_end():
    aliases = {"a": ("B", "b"), "b": ("C", "c"), "x": ("Y", "y"), "y": ("X", "x"), "z": ("X", "x"), "s": ("S", "s")}
    assert final_names(aliases) == {"a": "C", "b": "C", "x": "X", "y": "X", "z": "X", "s": "S"}
