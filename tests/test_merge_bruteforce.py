"""Merge and dedupe checked against plain-Python versions on small generated tables.

All rows here are made up for the test: a few countries and provinces with
padded spellings, NULLs, repeated keys, unreadable update times and malformed
delivered lines.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from epitrend.plans import ingest, quality
from epitrend.schema import LINES_SCHEMA, OBSERVATION_SCHEMA

DAYS = [dt.date(2021, 3, 1), dt.date(2021, 3, 2), None]
COUNTRIES = ["A", " A", "B", None]
PROVINCES = [None, "p", "p ", "q"]
UPDATES = ["2021-03-01 10:00:00", "03/01/2021 11:00", "2021-03-01T09:00:00", "junk", None]
FORMATS = [("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
           ("%m/%d/%Y %H:%M", r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}"),
           ("%Y-%m-%dT%H:%M:%S", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")]

obs_row = st.tuples(
    st.integers(1, 30), st.sampled_from(DAYS), st.sampled_from(PROVINCES), st.sampled_from(COUNTRIES),
    st.sampled_from(UPDATES), st.one_of(st.none(), st.integers(0, 99)), st.integers(0, 9), st.integers(0, 9),
)
line_fields = st.tuples(
    st.sampled_from(["2021-03-01", "2021-03-02", "", "03/02/2021"]),
    st.sampled_from(["", "p", " p", "q"]),
    st.sampled_from(["A", " A", "B", ""]),
    st.sampled_from(["5", "", "7.0", "-2"]),
    st.sampled_from([4, 8, 9]),
)


def parse_time(text):
    if text is None:
        return None
    for fmt, shape in FORMATS:
        if re.fullmatch(shape, text):
            return dt.datetime.strptime(text, fmt)
    return None


def key_of(o1):
    return (o1 is not None, o1)


def python_merge(target, lines):
    best = {}
    for sno, day, prov, country, upd, c, d, r in target:
        if day is None or country is None:
            continue
        key = (day, country.strip(" "), None if prov is None else prov.strip(" "))
        order = (0, key_of(parse_time(upd)), (sno is not None, sno))
        cand = (order, (upd, c, d, r, False))
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand
    for file_name, line_no, line, landed in lines:
        if line_no == 1 or line == "":
            continue
        f = line.split(",")
        if len(f) != 8:
            continue
        sno, day, prov, country, upd, c, d, r = f
        if day and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
            continue
        if any(v and not re.fullmatch(r"[+-]?\d+", v) for v in (sno, c, d, r)):
            continue
        if not day or not country:
            continue
        key = (dt.date.fromisoformat(day), country.strip(" "), prov.strip(" ") if prov else None)
        vals = tuple(int(v) if v else None for v in (c, d, r))
        cand = ((1, key_of(landed), (True, line_no)), (upd or None, *vals, True))
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand
    return sorted((k + v[1] for k, v in best.items()), key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(obs_row, max_size=25), st.lists(line_fields, max_size=15))
def test_merge_matches_python(spark, target, fields):
    # Rows that share a serial number are copies, as the stored table promises.
    first = {}
    for row in target:
        first.setdefault(row[0], row)
    target = [first[t[0]] for t in target]
    lines, landed = [], dt.datetime(2021, 3, 3)
    for i, (day, prov, country, conf, width) in enumerate(fields):
        values = [str(i), day, prov, country, "u", conf, "1", "0", "x"][:width]
        lines.append(("f.csv" if i % 2 else "g.csv", i + 2, ",".join(values), landed + dt.timedelta(hours=i % 3)))
    tdf = spark.createDataFrame(target, OBSERVATION_SCHEMA)
    ldf = spark.createDataFrame(lines, LINES_SCHEMA)
    got = sorted((tuple(r) for r in ingest.merge_daily_updates(tdf, ldf).collect()), key=repr)
    assert got == python_merge(target, lines)


@settings(max_examples=8, deadline=None)
@given(st.lists(obs_row, max_size=30))
def test_dedupe_matches_python(spark, target):
    # Rows that share a serial number are copies, as the stored table promises.
    by_sno = {}
    for row in target:
        by_sno.setdefault(row[0], row)
    rows = [by_sno[r[0]] for r in target]
    best = {}
    for row in rows:
        sno, day, prov, country, upd = row[:5]
        if day is None:
            continue
        key = (day, country, prov)
        order = (key_of(parse_time(upd)), sno)
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    want = sorted((v[1] for v in best.values()), key=repr)
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    got = sorted((tuple(r) for r in quality.dedupe_location_days(df).collect()), key=repr)
    assert got == want
