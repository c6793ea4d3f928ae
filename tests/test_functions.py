"""Scalar parsers checked against plain-Python statements of the same rules."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitrend.functions.csvline import split_csv_fields
from epitrend.functions.numbers import is_whole_int32, read_double
from epitrend.functions.periods import  period_label

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_read_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def python_whole_int32(text):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**31) <= int(text) < 2**31


numberish = st.text(alphabet="0123456789.eE+- x,", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=200))
def test_read_double_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(read_double("t")).collect()]
    assert got == [python_read_double(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**33), 2**33).map(str), numberish), min_size=1, max_size=200))
def test_whole_int32_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_whole_int32("t")).collect()]
    assert got == [python_whole_int32(t) for t in texts]


field = st.text(alphabet='ab ,"1-', max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=9), min_size=1, max_size=100))
def test_split_matches_csv_writer(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_csv_fields("line").alias("f")).collect()}
    for i, rec in enumerate(records):
        expected = rec if rec != [""] else [""]
        assert got[i] == expected, (lines[i], got[i], rec)


def test_long_and_oddly_quoted_fields_keep_their_text(spark):
    long = "x," * 500_000
    lines = [f'1,"{long}",2', '"abc"def,1', 'ab"c,d"e,1', '1,"open, quote', '"say ""hi""",']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = [r.fields for r in frame.select("i", split_csv_fields("line").alias("fields")).orderBy("i").collect()]
    assert got == [["1", long, "2"], ['"abc"def', "1"], ['ab"c,d"e', "1"], ["1", '"open, quote'], ['say "hi"', ""]]


def test_a_line_break_after_a_number_is_no_number(spark):
    row = spark.range(1).select(is_whole_int32(F.lit("5\r")).alias("whole"), read_double(F.lit("5\n ")).alias("number")).first()
    assert (row.whole, row.number) == (False, None)
