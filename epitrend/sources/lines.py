"""Parsing delivered report lines into typed observation records.

Each line is split and validated with Spark expressions only (regular
expressions, ``try_cast``, ``try_to_date``), so parsing stays inside whole-stage
code generation and runs wherever the lines are, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrend.functions.csvline import split_csv_fields
from epitrend.functions.numbers import is_whole_int32
from epitrend.schema import (
    CONFIRMED,
    COUNTRY,
    DATE,
    DEATHS,
    LAST_UPDATE,
    OBSERVATION_COLUMNS,
    PROVINCE,
    RECOVERED,
    SNO,
)

# Rejection reasons, checked in this order.
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMERIC_FIELDS = {SNO: 0, CONFIRMED: 5, DEATHS: 6, RECOVERED: 7}


def is_data_line(line_no: Column | str = "line_no", line: Column | str = "line") -> Column:
    """A record line: not the header on line 1 of a file and not empty."""
    n = F.col(line_no) if isinstance(line_no, str) else line_no
    t = F.col(line) if isinstance(line, str) else line
    return (n != 1) & (t != "")


def _valid_date(field: Column) -> Column:
    return field.rlike(_DATE_TEXT) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()


def rejection_reason(fields: Column) -> Column:
    """Why a split line is malformed ('field_count', 'bad_date', 'bad_number'), or NULL."""
    date = F.get(fields, 1)
    bad_number = F.lit(False)
    for idx in _NUMERIC_FIELDS.values():
        f = F.get(fields, idx)
        bad_number = bad_number | ~((f == "") | is_whole_int32(f))
    return (
        F.when(F.size(fields) != 8, F.lit(FIELD_COUNT))
        .when(~((date == "") | _valid_date(date)), F.lit(BAD_DATE))
        .when(bad_number, F.lit(BAD_NUMBER))
    )


def parse_record(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` and the eight typed observation columns parsed from a text line.

    A well-formed line gives its fields in order, empty fields as NULL and text
    kept exactly; a malformed line gives NULL in all eight columns.
    """
    fields = split_csv_fields(line)
    staged = df.withColumn("_fields", fields).withColumn("reason", rejection_reason(F.col("_fields")))
    ok = F.col("reason").isNull()

    def field(idx: int) -> Column:
        return F.nullif(F.get(F.col("_fields"), idx), F.lit(""))

    typed = {
        SNO: field(0).try_cast("int"),
        DATE: F.try_to_date(field(1), "yyyy-MM-dd"),
        PROVINCE: field(2),
        COUNTRY: field(3),
        LAST_UPDATE: field(4),
        CONFIRMED: field(5).try_cast("int"),
        DEATHS: field(6).try_cast("int"),
        RECOVERED: field(7).try_cast("int"),
    }
    return staged.select(
        *[c for c in df.columns],
        "reason",
        *[F.when(ok, typed[c]).alias(c) for c in OBSERVATION_COLUMNS],
    )
