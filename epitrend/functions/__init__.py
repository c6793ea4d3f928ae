"""Scalar column expressions built from Spark's own functions."""

from epitrend.functions.csvline import split_csv_fields
from epitrend.functions.names import clean_name, name_key, nfc
from epitrend.functions.numbers import (
    cast_numeric,
    difference,
    floor_count,
    is_whole_int32,
    middle,
    null_to_zero,
    read_double,
    read_whole,
    safe_ratio,
)
from epitrend.functions.periods import (
    DAY_LABEL,
    ISO_MONTH,
    MONTH_LABEL,
    month_start,
    period_label,
)
from epitrend.functions.timestamps import parse_update_time

__all__ = [
    "DAY_LABEL",
    "ISO_MONTH",
    "MONTH_LABEL",
    "cast_numeric",
    "difference",
    "floor_count",
    "clean_name",
    "is_whole_int32",
    "middle",
    "month_start",
    "name_key",
    "nfc",
    "null_to_zero",
    "parse_update_time",
    "period_label",
    "read_double",
    "read_whole",
    "safe_ratio",
    "split_csv_fields",
]
