"""Reading the stored tables: observations, report lines, extracts and country aliases.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every reader binds the fixed schema, so a scan reads only the columns a query
uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.schema import (
    ALIASES_SCHEMA,
    EXTRACT_FIELDS,
    EXTRACTS_SCHEMA,
    LINES_SCHEMA,
    OBSERVATION_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a table folder (any Hadoop URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with the fixed eight-column schema."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(table_path(tables_dir, "observations"))


def read_observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered report lines: file_name, line_no, line, landed_at."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(tables_dir, "observation_lines"))


def read_report_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stacked report extracts, one row per line, every field as text."""
    return spark.read.schema(EXTRACTS_SCHEMA).parquet(table_path(tables_dir, "report_extracts"))


def read_country_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older or alternative country names mapped to the current name."""
    return spark.read.schema(ALIASES_SCHEMA).parquet(table_path(tables_dir, "country_aliases"))


def extract_lines(extracts: DataFrame, extract: str) -> DataFrame:
    """The text fields _c0.._c3 of one extract's lines, from the stacked extract table."""
    return extracts.where(F.col("extract") == F.lit(extract)).select(*EXTRACT_FIELDS)
