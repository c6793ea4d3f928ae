"""Reference SQL kept beside the plans: independent statements of what a report returns.

Each ``<report>.sql`` file in this folder states one report in plain SQL over
tables registered under their own names (``observations``, ``report_extracts``,
...). The test suite runs them on DuckDB and compares the rows with the Spark
plan's result.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    """The reference SQL of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
