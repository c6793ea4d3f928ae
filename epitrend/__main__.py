"""Run one job from the shell: ``python -m epitrend <job> <tables_dir> [--param K=V] [--out PATH]``.

Without ``--out`` the first rows are printed, followed by the tables that the
report is read together with; with it the result is written as
Parquet (or as one headerless CSV with ``--csv``). The session comes from
``spark-submit`` or the environment; no master or partition count is set here.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from epitrend import jobs
from epitrend.sources.csv_files import write_extract


# Tables that a report is read together with: printed after it, with these parameters.
SHOWN_WITH = {
    "worldwide_deaths": {"top_countries_by_deaths": {"n": 5}},
    "worldwide_cases": {"top_countries_by_cases": {"n": 20}},
    "cfr_by_country_month": {"top_location_by_cases": {}},
    "world_monthly_cfr": {"location_month_peaks": {}, "world_monthly_cumulative": {}, "world_monthly_previous": {}},
}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def parse_param(text: str) -> tuple[str, object]:
    """``name=value``; the value is read as a Python literal when it is one (5, 0.02, None), else as text."""
    name, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return name.strip(), value


def main(argv: list[str] | None = None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="epitrend", description=__doc__)
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets (any Hadoop URI)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--csv", action="store_true", help="write one headerless CSV instead of Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument(
        "--param", action="append", default=[], help="report parameter as name=value, e.g. month=5-2021"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"epitrend-{args.job}").getOrCreate()
    params = dict(parse_param(p) for p in args.param)
    result = catalogue[args.job](spark, args.tables_dir, **params)
    if args.out and args.csv:
        write_extract(result, args.out, single_file=True)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
        for name, settings in SHOWN_WITH.get(args.job, {}).items():
            print(name)
            catalogue[name](spark, args.tables_dir, **settings).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
