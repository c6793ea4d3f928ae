"""epitrend: analytics over cumulative epidemic time series, as Spark DataFrame jobs.

Dated snapshots of cumulative confirmed cases, deaths and recoveries per country
and province are reduced to world and country totals, daily and monthly
increments, case fatality ratios, rankings and dashboard series, with ingest,
cleaning, quality checks, streaming and export around them.
"""

__version__ = "0.1.0"
