"""One name per country: Unicode form, surrounding space, case and older names made uniform.

Which spelling stands for which country is worked out over the distinct
spellings only. That mapping is a small stored table (a row per published
spelling), which is sent to the rows, so that the rows themselves stay where they are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.names import clean_name
from epitrend.schema import COUNTRY, PROVINCE
from epitrend.sources.store import materialise

# The alias table is kept by hand; a larger one is surely the wrong table.
MOST_ALIASES = 100_000

# Up to this many spellings, some 20 MB, go to every executor; with more of them the rows are shuffled instead.
MOST_SENT = 200_000


def final_names(aliases: dict[str, tuple[str, str]]) -> dict[str, str]:
    """The name each alias ends at when aliases of aliases are followed.

    ``aliases`` maps an alias's key to its country and that country's key.
    Aliases that lead back to each other all become the smallest of their countries.
    """
    ends = {}
    for alias in aliases:
        path, key = {}, alias
        while key in aliases and key not in path and key not in ends:
            path[key] = len(path)
            name, key = aliases[key]
        if key in ends:
            name = ends[key]
        elif key in path:
            name = min(aliases[k][0] for k, place in path.items() if place >= path[key])
        ends.update(dict.fromkeys(path, name))
    return ends


def _alias_table(aliases: DataFrame) -> DataFrame:
    """Lower-case aliases (``akey``) with the name they end at (``target``)."""
    cleaned = aliases.select(F.lower(clean_name("alias")).alias("akey"), clean_name("country").alias("target"))
    rows = cleaned.groupBy("akey").agg(F.min("target").alias("target")).withColumn("tkey", F.lower("target"))
    held = rows.limit(MOST_ALIASES + 1).collect()
    if len(held) > MOST_ALIASES:
        raise ValueError(f"more than {MOST_ALIASES} aliases: not a table of country names")
    ends = final_names({r["akey"]: (r["target"], r["tkey"]) for r in held if r["akey"] is not None})
    columns = {"akey": list(ends), "target": list(ends.values())}
    return aliases.sparkSession.createDataFrame(pa.table(columns, pa.schema([("akey", pa.string()), ("target", pa.string())])))


def country_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each published spelling (``raw``) in ``rows`` with the name its country goes by (``canonical``).

    A cleaned spelling equal to an alias, ignoring case, takes the name the alias
    ends at. Names equal ignoring case are then written as their most frequent
    spelling among the rows, ties to the smallest in code-point order.
    """
    spellings = rows.groupBy(F.col(COUNTRY).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    cleaned = spellings.withColumn("c", clean_name("raw"))
    mapped = cleaned.join(_alias_table(aliases), F.lower("c") == F.col("akey"), "left").select(
        "raw", "n", F.coalesce("target", "c").alias("c")
    )
    freq = mapped.groupBy(F.lower("c").alias("k"), "c").agg(F.sum("n").alias("freq"))
    rank = F.row_number().over(Window.partitionBy("k").orderBy(F.col("freq").desc(), F.col("c").asc()))
    best = freq.withColumn("_r", rank).where(F.col("_r") == 1).select("k", F.col("c").alias("canonical"))
    return mapped.join(best, F.lower("c") == F.col("k")).select("raw", "canonical")


def unify_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """The same rows and columns with cleaned provinces (empty ones NULL) and one name per country.

    Rows without a country are dropped. Doing it twice changes nothing.
    """
    named = rows.where(F.col(COUNTRY).isNotNull())
    names = materialise(rows.sparkSession, country_names(named, aliases))
    if names.count() <= MOST_SENT:
        names = F.broadcast(names)
    changed = {COUNTRY: F.col("canonical"), PROVINCE: F.nullif(clean_name(PROVINCE), F.lit(""))}
    return named.join(names, F.col(COUNTRY) == F.col("raw")).select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in rows.columns]
    )
