"""Normalising place names: Unicode form, surrounding white space and case."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.workers import ship_with_tasks

# Text made only of ASCII characters is already in NFC form.
_NON_ASCII = r"[^\x00-\x7F]"
_SURROUNDING_SPACE = r"(?U)^\s+|\s+\z"


@F.pandas_udf(T.StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(name: Column | str) -> Column:
    """Unicode NFC form of a name.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched pandas
    UDF. Only values holding a non-ASCII character are handed over; ASCII text is
    already normalised and crosses to Python as NULL, which costs one validity bit.
    """
    c = F.col(name) if isinstance(name, str) else name
    needs = c.rlike(_NON_ASCII)
    return F.when(needs, _nfc_batch(F.when(needs, c))).otherwise(c)


def clean_name(name: Column | str) -> Column:
    """NFC form with surrounding white space removed."""
    return F.regexp_replace(nfc(name), _SURROUNDING_SPACE, "")


def name_key(name: Column | str) -> Column:
    """Comparison key of a name: cleaned and lower-cased."""
    return F.lower(clean_name(name))


ship_with_tasks(__name__)
