"""Period keys and labels: days and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label patterns: month '2-2020', day '2-3-2020', ISO month '2020-02' (no zero padding in the first two).
MONTH_LABEL = "M-yyyy"
DAY_LABEL = "M-d-yyyy"
ISO_MONTH = "yyyy-MM"


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month; NULL stays NULL."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def period_label(date: Column | str, pattern: str) -> Column:
    """Render a date as text with a Spark datetime pattern; NULL stays NULL."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, pattern)
