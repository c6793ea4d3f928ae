"""Parsing the LastUpdate text of published records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two shapes LastUpdate is published in: ISO date and time (a space or 'T' between), or 'MM/dd/yyyy HH:mm'.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SLASHED = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def parse_update_time(text: Column | str) -> Column:
    """LastUpdate as the wall-clock time it states, without a zone; NULL when the text has no published form.

    No session time zone takes part, so an hour that clocks skip in some zone
    keeps its place among the others. Dates that do not exist give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(t, _SLASHED, "$3-$1-$2 $4:00")
    return F.when(iso.rlike(_ISO), iso.try_cast("timestamp_ntz"))
