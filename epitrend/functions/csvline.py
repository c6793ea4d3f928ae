"""Splitting a delivered CSV line into fields, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: plain text and double-quoted runs (a doubled
# quote stands for one, an open quote runs to the end) up to the next comma outside
# quotes. The possessive quantifiers never step back, so fields of any length are
# read without recursion. The line is read with a comma put in front, so every
# match is non-empty and an empty first field is not skipped.
_FIELD = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|\z))*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_csv_fields(line: Column | str) -> Column:
    """Array of the line's fields: split at commas outside double quotes, quotes removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1), _unquote)
