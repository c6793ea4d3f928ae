"""Reading numbers from text and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain, decimal or exponent-form number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number, optionally signed.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_double(text: Column | str) -> Column:
    """Text as a double after trimming surrounding spaces.

    Plain ('12'), decimal ('0.25') and exponent ('1.5E-02') forms are read; any
    other text, the empty string included, gives NULL, as does NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def read_whole(text: Column | str) -> Column:
    """Text read as a number, then kept as a bigint ('123' and '123.0' both give 123)."""
    return read_double(text).try_cast("bigint")


def is_whole_int32(text: Column | str) -> Column:
    """True when the text is a whole number, optionally signed, within the 32-bit range."""
    t = _col(text)
    return t.rlike(WHOLE_PATTERN) & t.try_cast("int").isNotNull()


def null_to_zero(x: Column | str) -> Column:
    """IFNULL(x, 0)."""
    return F.coalesce(_col(x), F.lit(0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def floor_count(x: Column | str) -> Column:
    """FLOOR of a count: an integer stays the same value, widened to bigint."""
    return F.floor(_col(x)).cast("bigint")


def cast_numeric(text: Column | str, type_name: str = "double") -> Column:
    """Text to 'double' or a whole type ('int', 'bigint'); unreadable text becomes NULL."""
    if type_name == "double":
        return read_double(text)
    return read_double(text).try_cast(type_name)


def difference(a: Column | str, b: Column | str) -> Column:
    """a - b; NULL when either is NULL."""
    return _col(a) - _col(b)


def middle(values: Column | str) -> Column:
    """Median of an array of numbers as a double: the mean of the two middle ones when their count is even."""
    ordered = F.sort_array(values)
    size = F.size(ordered)
    low, high = F.get(ordered, F.floor((size - 1) / 2).cast("int")), F.get(ordered, F.floor(size / 2).cast("int"))
    return (low.cast("double") + high.cast("double")) / 2
