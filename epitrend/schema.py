"""Fixed schemas of the observation table, the delivered report lines and the extracts."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the observation table, in file order.
SNO = "SNo"
DATE = "ObservationDate"
PROVINCE = "ProvinceOrState"
COUNTRY = "CountryOrRegion"
LAST_UPDATE = "LastUpdate"
CONFIRMED = "Confirmed"
DEATHS = "Deaths"
RECOVERED = "Recovered"

OBSERVATION_COLUMNS = (SNO, DATE, PROVINCE, COUNTRY, LAST_UPDATE, CONFIRMED, DEATHS, RECOVERED)
COUNTERS = (CONFIRMED, DEATHS, RECOVERED)

# A location is a (country, province) pair compared as exact strings; NULL is a value of its own.
LOCATION = (COUNTRY, PROVINCE)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(SNO, T.LongType()),
        T.StructField(DATE, T.DateType()),
        T.StructField(PROVINCE, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(LAST_UPDATE, T.StringType()),
        T.StructField(CONFIRMED, T.IntegerType()),
        T.StructField(DEATHS, T.IntegerType()),
        T.StructField(RECOVERED, T.IntegerType()),
    ]
)

# Header line of a delivered daily report file.
REPORT_FILE_HEADER = "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        # Landing times are wall-clock times without a zone, so dates taken from
        # them do not move with the session time zone.
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

# Headerless extracts are read as text fields _c0.._c3.
EXTRACT_FIELDS = ("_c0", "_c1", "_c2", "_c3")

EXTRACTS_SCHEMA = T.StructType(
    [T.StructField("extract", T.StringType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS]
)

# The eight extract files a dashboard reads, with the number of fields of each layout.
EXTRACT_LAYOUTS = {
    "country_month_cfr.csv": 3,
    "country_deaths.csv": 2,
    "country_cases.csv": 2,
    "daily_new_cases.csv": 2,
    "country_cfr.csv": 2,
    "world_monthly_cfr.csv": 4,
    "monthly_new_cases.csv": 2,
    "monthly_cumulative_cases.csv": 2,
}

# The fields of each extract that hold numbers; the others hold text.
EXTRACT_NUMBERS = {name: ("_c1",) for name in EXTRACT_LAYOUTS} | {
    "country_month_cfr.csv": ("_c2",),
    "world_monthly_cfr.csv": ("_c1", "_c2", "_c3"),
}

ALIASES_SCHEMA = T.StructType(
    [T.StructField("alias", T.StringType(), False), T.StructField("country", T.StringType(), False)]
)
