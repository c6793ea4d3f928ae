"""Sources and sinks: stored tables, CSV files, delivered report lines and extracts."""
from epitrend.sources.lines import is_data_line, parse_record, rejection_reason
from epitrend.sources.tables import (
    extract_lines,
    read_country_aliases,
    read_observation_lines,
    read_observations,
    read_report_extracts,
    table_path,
)

__all__ = [
    "extract_lines",
    "is_data_line",
    "parse_record",
    "read_country_aliases",
    "read_observation_lines",
    "read_observations",
    "read_report_extracts",
    "rejection_reason",
    "table_path",
]
