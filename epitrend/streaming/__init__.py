"""Structured Streaming jobs over landed report lines."""

from epitrend.streaming.daily_files import (
    latest_snapshots,
    read_landed_lines,
    stream_closed_day_totals,
    stream_daily_files,
    stream_future_dated_lines,
    stream_world_daily_totals,
    world_daily_totals_state,
)

__all__ = [
    "latest_snapshots",
    "read_landed_lines",
    "stream_closed_day_totals",
    "stream_daily_files",
    "stream_future_dated_lines",
    "stream_world_daily_totals",
    "world_daily_totals_state",
]
