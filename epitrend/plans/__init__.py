"""Query plans: each function composes operators into one report over input DataFrames.

- ``world``: monthly and daily world totals, increments and case fatality ratios.
- ``totals``: one-row world totals and the raw checksum.
- ``countries``: country and location rankings, ratios and daily, weekly or monthly series.
- ``dashboard``: typed series from headerless report extracts.
- ``ingest``: delivered lines to typed rows, quarantine, delivery audit, merge and refresh.
- ``updates``: the merge applied in place to stored, partitioned tables.
- ``quality``: corrections, conflicting snapshots, name variants, gaps, profiles, dedupe, cleaning.
- ``trends``: monotone repair, approximate monitors, growth fits and forecasts.
- ``export``: the eight report extracts a dashboard reads.
- ``primitives``: each building block on its own over the whole table.
"""
