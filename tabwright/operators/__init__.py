"""Reusable DataFrame operators: ordering and ordinals, ordered tracks, statistics and
table changes. Each takes and returns DataFrames (or Columns) and never collects rows."""
