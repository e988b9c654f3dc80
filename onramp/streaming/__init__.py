"""Structured Streaming versions of the split, dedup, first-event, hourly,
lateness and weekly-conversion jobs over arriving JSON Lines files."""
