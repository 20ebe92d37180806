"""Rendering of results as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leaderboard entry: leading space, then rank, word and count, then a newline.
REPORT_ENTRY = " rank: %d name: %s freq: %d\n"


def report_entry(rank: str | Column, word: str | Column, freq: str | Column) -> Column:
    """One leaderboard line for a ranked word."""
    return F.format_string(REPORT_ENTRY, rank, word, freq)


def join_entries_by_rank(entries: Column) -> Column:
    """Join an array of ``struct(rank, text)`` in rank order into one string."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["text"]), "")


def name_value_label(name: str | Column, value: str | Column) -> Column:
    """``name,value`` where a missing part is written as ``null``."""
    n = F.col(name) if isinstance(name, str) else name
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws(",", F.coalesce(n, F.lit("null")), F.coalesce(v.cast("string"), F.lit("null")))
