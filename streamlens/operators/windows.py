"""Time-window aggregates (tumbling, sliding, session).

Windows are half-open ``[start, end)`` and aligned to the epoch, so a row exactly on a
boundary belongs to the later window. Every aggregate here is a hash aggregate with a
map-side partial step: a hot word or account sends one partial row per task to the
shuffle, not its raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Sliding windows in a row that one task counts for its keys in :func:`windowed_count_in_parts`.
RUN_WINDOWS = 8


def _seconds(s: int | str) -> str:
    return f"{s} seconds" if isinstance(s, int) else s


def _micros(s: int | str) -> int:
    return pd.Timedelta(_seconds(s)) // pd.Timedelta(microseconds=1)


def window_column(ts: str, size: int | str, slide: int | str | None = None) -> Column:
    """Epoch-aligned window struct ``(start, end)``; sliding when ``slide`` is given."""
    if slide is None:
        return F.window(ts, _seconds(size))
    return F.window(ts, _seconds(size), _seconds(slide))


def windowed_agg(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int | str,
    aggs: list[Column],
    slide: int | str | None = None,
) -> DataFrame:
    """``aggs`` per window and ``keys``: columns ``window_start``, ``window_end``, keys, aggs.

    Rows with a null ``ts`` belong to no window and are dropped first.
    """
    w = window_column(ts, size, slide)
    out = df.filter(F.col(ts).isNotNull()).groupBy(w.alias("w"), *keys).agg(*aggs)
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *[c for c in out.columns if c not in ("w", *keys)]
    )


def windowed_count(df: DataFrame, key: str, ts: str, size: int | str, slide: int | str | None = None, name: str = "freq") -> DataFrame:
    """Rows per window and ``key`` (tumbling, or sliding with ``slide``)."""
    return windowed_agg(df, [key], ts, size, [F.count(F.lit(1)).alias(name)], slide)


def windowed_count_in_parts(
    df: DataFrame, batch: str, key: str, ts: str, size: int | str, slide: int | str | None, tasks: int, part: str
) -> DataFrame:
    """:func:`windowed_count` in ``tasks`` tasks, however many the session gives a shuffle.

    ``df`` is partitioned by ``batch`` (see :func:`streamlens.operators.records.in_batches`).
    Each batch is first counted by itself, per longest stretch of time that no window cuts,
    so that a hot key sends one row per batch. The new column ``part`` follows from ``key``,
    so a large window is spread over many tasks. Rows that share ``window_end`` and ``part``
    are in the same task, so the parts can be ranked where they are.

    Sliding windows overlap, so stretches are shuffled, and windows put together from them
    afterwards. ``part`` then also tells runs of :data:`RUN_WINDOWS` windows apart; only the
    stretches between two runs are sent to both. There are fewer runs than windows to deal
    out evenly, so they go to twice as many tasks.
    """
    count, total = F.count(F.lit(1)).alias("freq"), F.sum("freq").alias("freq")
    of_key = F.pmod(F.xxhash64(key), F.lit(tasks))
    if slide is None:
        counts = windowed_agg(df, [batch, key], ts, size, [count]).withColumn(part, of_key).repartition(tasks, "window_end", part)
        return counts.groupBy("window_start", "window_end", part, key).agg(total)

    size, slide = _micros(size), _micros(slide)
    pane = math.gcd(size, slide)
    panes = windowed_agg(df, [batch, key], ts, f"{pane} microseconds", [count])
    # Window number n starts n slides after the epoch.
    start = F.unix_micros("window_start")
    first, last = F.ceil((start + pane - size) / slide), F.floor(start / slide)
    runs = F.sequence(F.floor(first / RUN_WINDOWS), F.floor(last / RUN_WINDOWS))
    panes = panes.select("window_start", key, "freq", F.explode(runs).alias("_run"))
    panes = panes.withColumn(part, F.col("_run") * tasks + of_key).drop("_run").repartition(2 * tasks, part)

    lowest = F.floor(F.col(part) / tasks) * RUN_WINDOWS
    in_run = F.sequence(F.greatest(first, lowest), F.least(last, lowest + RUN_WINDOWS - 1))
    counts = panes.select(F.explode(in_run).alias("_n"), part, key, "freq").groupBy("_n", part, key).agg(total)
    begins = F.col("_n") * slide
    return counts.select(
        F.timestamp_micros(begins).alias("window_start"), F.timestamp_micros(begins + size).alias("window_end"), part, key, "freq"
    )


def session_agg(df: DataFrame, keys: list[str], ts: str, gap: int | str, aggs: list[Column]) -> DataFrame:
    """``aggs`` per key and inactivity session.

    A row joins a key's session when it is at most ``gap`` after the session's latest row
    (exactly ``gap`` joins); otherwise it opens a new session. Columns: keys,
    ``session_start`` (first row's ts), ``session_end`` (last row's ts plus gap), aggs.
    A stream sends every row of a key to one task, unless the session setting
    ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition`` is on: then each
    task merges its own sessions before the shuffle.
    """
    sw = F.session_window(ts, _seconds(gap))
    out = df.filter(F.col(ts).isNotNull()).groupBy(*keys, sw.alias("s")).agg(*aggs)
    return out.select(
        *keys,
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        *[c for c in out.columns if c not in ("s", *keys)],
    )
