"""Record hygiene: replays and unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task holds after a shuffle by key, on average.
TASK_ROWS = 200_000


#: Batches that each task gets on average in :func:`in_batches`: enough to give all tasks similar shares.
TASK_BATCHES = 64


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """As many tasks as there is work for, so that a task needs no more memory when the
    table grows. ``rows`` spares counting ``df``."""
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def dealt_by(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Partition rows by ``keys`` into :func:`tasks_for` tasks."""
    return df.repartition(tasks_for(df, rows), *keys)


def in_batches(df: DataFrame, key: str, tasks: int, batch: str) -> DataFrame:
    """Partition rows into ``tasks`` by a new column ``batch``, which follows from ``key``.

    Spark aggregates by ``batch`` and any other columns without another shuffle, so rows can
    be combined within their task before they are dealt out again.
    """
    return df.withColumn(batch, F.pmod(F.xxhash64(key), F.lit(TASK_BATCHES * tasks))).repartition(tasks, batch)


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per ``seq``.

    Feeds replay records, and rows sharing a ``seq`` are identical copies, so dropping
    whole-row duplicates is the same as keeping one row per ``seq``. Whole-row keys let
    Spark use a hash aggregate (keeping ``first()`` of a string column would force a
    sort-based one). Rows are dealt out by ``seq`` first: nearly all are different, so
    looking for copies before the shuffle would only hold whole input files in memory. The
    shuffle has no hot key because ``seq`` is unique per record.
    """
    if seq not in df.columns:
        raise ValueError(f"no column {seq}")
    return dealt_by(df, seq).distinct()


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every one of ``cols`` is set (a filter Parquet scans push down)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)
