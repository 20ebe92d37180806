"""Rules over rows that did not arrive too late, judged once the watermark has passed.

When a row arrives, the watermark is the newest ``ts`` among earlier arrivals minus a delay;
rows at or behind it are set aside. What lies at or behind the watermark after a micro-batch
can thus never change again. The timely rows are kept in slices of time, and each micro-batch
takes up the stretch that the watermark has passed since the last one. The batch operators
judge this stretch, and split busy accounts and tags by time. From stretch to stretch go only
the records just before it (alerts), or one row per open session (sessions).

A stream ends with a marker posted by :func:`streamlens.streaming.jobs.drain`, which moves
the watermark past everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.fraud import alert_condition
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.lookup import sized_for_broadcast
from streamlens.operators.ordered import ordered_records, sessions
from streamlens.operators.tokens import tokenize
from streamlens.sources.tables import SCHEMAS, read_stream
from streamlens.streaming.alerts import ALERT_COLUMNS, judge_blocks, own_and_next_blocks
from streamlens.streaming.sinks import start, write_batch_once
from streamlens.streaming.sliced import SlicedTable, time_slice

SESSION_SCHEMA = "word string, session_start timestamp, session_end timestamp, freq bigint"
SLICE_SECONDS = 3600


def _us(ts: str) -> Column:
    return F.unix_micros(ts)


def passed_rows_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    late: str,
    checkpoint: str,
    delay_seconds: float,
    required: tuple[str, ...],
    handle: Callable[[Callable[[int], DataFrame], int | None, int | None, int], None],
    control: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Call ``handle(rows, after, upto, batch_id)`` per micro-batch: the watermark moved from
    ``after`` to ``upto`` (epoch microseconds, None before any row), and ``rows(before)`` gives
    the timely rows behind it that are newer than ``after`` minus ``before`` microseconds.

    Late rows go to ``late`` with their watermark. A replay counts as its first arrival; rows
    missing any of ``required`` are ignored. ``control`` may add end-of-input markers.
    """
    timely = SlicedTable(spark, f"{checkpoint.rstrip('/')}/timely-rows", SCHEMAS[table], time_slice("ts", SLICE_SECONDS))
    columns = [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",")]
    delay_us = int(delay_seconds * 1_000_000)

    def fb(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if not timely.has(batch_id):
                usable = df.filter(" AND ".join(f"{c} IS NOT NULL" for c in ("seq", *required)))
                newest = timely.memo.get("newest")
                earlier = None if newest is None else F.timestamp_micros(F.lit(newest))
                marked = with_arrival_watermark(usable, delay_seconds, earlier_max=earlier)
                behind = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
                write_batch_once(marked.filter(behind).select(*columns, "watermark"), late, batch_id)
                markers = df.filter("seq IS NULL")
                seen = [newest, usable.agg(F.max(_us("ts"))).first()[0], markers.agg(F.max(_us("ts"))).first()[0]]
                memo = {"newest": max((v for v in seen if v is not None), default=None), "before": newest}
                timely.append(marked.filter(~behind).select(columns), batch_id, memo)
        finally:
            df.unpersist()
        after, upto = (None if timely.memo.get(k) is None else timely.memo[k] - delay_us for k in ("before", "newest"))

        def rows(before: int) -> DataFrame:
            width, first = SLICE_SECONDS * 1_000_000, -(1 << 62) if after is None else after - before
            return timely.read_between(first // width, upto // width).filter(_us("ts").between(first + 1, upto))

        if upto is not None and upto != after:
            handle(rows, after, upto, batch_id)

    records = control(read_stream(spark, input_dir, table, max_files_per_trigger)).dropDuplicates(["seq"])
    return start(records.writeStream.foreachBatch(fb).option("checkpointLocation", f"{checkpoint.rstrip('/')}/rows"), trigger)


def alert_writer(alerts: str, small_below: float, large_above: float, within_seconds: float):
    """Append the alerts among the rows passed to the table ``alerts``."""
    width_us = max(1, int(within_seconds * 1_000_000))
    rule = alert_condition(small_below, large_above, within_seconds)

    def handle(rows, after: int | None, upto: int, batch_id: int) -> None:
        near = rows(2 * width_us)
        new = near if after is None else near.filter(_us("ts") > after)
        found = judge_blocks(near, own_and_next_blocks(new, width_us), width_us, rule)
        write_batch_once((found if after is None else found.filter(_us("ts") > after)).select(ALERT_COLUMNS), alerts, batch_id)

    return handle


def session_writer(spark: SparkSession, output: str, checkpoint: str, gap_seconds: float):
    """Append the sessions of tags that the watermark has passed to ``output``."""
    open_ = SlicedTable(spark, f"{checkpoint.rstrip('/')}/open-sessions", SESSION_SCHEMA, F.pmod(F.xxhash64("word"), F.lit(8)))

    def handle(rows, after: int | None, upto: int, batch_id: int) -> None:
        if open_.has(batch_id):
            return
        events = tokenize(rows(0), sep=",", keep=("seq", "ts"))
        fresh = sessions(ordered_records(events, ["word"], order=("ts", "seq", "pos"), dedup_on=None), gap_seconds, [F.count(F.lit(1)).alias("freq")])
        # All rows newer than a session that is still open come in this stretch or later, and
        # only a tag's first new session can lie close enough to continue it.
        carried = open_.read()
        known = sized_for_broadcast(carried.select("word", F.col("session_start").alias("_start"), F.col("session_end").alias("_end")))
        joined = fresh.join(known, "word", "left")
        start_ = F.when(F.col("session_start") <= F.col("_end"), F.col("_start")).otherwise(F.col("session_start"))
        pieces = joined.select("word", start_.alias("session_start"), "session_end", "freq").unionByName(carried)
        now = pieces.groupBy("word", "session_start").agg(F.max("session_end").alias("session_end"), F.sum("freq").alias("freq"))
        now = now.select("word", "session_start", "session_end", "freq").persist()
        try:
            write_batch_once(now.filter(_us("session_end") <= upto), output, batch_id)
            still = now.filter(_us("session_end") > upto)
            open_.replace(carried.select("word").unionAll(still.select("word")), still, batch_id)
        finally:
            now.unpersist()

    return handle
