"""Tag sessions and running tag counts from a stream in which no line is too late.

Every micro-batch saves the lines that no earlier one brought, by UTC day. What these lines
can change is worked out anew with the batch operators, which split busy tags by time:

* **Sessions** are merged with the stored sessions they touch. A session is published once
  a line newer than its end has come; late lines that extend, join or open closed sessions
  publish them anew and withdraw the old rows (``change`` -1).
* **Running counts** are taken again from the day of a tag's oldest new occurrence on, on
  top of the stored counts of earlier days; the newest row of a tag and count holds.

Lines in time order thus cost a look at the current day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.time import utc_day
from streamlens.operators.ordered import ordered_records, sessions, with_running
from streamlens.operators.tokens import tokenize
from streamlens.sources.tables import LINE_SCHEMA, read_stream
from streamlens.streaming.sinks import batch_written, read_batches, read_latest, start, write_batch_once

SESSION_SCHEMA = "word string, session_start timestamp, session_end timestamp, freq bigint"
SESSION_COLUMNS = ["word", "session_start", "session_end", "freq"]
EVERY_SCHEMA = "word string, total bigint, at_ts timestamp"
STORED_SCHEMA = f"{LINE_SCHEMA}, day date"
ORDER = ("ts", "seq", "pos")
END_OF_TIME = "9999-01-01 00:00:00"


def save_new_lines(spark: SparkSession, df: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Add the complete lines of a micro-batch that no earlier one brought to the table
    ``seen``, and return their tags: seq, ts, day, pos, word."""
    lines = df.filter("ts IS NOT NULL AND line IS NOT NULL").withColumn("day", utc_day("ts"))
    first, last = lines.agg(F.min("day"), F.max("day")).first()
    earlier = read_batches(df.sparkSession, seen, STORED_SCHEMA).filter((F.col("batch_id") < batch_id) & F.col("day").between(first, last))
    write_batch_once(lines.distinct().join(earlier.select("day", "seq"), ["day", "seq"], "left_anti"), seen, batch_id, partition_by=["day"])
    return _tags(read_batches(spark, seen, STORED_SCHEMA).filter(F.col("batch_id") == batch_id))


def _tags(lines: DataFrame) -> DataFrame:
    return tokenize(lines, sep=",", keep=("seq", "ts", "day"))


def _standing(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*SESSION_COLUMNS).agg(F.sum("change").alias("n")).filter("n > 0").drop("n")


def _changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """What turns ``before`` into ``now``: rows with ``change`` 1 or -1."""
    both = now.select(*SESSION_COLUMNS, F.lit(1).alias("change")).unionByName(before.select(*SESSION_COLUMNS, F.lit(-1).alias("change")))
    return both.groupBy(*SESSION_COLUMNS).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0")


def merged_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions of one tag that overlap or touch become one."""
    order = Window.partitionBy("word").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("session_start") > reach), 1).otherwise(0)
    numbered = pieces.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("word", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("freq").alias("freq")
    )
    return merged.drop("_session")


def read_tag_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The published sessions that stand: word, session_start, session_end, freq."""
    return _standing(read_batches(spark, output, f"{SESSION_SCHEMA}, change int"))


def tag_session_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    gap_seconds: float = 5,
    end_of_input: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Publish each tag's activity sessions in ``output`` once they have closed;
    :func:`read_tag_sessions` reads them. With ``end_of_input``, a run to completion also
    publishes the sessions still open at its end; from then on sessions are published at once and corrected."""
    root = checkpoint.rstrip("/")
    seen, known, clock = f"{root}/lines", f"{root}/known", f"{root}/clock"
    schema = f"{SESSION_SCHEMA}, change int"

    def merge(df: DataFrame, batch_id: int) -> None:
        if batch_written(spark, output, batch_id):
            return
        earlier = F.col("batch_id") < batch_id
        new = save_new_lines(spark, df, seen, batch_id)
        fresh = sessions(ordered_records(new, ["word"], order=ORDER, dedup_on=None), gap_seconds, [F.count(F.lit(1)).alias("freq")])
        spans = fresh.groupBy("word").agg(F.min("session_start").alias("_from"), F.max("session_end").alias("_to"))
        old = _standing(read_batches(spark, known, schema).filter(earlier)).join(spans, "word")
        old = old.filter("session_end >= _from AND session_start <= _to").select(SESSION_COLUMNS)
        write_batch_once(_changes(merged_sessions(fresh.select(SESSION_COLUMNS).unionByName(old)), old), known, batch_id)
        write_batch_once(new.agg(F.unix_micros(F.max("ts")).alias("newest")), clock, batch_id)
        times = read_batches(spark, clock, "newest bigint").filter(F.col("batch_id") <= batch_id)
        newest, before = times.agg(F.max("newest"), F.max(F.when(earlier, F.col("newest")))).first()
        end, was_open = F.unix_micros("session_end"), F.lit(True) if before is None else F.unix_micros("session_end") >= before
        states = read_batches(spark, known, schema).filter(F.col("batch_id") <= batch_id).filter(end < F.lit(newest))
        changed = states.filter((F.col("batch_id") == batch_id) & ((F.col("change") > 0) | ~was_open)).select(*SESSION_COLUMNS, "change")
        closing = _standing(states.filter(was_open)).withColumn("change", F.lit(1))
        closing = closing.join(changed.filter("change > 0"), ["word", "session_start"], "left_anti")
        write_batch_once(changed.unionByName(closing), output, batch_id)

    source = read_stream(spark, input_dir, "tag_lines", max_files_per_trigger)
    query = start(source.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/sessions"), trigger)
    if end_of_input and not query.isActive:
        write_batch_once(spark.range(1).select(F.unix_micros(F.lit(END_OF_TIME).cast("timestamp")).alias("newest")), clock, -1)
        write_batch_once(_changes(_standing(read_batches(spark, known, schema)), read_tag_sessions(spark, output)), output, -1)
    return query


def read_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current rows of :func:`tag_every_third_stream`: word, total, at_ts."""
    return read_latest(spark, output, EVERY_SCHEMA, ["word", "total"])


def tag_every_third_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    every: int = 3,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Write (word, total, at_ts) each time a tag's running count reaches a multiple of
    ``every``, counting occurrences in (ts, seq, position) order; a late line writes the
    counts after it anew. :func:`read_tag_counts` reads the current rows."""
    root = checkpoint.rstrip("/")
    seen, daily = f"{root}/lines", f"{root}/daily"

    def count(df: DataFrame, batch_id: int) -> None:
        if batch_written(spark, output, batch_id):
            return
        new = save_new_lines(spark, df, seen, batch_id)
        since = new.groupBy("word").agg(F.min("day").alias("_day"), F.min("ts").alias("_ts"))
        stored = read_batches(spark, daily, "word string, day date, n bigint").filter(F.col("batch_id") < batch_id)
        before = stored.join(since, "word").filter("day < _day").groupBy("word").agg(F.sum("n").alias("_before"))
        first = new.agg(F.min("day")).first()[0]
        lines = read_batches(spark, seen, STORED_SCHEMA).filter((F.col("batch_id") <= batch_id) & (F.col("day") >= F.lit(first)))
        events = _tags(lines).join(since.join(before, "word", "left"), "word").filter("day >= _day")
        placed = with_running(ordered_records(events, ["word"], order=ORDER, dedup_on=None), {}, position="_n")
        totals = placed.withColumn("total", F.col("_n") + F.coalesce("_before", F.lit(0))).filter((F.col("total") % every == 0) & (F.col("ts") >= F.col("_ts")))
        write_batch_once(new.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n")), daily, batch_id)
        write_batch_once(totals.select("word", "total", F.col("ts").alias("at_ts")), output, batch_id)

    source = read_stream(spark, input_dir, "tag_lines", max_files_per_trigger)
    return start(source.writeStream.foreachBatch(count).option("checkpointLocation", f"{root}/counts"), trigger)
