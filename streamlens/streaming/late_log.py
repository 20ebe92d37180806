"""A log of the records that arrive behind newer ones, for every event feed.

The newest ``ts`` that a feed has brought so far is committed together with each micro-batch's
log rows and carried to the next one, so the log does not depend on how a feed is cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import seconds_between
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.sources.tables import read_stream
from streamlens.streaming.sliced import SlicedTable, time_slice
from streamlens.streaming.paths import fresh_dir
from streamlens.streaming.sinks import start

FEEDS = ("account_txns", "word_lines", "tag_lines", "number_lines")
LOG_SCHEMA = "seq bigint, ts timestamp, newest_ts timestamp, behind_seconds double"


def late_record_stream(
    spark: SparkSession, feed: str, input_dir: str, log: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Append the late records of one feed to ``log``: those with a ``ts`` before the newest
    that arrived earlier. A replay counts as its first arrival, records without a ``ts`` are
    ignored, and files are expected to arrive in ``seq`` order."""
    table = _table(spark, log, feed)

    def note_late(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            before = table.memo.get("newest")
            newest = max(filter(None, (before, df.agg(F.max(F.unix_micros("ts"))).first()[0])), default=None)
            marked = with_arrival_watermark(df, 0, name="newest_ts", earlier_max=None if before is None else F.timestamp_micros(F.lit(before)))
            late = marked.filter("ts < newest_ts").withColumn("behind_seconds", seconds_between("newest_ts", "ts"))
            table.append(late.select("seq", "ts", "newest_ts", "behind_seconds"), batch_id, memo={"newest": newest})
        finally:
            df.unpersist()

    records = read_stream(spark, input_dir, feed, max_files_per_trigger).select("seq", "ts").filter("ts IS NOT NULL").dropDuplicates(["seq"])
    return start(records.writeStream.foreachBatch(note_late).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{feed}"), trigger)


def _table(spark: SparkSession, log: str, feed: str) -> SlicedTable:
    return SlicedTable(spark, f"{log.rstrip('/')}/{feed}", LOG_SCHEMA, time_slice("ts", 86_400))


def late_record_log(
    spark: SparkSession, inputs: dict[str, str], log: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> list:
    """Log the late records of several feeds; ``inputs`` gives the folder of each feed."""
    return [late_record_stream(spark, feed, folder, log, checkpoint, trigger, max_files_per_trigger) for feed, folder in inputs.items()]


def read_late_records(spark: SparkSession, log: str) -> DataFrame:
    """The log: feed, seq, ts, newest_ts, behind_seconds."""
    columns = ["feed", "seq", "ts", "newest_ts", "behind_seconds"]
    return reduce(DataFrame.unionAll, [_table(spark, log, feed).read().withColumn("feed", F.lit(feed)).select(columns) for feed in FEEDS])


def late_record_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every late record of the four event feeds, with how far it was behind."""
    root = fresh_dir(spark, "late_records")
    late_record_log(spark, dict.fromkeys(FEEDS, tables_dir), f"{root}/log", f"{root}/ck")
    return read_late_records(spark, f"{root}/log")
