"""Word counts per time window from a stream, and rankings that follow them while it runs.

Every micro-batch replaces the counts it changed (:mod:`streamlens.streaming.sliced`). Only the
windows with such counts are ranked again, and their published rows replaced, so a window's
leaderboard stands as soon as its lines have come, and late lines correct it. The cost of a
micro-batch depends on the windows it touches, not on how long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.ranking import rank_report, rank_within
from streamlens.operators.tokens import tokenize
from streamlens.sources.tables import read_stream
from streamlens.streaming.sliced import SlicedTable, time_slice
from streamlens.streaming.sinks import start

WORD_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, freq bigint"
TOP_SCHEMA = "window_end timestamp, rank int, word string, freq bigint"
REPORT_SCHEMA = "window_end timestamp, report string"
TREND_SCHEMA = "hour_start timestamp, rank int, word string, freq bigint, previous bigint"
HOUR_US = 3_600_000_000


def with_event_time(df: DataFrame, allowed_lateness: str, ts: str = "ts") -> DataFrame:
    """Event time for a stream: rows without a ``ts`` are dropped and the watermark
    trails the newest ``ts`` by ``allowed_lateness``."""
    return df.filter(F.col(ts).isNotNull()).withWatermark(ts, allowed_lateness)


def word_window_counts(
    spark: SparkSession,
    input_dir: str,
    size: str,
    slide: str | None = None,
    processing_time: bool = False,
    allowed_lateness: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The stream of word counts per window; run it in update mode. See
    :func:`word_window_counts_stream` for the options."""
    lines = read_stream(spark, input_dir, "word_lines", max_files_per_trigger).dropDuplicates(["seq"])
    if processing_time:
        lines = lines.withColumn("ts", F.current_timestamp())
    lines = lines.filter(F.col("ts").isNotNull() & F.col("line").isNotNull())
    if allowed_lateness:
        lines = with_event_time(lines, allowed_lateness)
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = tokenize(lines, keep=("ts",)).groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("freq"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "freq")


def keep_current(df: DataFrame, table: str, schema: str, keys: list[str], checkpoint: str, trigger: dict | None = None, then=None):
    """Run an update-mode aggregate, keeping the newest row per key in ``table``; the first of
    ``keys`` is a timestamp. ``then(changed, current, batch_id)`` may follow up on each
    micro-batch: it gets the rows that changed and the table."""
    current = SlicedTable(df.sparkSession, table, schema, time_slice(keys[0]))

    def update(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            current.replace(changed.select(keys), changed, batch_id)
            if then:
                then(changed, current, batch_id)
        finally:
            changed.unpersist()

    return start(df.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint), trigger)


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table written by :func:`keep_current` or beside it."""
    return SlicedTable(spark, table, schema, F.lit(0)).read()


def word_window_counts_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    size: str = "5 seconds",
    slide: str | None = None,
    processing_time: bool = False,
    allowed_lateness: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Word counts per time window streamed into ``output``, one row per window and word,
    replaced as rows arrive.

    By default every row counts, however late, so there is no watermark and the state
    keeps every window. With ``allowed_lateness`` the state of windows that end behind the
    watermark is dropped (bounded state) and rows that late are no longer counted. With
    ``processing_time`` the window is the arrival time (one timestamp per micro-batch)
    instead of the line's ``ts``, so lines without a ``ts`` count too.
    """
    counts = word_window_counts(spark, input_dir, size, slide, processing_time, allowed_lateness, max_files_per_trigger)
    return keep_current(counts, output, WORD_COUNT_SCHEMA, ["window_start", "word"], f"{checkpoint.rstrip('/')}/counts", trigger)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts of a word-count stream: window_start, window_end, word, freq."""
    return read_current(spark, output, WORD_COUNT_SCHEMA)


def read_top_words(spark: SparkSession, output: str, k: int) -> DataFrame:
    """The ``k`` most frequent words per window of a word-count stream."""
    return rank_within(read_word_counts(spark, output), ["window_end"], "freq", "word", k).select("window_end", "rank", "word", "freq")


def read_top_reports(spark: SparkSession, output: str, k: int) -> DataFrame:
    """One leaderboard text per window of a word-count stream: window_end, report."""
    return rank_report(read_top_words(spark, output, k), "window_end")


def publish_reports(spark: SparkSession, counts: str, reports: str, k: int) -> DataFrame:
    """Write the current leaderboard text of every window of a word-count stream to the new
    folder ``reports`` and return it."""
    read_top_reports(spark, counts, k).write.parquet(reports)
    return spark.read.parquet(reports)


def leaderboard_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    k: int = 5,
    processing_time: bool = False,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Keep the ``k`` most frequent words of every window, and one leaderboard text, while
    lines arrive.

    ``output`` gets three tables: ``counts`` (all words), ``top`` (:func:`read_leaders`) and
    ``reports`` (:func:`read_reports`). A window appears with the micro-batch that brings its
    first line, shows the standing so far, and is replaced whenever further lines change it.
    """
    root = output.rstrip("/")
    top = SlicedTable(spark, f"{root}/top", TOP_SCHEMA, time_slice("window_end"))
    reports = SlicedTable(spark, f"{root}/reports", REPORT_SCHEMA, time_slice("window_end"))

    def rank_again(changed: DataFrame, counts: SlicedTable, batch_id: int) -> None:
        windows = changed.select("window_start", "window_end").distinct()
        near = counts.read_near(windows).join(windows, ["window_start", "window_end"], "left_semi")
        leaders = rank_within(near, ["window_end"], "freq", "word", k).select("window_end", "rank", "word", "freq")
        top.replace(windows.select("window_end"), leaders, batch_id)
        standing = top.read_near(windows).join(windows, "window_end", "left_semi")
        reports.replace(windows.select("window_end"), rank_report(standing, "window_end"), batch_id)

    counts = word_window_counts(spark, input_dir, size, slide, processing_time, None, max_files_per_trigger)
    return keep_current(counts, f"{root}/counts", WORD_COUNT_SCHEMA, ["window_start", "word"], f"{checkpoint.rstrip('/')}/counts", trigger, rank_again)


def read_leaders(spark: SparkSession, output: str) -> DataFrame:
    """The current top words of :func:`leaderboard_stream`: window_end, rank, word, freq."""
    return read_current(spark, f"{output.rstrip('/')}/top", TOP_SCHEMA)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """The current leaderboard texts of :func:`leaderboard_stream`: window_end, report."""
    return read_current(spark, f"{output.rstrip('/')}/reports", REPORT_SCHEMA)


def _hours_later(ts: str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours * HOUR_US)).alias(ts)


def trending_words_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    k: int = 10,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Keep, per UTC hour, the ``k`` words whose count rose most over the hour before.

    A line changes its own hour and is the past of the next one, so both are ranked again.
    ``output`` gets the tables ``counts`` and ``trends`` (:func:`read_trends`). Hours in which
    no word rose have no rows.
    """
    root = output.rstrip("/")
    trends = SlicedTable(spark, f"{root}/trends", TREND_SCHEMA, time_slice("hour_start", 86_400))

    def rank_again(changed: DataFrame, counts: SlicedTable, batch_id: int) -> None:
        touched = changed.select("window_start").distinct()
        hours = touched.unionAll(touched.select(_hours_later("window_start", 1))).distinct()
        known = counts.read_near(hours.unionAll(hours.select(_hours_later("window_start", -1)))).select("window_start", "word", "freq")
        before = known.select(_hours_later("window_start", 1), "word", F.col("freq").alias("previous"))
        rises = known.join(hours, "window_start", "left_semi").join(before, ["window_start", "word"], "left").fillna(0, ["previous"])
        rises = rises.withColumn("rise", F.col("freq") - F.col("previous")).filter("rise > 0").withColumnRenamed("window_start", "hour_start")
        top = rank_within(rises, ["hour_start"], "rise", "word", k).select("hour_start", "rank", "word", "freq", "previous")
        trends.replace(hours.select(F.col("window_start").alias("hour_start")), top, batch_id)

    counts = word_window_counts(spark, input_dir, "1 hour", max_files_per_trigger=max_files_per_trigger)
    return keep_current(counts, f"{root}/counts", WORD_COUNT_SCHEMA, ["window_start", "word"], f"{checkpoint.rstrip('/')}/counts", trigger, rank_again)


def read_trends(spark: SparkSession, output: str) -> DataFrame:
    """The current rows of :func:`trending_words_stream`: hour_start, rank, word, freq, previous."""
    return read_current(spark, f"{output.rstrip('/')}/trends", TREND_SCHEMA)
