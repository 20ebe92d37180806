"""Restartable streaming jobs.

Each job reads a feed with its fixed schema as a file stream, keeps its progress in a
checkpoint folder, and writes through exactly-once batch-folder sinks
(:mod:`streamlens.streaming.sinks`), so it can be stopped after any micro-batch and
restarted without lost or repeated output. By default a run processes the input present
at its start (``availableNow``) and returns; pass ``trigger={"processingTime": ...}``
to keep it running.

Jobs fall in three groups:

* **Update-mode aggregates** (word counts and leaderboards in
  :mod:`streamlens.streaming.live_words`, integer windows): every row counts, however late.
  State holds every window seen; the output tables hold one row per key.
* **Corrected rules** (fraud alerts in :mod:`streamlens.streaming.alerts`, tag sessions and
  every-third counts in :mod:`streamlens.streaming.tag_streams`): every row counts, placed by
  its ``ts``; late rows correct what was written before.
* **Arrival-watermarked rules** (:mod:`streamlens.streaming.watermarked`): the per-row
  arrival watermark (the newest ``ts`` among earlier arrivals minus a delay) is applied
  exactly, late rows are set aside, and the rules judge what the watermark has passed. :func:`drain`
  closes such a stream for good by posting an end-of-input marker, which moves the watermark past everything.

The ``*_job(spark, tables_dir)`` functions run a job over the tables of a folder with
fresh output and checkpoint folders under ``spark.checkpoint.dir`` and return its
output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.numbers import parsed_int
from streamlens.operators.fraud import LARGE_ABOVE, SMALL_BELOW, WITHIN_SECONDS
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.lookup import latest_by_key, sized_for_broadcast
from streamlens.operators.tokens import tokenize
from streamlens.operators.windows import windowed_count
from streamlens.sources.tables import AGES_SCHEMA, LINE_SCHEMA, SCHEMAS, TXN_SCHEMA, read_stream
from streamlens.sources.text import read_lines
from streamlens.streaming.alerts import ALERT_SCHEMA, fraud_alert_stream, read_alerts
from streamlens.streaming.paths import fresh_dir
from streamlens.streaming.live_words import (
    WORD_COUNT_SCHEMA,
    keep_current,
    leaderboard_stream,
    publish_reports,
    read_current,
    read_leaders,
    read_reports,
    read_top_reports,
    read_top_words,
    read_trends,
    read_word_counts,
    trending_words_stream,
    with_event_time,
    word_window_counts_stream,
)
from streamlens.streaming.sinks import (
    batch_written,
    read_appended,
    read_batches,
    start,
    write_batch_once,
    write_checkpointed,
)
from streamlens.streaming.tag_streams import (
    SESSION_SCHEMA,
    read_tag_counts,
    read_tag_sessions,
    tag_every_third_stream,
    tag_session_stream,
)
from streamlens.streaming.watermarked import alert_writer, passed_rows_stream, session_writer

END_OF_INPUT = "9000-01-01 00:00:00"

INT_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, total bigint, n bigint"


def _ck(checkpoint: str, name: str) -> str:
    return f"{checkpoint.rstrip('/')}/{name}"


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


# --- control stream: end-of-input markers ---------------------------------------------------


def _with_control(spark: SparkSession, stream: DataFrame, checkpoint: str, schema: str) -> DataFrame:
    """``stream`` plus the job's control folder; marker rows have a null ``seq``."""
    folder = _ck(checkpoint, "control")
    _mkdirs(spark, folder)
    return stream.unionByName(spark.readStream.schema(schema).parquet(folder))


def post_end_of_input(spark: SparkSession, checkpoint: str, schema: str) -> None:
    """Post a far-future marker row (null ``seq``) to a job's control folder."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    exprs = [f"CAST('{END_OF_INPUT}' AS TIMESTAMP) AS ts" if c == "ts" else f"CAST(NULL AS {t}) AS {c}" for c, t in fields]
    spark.range(1).selectExpr(*exprs).coalesce(1).write.mode("append").parquet(_ck(checkpoint, "control"))


def drain(spark: SparkSession, run, checkpoint: str, schema: str) -> None:
    """Close an event-time stream for good: post the end-of-input marker, then run the
    job again so the watermark passes every buffered row and open state is emitted."""
    post_end_of_input(spark, checkpoint, schema)
    run()


# --- ingest -----------------------------------------------------------------------------------


def _split_sink(clean: str, quarantine: str, usable):
    def fb(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch_once(df.filter(usable), clean, batch_id)
            write_batch_once(df.filter(~usable), quarantine, batch_id)
        finally:
            df.unpersist()

    return fb


def ingest(
    spark: SparkSession,
    input_dir: str,
    table: str,
    clean: str,
    quarantine: str,
    checkpoint: str,
    required: tuple[str, ...],
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Ingest feed ``table`` once per record: replays are dropped (all ``seq`` values
    seen are kept in state), records missing any of ``required`` go to ``quarantine``,
    the rest are appended unchanged to ``clean``."""
    records = read_stream(spark, input_dir, table, max_files_per_trigger).dropDuplicates(["seq"])
    usable = F.lit(True)
    for c in required:
        usable = usable & F.col(c).isNotNull()
    writer = records.writeStream.foreachBatch(_split_sink(clean, quarantine, usable)).option("checkpointLocation", _ck(checkpoint, "ingest"))
    return start(writer, trigger)


def line_ingest(spark, input_dir, clean, quarantine, checkpoint, trigger=None, max_files_per_trigger=None):
    """Text lines into a clean table (seq, ts, line); null ts or line go to quarantine."""
    return ingest(spark, input_dir, "word_lines", clean, quarantine, checkpoint, ("ts", "line"), trigger, max_files_per_trigger)


def txn_ingest(spark, input_dir, clean, quarantine, checkpoint, trigger=None, max_files_per_trigger=None):
    """Transactions into a clean table; null ts or amount go to quarantine."""
    return ingest(spark, input_dir, "account_txns", clean, quarantine, checkpoint, ("ts", "amount"), trigger, max_files_per_trigger)


def line_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``word_lines`` once per record into a new clean table and return it."""
    root = fresh_dir(spark, "line_ingest")
    line_ingest(spark, tables_dir, f"{root}/clean", f"{root}/quarantine", f"{root}/ck")
    return read_appended(spark, f"{root}/clean", LINE_SCHEMA)


def txn_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``account_txns`` once per record (complete records only) and return the clean table."""
    root = fresh_dir(spark, "txn_ingest")
    txn_ingest(spark, tables_dir, f"{root}/clean", f"{root}/quarantine", f"{root}/ck")
    return read_appended(spark, f"{root}/clean", TXN_SCHEMA)


# --- update-mode aggregates -------------------------------------------------------------------


def checkpointed_word_count_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second window, streamed under a checkpoint, run twice on it."""
    root = fresh_dir(spark, "word_count_sink")
    for _ in range(2):
        word_window_counts_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", "5 seconds")
    return read_word_counts(spark, f"{root}/out").select("window_end", "word", "freq")


def sliding_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per 10-second window sliding every 5 seconds, from a stream."""
    root = fresh_dir(spark, "sliding_top_words")
    leaderboard_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", "10 seconds", "5 seconds", 5)
    return read_leaders(spark, f"{root}/out")


def sliding_word_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard text of the top five words per 10-second window sliding every 5 seconds."""
    root = fresh_dir(spark, "sliding_word_reports")
    leaderboard_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", "10 seconds", "5 seconds", 5)
    return read_reports(spark, f"{root}/out")


def trending_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words per UTC hour whose count rose most over the hour before, from a stream."""
    root = fresh_dir(spark, "trending_words")
    trending_words_stream(spark, tables_dir, f"{root}/out", f"{root}/ck")
    return read_trends(spark, f"{root}/out")


def tumbling_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three words per 5-second tumbling window, from a stream."""
    root = fresh_dir(spark, "tumbling_top_words")
    leaderboard_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", "5 seconds", None, 3)
    return read_leaders(spark, f"{root}/out")


def processing_time_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per 10-second window sliding every 5 seconds of arrival time."""
    root = fresh_dir(spark, "processing_time_top_words")
    leaderboard_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", "10 seconds", "5 seconds", 5, processing_time=True)
    return read_leaders(spark, f"{root}/out")


def int_windows_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    size: str = "10 seconds",
    allowed_lateness: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Sum and count of valid integers per window streamed into ``output`` (update mode),
    with every invalid record (seq, ts, raw line) appended to ``quarantine``.

    Two queries share the source: one quarantines, one aggregates. Every row counts
    unless ``allowed_lateness`` bounds the window state (as in
    :func:`word_window_counts_stream`).
    """

    def records():
        src = read_stream(spark, input_dir, "number_lines", max_files_per_trigger).dropDuplicates(["seq"])
        return src.filter(F.col("ts").isNotNull()).withColumn("value", parsed_int("line"))

    bad = records().filter(F.col("value").isNull()).select("seq", "ts", "line")
    q1 = write_checkpointed(bad, quarantine, _ck(checkpoint, "quarantine"), "append", trigger)
    good = records().filter(F.col("value").isNotNull())
    if allowed_lateness:
        good = with_event_time(good, allowed_lateness)
    agg = good.groupBy(F.window("ts", size).alias("w")).agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "n")
    q2 = keep_current(out, output, INT_WINDOW_SCHEMA, ["window_start"], _ck(checkpoint, "windows"), trigger)
    return q1, q2


def read_int_windows(spark: SparkSession, output: str) -> DataFrame:
    """Current window_start, window_end, total, n, mean of an integer-window stream."""
    return read_current(spark, output, INT_WINDOW_SCHEMA).withColumn("mean", F.col("total") / F.col("n"))


def int_window_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``number_lines`` into 10-second window sums of the valid integers; returns window_start, window_end, total."""
    root = fresh_dir(spark, "int_window_sum")
    int_windows_stream(spark, tables_dir, f"{root}/out", f"{root}/quarantine", f"{root}/ck")
    return read_int_windows(spark, f"{root}/out").select("window_start", "window_end", "total")


def int_window_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``number_lines`` into 10-second window means of the valid integers; returns window_start, window_end, mean."""
    root = fresh_dir(spark, "int_window_mean")
    int_windows_stream(spark, tables_dir, f"{root}/out", f"{root}/quarantine", f"{root}/ck")
    return read_int_windows(spark, f"{root}/out").select("window_start", "window_end", "mean")


# --- rules corrected by late rows ---------------------------------------------------------------


def fraud_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``account_txns`` through the fraud rule and return the alerts that stand."""
    root = fresh_dir(spark, "fraud_alerts")
    fraud_alert_stream(spark, tables_dir, f"{root}/alerts", f"{root}/ck")
    return read_alerts(spark, f"{root}/alerts")


def tag_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``tag_lines`` into per-tag activity sessions, closing the last ones at the end of the input."""
    root = fresh_dir(spark, "tag_sessions")
    tag_session_stream(spark, tables_dir, f"{root}/out", f"{root}/ck", end_of_input=True)
    return read_tag_sessions(spark, f"{root}/out")


def tag_every_third_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``tag_lines`` into every-third running tag counts and return them."""
    root = fresh_dir(spark, "tag_every_third")
    tag_every_third_stream(spark, tables_dir, f"{root}/out", f"{root}/ck")
    return read_tag_counts(spark, f"{root}/out")


# --- arrival-watermarked rules -----------------------------------------------------------------


def arrival_gate(
    spark: SparkSession,
    input_dir: str,
    table: str,
    timely: str,
    late: str,
    checkpoint: str,
    delay_seconds: float,
    late_when,
    required: tuple[str, ...] = ("ts",),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Split a feed by the per-row arrival watermark.

    Replays are ignored after their first arrival and rows missing ``required`` are
    skipped. Within a micro-batch, arrival order is ``seq``; the newest ``ts`` of all
    earlier micro-batches is kept in a small progress table next to the checkpoint. Rows
    for which ``late_when`` holds (given ``watermark``) go to ``late`` with their
    watermark; the others go unchanged to ``timely``.
    """
    schema = SCHEMAS[table]
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    progress = _ck(checkpoint, "progress")

    def fb(df: DataFrame, batch_id: int) -> None:
        if batch_written(spark, timely, batch_id) and batch_written(spark, progress, batch_id):
            return
        usable = df
        for c in required:
            usable = usable.filter(F.col(c).isNotNull())
        usable = usable.persist()
        try:
            before = read_batches(spark, progress, "max_ts timestamp").filter(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]
            marked = with_arrival_watermark(usable, delay_seconds, earlier_max=before)
            flag = F.coalesce(late_when, F.lit(False))
            write_batch_once(marked.filter(flag).select(*cols, "watermark"), late, batch_id)
            write_batch_once(marked.filter(~flag).select(*cols), timely, batch_id)
            write_batch_once(usable.agg(F.max("ts").alias("max_ts")), progress, batch_id)
        finally:
            usable.unpersist()

    records = read_stream(spark, input_dir, table, max_files_per_trigger).dropDuplicates(["seq"])
    writer = records.writeStream.foreachBatch(fb).option("checkpointLocation", _ck(checkpoint, "gate"))
    return start(writer, trigger)


def watermarked_fraud_alerts(
    spark: SparkSession,
    input_dir: str,
    alerts: str,
    late: str,
    checkpoint: str,
    delay_seconds: float = 300,
    small_below: float = SMALL_BELOW,
    large_above: float = LARGE_ABOVE,
    within_seconds: float = WITHIN_SECONDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Fraud alerts on rows not at or behind the arrival watermark (``delay_seconds``);
    dropped rows go to ``late`` with their watermark. An alert is appended once, when the
    watermark has passed it."""
    return passed_rows_stream(
        spark, input_dir, "account_txns", late, checkpoint, delay_seconds, ("ts",), alert_writer(alerts, small_below, large_above, within_seconds),
        lambda stream: _with_control(spark, stream, checkpoint, TXN_SCHEMA), trigger, max_files_per_trigger,
    )


def watermarked_fraud_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts on the arrival-timely rows of ``account_txns``, streamed, drained and returned."""
    root = fresh_dir(spark, "watermarked_fraud")

    def run():
        watermarked_fraud_alerts(spark, tables_dir, f"{root}/alerts", f"{root}/late", f"{root}/ck")

    run()
    drain(spark, run, f"{root}/ck", TXN_SCHEMA)
    return read_appended(spark, f"{root}/alerts", ALERT_SCHEMA)


def watermarked_tag_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    late: str,
    checkpoint: str,
    delay_seconds: float = 10,
    gap_seconds: float = 5,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Tag sessions over rows not at or behind the arrival watermark; late rows to ``late``. A
    session is appended once, when the watermark has passed its end."""
    return passed_rows_stream(
        spark, input_dir, "tag_lines", late, checkpoint, delay_seconds, ("ts", "line"), session_writer(spark, output, checkpoint, gap_seconds),
        lambda stream: _with_control(spark, stream, checkpoint, LINE_SCHEMA), trigger, max_files_per_trigger,
    )


def watermarked_tag_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag sessions on the arrival-timely rows of ``tag_lines``, streamed, drained and returned."""
    root = fresh_dir(spark, "watermarked_tag_sessions")

    def run():
        watermarked_tag_sessions_stream(spark, tables_dir, f"{root}/out", f"{root}/late", f"{root}/ck")

    run()
    drain(spark, run, f"{root}/ck", LINE_SCHEMA)
    return read_appended(spark, f"{root}/out", SESSION_SCHEMA)


def late_txn_gate(
    spark: SparkSession,
    input_dir: str,
    timely: str,
    late: str,
    checkpoint: str,
    delay_seconds: float = 300,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Pass transactions on unchanged to ``timely`` and set aside in ``late`` (with their
    watermark) those at or behind the arrival watermark, so stateful rules downstream
    see only timely rows."""
    return arrival_gate(
        spark, input_dir, "account_txns", timely, late, checkpoint, delay_seconds, F.col("ts") <= F.col("watermark"),
        trigger=trigger, max_files_per_trigger=max_files_per_trigger,
    )


def late_tag_window_counts_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    late: str,
    checkpoint: str,
    delay_seconds: float = 10,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Tag counts per one-minute window, dropping rows whose window had closed (window end
    at or before the arrival watermark) into ``late``; counts are updated in ``output``."""
    timely = _ck(checkpoint, "timely")
    window_end = F.timestamp_micros((F.floor(F.unix_micros("ts") / F.lit(60_000_000)) + 1) * F.lit(60_000_000))
    q1 = arrival_gate(
        spark, input_dir, "tag_lines", timely, late, checkpoint, delay_seconds, window_end <= F.col("watermark"),
        required=("ts", "line"), trigger=trigger, max_files_per_trigger=max_files_per_trigger,
    )
    _mkdirs(spark, timely)
    rows = spark.readStream.schema(f"{LINE_SCHEMA}, batch_id bigint").parquet(timely).drop("batch_id")
    counts = windowed_count(tokenize(rows, sep=",", keep=("ts",)), "word", "ts", 60)
    q2 = keep_current(counts, output, WORD_COUNT_SCHEMA, ["window_start", "word"], _ck(checkpoint, "counts"), trigger)
    return q1, q2


def read_tag_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current window_start, word, freq of :func:`late_tag_window_counts_stream`."""
    return read_current(spark, output, WORD_COUNT_SCHEMA).select("window_start", "word", "freq")


def age_lookup_stream(
    spark: SparkSession,
    probes_dir: str,
    ages_path: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Enrich a stream of name probes (seq, name) with the latest age per exact name from
    a static name-age table: one output row per probe, appended to ``output``.

    The age table is reduced to one entry per name once, checkpointed and broadcast after
    its size is checked; each micro-batch of probes is joined to it without a shuffle.
    """
    ages = spark.read.schema(AGES_SCHEMA).parquet(ages_path)
    table = sized_for_broadcast(latest_by_key(ages, "name", "seq", ["age"]).select("name", "age"))
    probes = read_stream(spark, probes_dir, "name_probes", max_files_per_trigger)
    out = probes.join(table, "name", "left").select("seq", "name", "age")
    return write_checkpointed(out, output, _ck(checkpoint, "lookup"), "append", trigger)


# --- text files ------------------------------------------------------------------------------


def line_file_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Stream the lines of the text files in ``folder`` into ``output`` (one row per
    line); the checkpoint records which files were read, so none is read twice."""
    lines = read_lines(spark, folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return write_checkpointed(lines, output, _ck(checkpoint, "lines"), "append", trigger)


def read_line_output(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, "line string")
