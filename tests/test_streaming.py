"""Streaming jobs fed in several micro-batches and restarted: their final tables equal the
batch results, with no lost or repeated rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from table_checks import assert_same_rows, duck, tables_dir
from streamlens.plans import ages, tags, txns, words
from streamlens.streaming import jobs
from streamlens.streaming.sinks import BatchFolderSink, read_appended, start

ODD = tables_dir("odd")


def stage(table: str, folder: str, parts: int, upto: int | None = None) -> None:
    """Copy ``table`` into ``parts`` files in arrival (``seq``) order; write only the
    first ``upto`` of them (all when None). Modification times follow arrival order."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(os.path.join(ODD, f"{table}.parquet")).sort_by("seq")
    size = -(-t.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_batch_sink_writes_a_replayed_batch_once(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    sink = BatchFolderSink(f"{scratch}/t")
    sink(df, 0)
    sink(df, 0)
    sink(df.limit(1), 1)
    assert read_appended(spark, f"{scratch}/t", "k bigint, v string").count() == 3


def test_txn_ingest_restart(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 4, upto=2)
    jobs.txn_ingest(spark, src, f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ck", max_files_per_trigger=1)
    stage("account_txns", src, 4)
    jobs.txn_ingest(spark, src, f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ck", max_files_per_trigger=1)
    clean = read_appended(spark, f"{scratch}/clean", "seq bigint, account_id bigint, ts timestamp, amount double")
    assert_same_rows(clean, duck(ODD, "SELECT DISTINCT ON (seq) seq, account_id, ts, amount FROM account_txns WHERE ts IS NOT NULL AND amount IS NOT NULL"))
    quarantine = read_appended(spark, f"{scratch}/q", "seq bigint, account_id bigint, ts timestamp, amount double")
    expected = duck(ODD, "SELECT count(DISTINCT seq) AS n FROM account_txns WHERE ts IS NULL OR amount IS NULL").n[0]
    assert quarantine.count() == expected


def test_word_counts_stream_restart(spark, scratch):
    src = f"{scratch}/in"
    stage("word_lines", src, 3, upto=1)
    jobs.word_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    stage("word_lines", src, 3)
    jobs.word_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(jobs.read_word_counts(spark, f"{scratch}/out"), duck(ODD, words.TUMBLING_WORD_COUNTS_SQL))
    top = jobs.read_top_words(spark, f"{scratch}/out", 3)
    assert_same_rows(top, duck(ODD, f"SELECT * FROM ({words.RANK_WORDS_PER_WINDOW_SQL}) WHERE rank <= 3"))
    reports = jobs.read_top_reports(spark, f"{scratch}/out", 3)
    assert_same_rows(reports, duck(ODD, words.WINDOW_TOP_REPORT_SQL))
    published = jobs.publish_reports(spark, f"{scratch}/out", f"{scratch}/reports", 3)
    assert_same_rows(published, duck(ODD, words.WINDOW_TOP_REPORT_SQL))


def test_fraud_stream_places_late_rows(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 5, upto=2)
    jobs.fraud_alert_stream(spark, src, f"{scratch}/alerts", f"{scratch}/ck", max_files_per_trigger=1)
    stage("account_txns", src, 5)
    jobs.fraud_alert_stream(spark, src, f"{scratch}/alerts", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(jobs.read_alerts(spark, f"{scratch}/alerts"), duck(ODD, txns.SMALL_THEN_LARGE_ALERTS_SQL))


def test_fraud_stream_takes_back_alerts_that_rows_days_late_disprove(spark, scratch):
    rows = pq.read_table(os.path.join(ODD, "account_txns.parquet"))
    os.makedirs(f"{scratch}/in")
    for i in (2, 0, 1):  # every part spans the whole history
        pq.write_table(rows.take(list(range(i, rows.num_rows, 3))), f"{scratch}/in/account_txns-{i}.parquet")
        jobs.fraud_alert_stream(spark, f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck")
    assert_same_rows(jobs.read_alerts(spark, f"{scratch}/alerts"), duck(ODD, txns.SMALL_THEN_LARGE_ALERTS_SQL))


def test_fraud_stream_appends_withdrawals(spark, scratch):
    def arrive(name, *rows):
        spark.createDataFrame(rows, "seq bigint, account_id bigint, at string, amount double").selectExpr(
            "seq", "account_id", "CAST(at AS TIMESTAMP) AS ts", "amount"
        ).coalesce(1).write.parquet(f"{scratch}/made-{name}")
        part = next(f for f in os.listdir(f"{scratch}/made-{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.link(f"{scratch}/made-{name}/{part}", f"{scratch}/in/account_txns-{name}.parquet")
        jobs.fraud_alert_stream(spark, f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck")
        return sorted((r.seq, r.small_seq) for r in jobs.read_alerts(spark, f"{scratch}/alerts").collect())

    # Made-up transactions around midnight.
    small, large = (1, 7, "2024-03-01 23:59:30", 0.5), (2, 7, "2024-03-02 00:00:30", 900.0)
    assert arrive("a", small, large) == [(2, 1)]
    assert arrive("b", (3, 7, "2024-03-09 12:00:00", 5.0), small) == [(2, 1)]  # a replay changes nothing
    assert arrive("c", (4, 7, "2024-03-02 00:00:00", None)) == []
    assert arrive("d", (5, 7, "2024-03-02 00:00:10", -2.0)) == [(2, 5)]
    assert arrive("e", (6, 7, None, 0.1)) == [(2, 5)]
    log = read_appended(spark, f"{scratch}/alerts", f"{jobs.ALERT_SCHEMA}, change int")
    assert sorted((r.small_seq, r.change) for r in log.collect()) == [(1, -1), (1, 1), (5, 1)]


def test_watermarked_fraud_stream_across_batches(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 4)
    ck = f"{scratch}/ck"

    def run():
        jobs.watermarked_fraud_alerts(spark, src, f"{scratch}/alerts", f"{scratch}/late", ck, max_files_per_trigger=1)

    run()
    jobs.drain(spark, run, ck, jobs.TXN_SCHEMA)
    assert_same_rows(read_appended(spark, f"{scratch}/alerts", jobs.ALERT_SCHEMA), duck(ODD, txns.WATERMARKED_ALERTS_SQL))
    late = read_appended(spark, f"{scratch}/late", "seq bigint, account_id bigint, ts timestamp, amount double, watermark timestamp")
    assert_same_rows(late, duck(ODD, txns.LATE_TXN_QUARANTINE_SQL))


@pytest.mark.parametrize("in_order", [True, False])
def test_tag_streams_place_late_lines(spark, scratch, in_order):
    src = f"{scratch}/in"
    rows = pq.read_table(os.path.join(ODD, "tag_lines.parquet"))
    os.makedirs(src)
    for i in range(3):
        if in_order:
            stage("tag_lines", src, 3, upto=i + 1)
        else:  # every part spans the whole history
            pq.write_table(rows.take(list(range(i, rows.num_rows, 3))), f"{src}/tag_lines-{i}.parquet")
        jobs.tag_session_stream(spark, src, f"{scratch}/sessions", f"{scratch}/ck-s", end_of_input=i > 0)
        jobs.tag_every_third_stream(spark, src, f"{scratch}/every", f"{scratch}/ck-e")
    assert_same_rows(jobs.read_tag_sessions(spark, f"{scratch}/sessions"), duck(ODD, tags.TAG_SESSIONS_SQL))
    assert_same_rows(jobs.read_tag_counts(spark, f"{scratch}/every"), duck(ODD, tags.TAG_EVERY_THIRD_SQL))


def test_watermarked_tag_sessions_across_batches(spark, scratch):
    src = f"{scratch}/in"
    stage("tag_lines", src, 4)
    ck = f"{scratch}/ck"

    def run():
        jobs.watermarked_tag_sessions_stream(spark, src, f"{scratch}/out", f"{scratch}/late", ck, max_files_per_trigger=1)

    run()
    jobs.drain(spark, run, ck, jobs.LINE_SCHEMA)
    assert_same_rows(read_appended(spark, f"{scratch}/out", jobs.SESSION_SCHEMA), duck(ODD, tags.WATERMARKED_TAG_SESSIONS_SQL))


def test_line_file_stream_reads_each_file_once(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    # Made-up lines, with spaces, tabs, an empty line and a decomposed accent.
    first = ["a b", "  lead", "tab\there", "", "Cafe\u0301"]
    second = ["x", "y y"]
    with open(f"{folder}/f1.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(first) + "\n")
    jobs.line_file_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    with open(f"{folder}/f2.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(second) + "\r\n")
    jobs.line_file_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    jobs.line_file_stream(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    got = sorted(r.line for r in jobs.read_line_output(spark, f"{scratch}/out").collect())
    assert got == sorted(first + second)


def test_late_txn_gate_across_batches(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 4)
    jobs.late_txn_gate(spark, src, f"{scratch}/timely", f"{scratch}/late", f"{scratch}/ck", max_files_per_trigger=1)
    late = read_appended(spark, f"{scratch}/late", "seq bigint, account_id bigint, ts timestamp, amount double, watermark timestamp")
    assert_same_rows(late, duck(ODD, txns.LATE_TXN_QUARANTINE_SQL))
    timely = read_appended(spark, f"{scratch}/timely", "seq bigint, account_id bigint, ts timestamp, amount double")
    records = duck(ODD, "SELECT count(DISTINCT seq) AS n FROM account_txns WHERE ts IS NOT NULL").n[0]
    assert timely.count() + late.count() == records


def test_late_tag_window_counts_stream(spark, scratch):
    src = f"{scratch}/in"
    stage("tag_lines", src, 4)
    jobs.late_tag_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck", max_files_per_trigger=1)
    assert_same_rows(jobs.read_tag_window_counts(spark, f"{scratch}/out"), duck(ODD, tags.LATE_TAG_WINDOW_COUNTS_SQL))


def test_age_lookup_stream(spark, scratch):
    src = f"{scratch}/in"
    stage("name_probes", src, 3)
    jobs.age_lookup_stream(spark, src, os.path.join(ODD, "person_ages.parquet"), f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = read_appended(spark, f"{scratch}/out", "seq bigint, name string, age int")
    assert_same_rows(got, duck(ODD, ages.BROADCAST_AGE_LOOKUP_SQL))


def test_word_counts_with_bounded_state_match_when_lateness_fits(spark, scratch):
    # Lateness in the staged copy is under two days, so a three-day bound changes nothing.
    src = f"{scratch}/in"
    stage("word_lines", src, 3)
    jobs.word_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", allowed_lateness="3 days", max_files_per_trigger=1)
    assert_same_rows(jobs.read_word_counts(spark, f"{scratch}/out"), duck(ODD, words.TUMBLING_WORD_COUNTS_SQL))


class _FailOnceAfterWrite:
    """Writes like the batch-folder sink, then fails once after writing batch 1, as a
    crash between the write and Spark's commit of the batch would."""

    def __init__(self, table: str, marker: str):
        self.sink = BatchFolderSink(table)
        self.marker = marker

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == 1 and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("made-up failure after the write, for the test")


def test_a_batch_replayed_after_a_crash_is_written_once(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 3)
    records = jobs.read_stream(spark, src, "account_txns", 1).dropDuplicates(["seq"])
    writer = records.writeStream.foreachBatch(_FailOnceAfterWrite(f"{scratch}/out", f"{scratch}/failed")).option(
        "checkpointLocation", f"{scratch}/ck"
    )
    start(writer)
    assert os.path.exists(f"{scratch}/failed")
    got = read_appended(spark, f"{scratch}/out", "seq bigint, account_id bigint, ts timestamp, amount double")
    assert_same_rows(got, duck(ODD, "SELECT DISTINCT ON (seq) seq, account_id, ts, amount FROM account_txns"))


def test_a_failing_run_gives_up_after_its_restarts(spark, scratch):
    src = f"{scratch}/in"
    stage("account_txns", src, 1)

    def always_fails(df, batch_id):
        raise RuntimeError("made-up permanent failure, for the test")

    writer = jobs.read_stream(spark, src, "account_txns").writeStream.foreachBatch(always_fails).option("checkpointLocation", f"{scratch}/ck")
    with pytest.raises(Exception):
        start(writer, restarts=1)


def test_rows_behind_the_watermark_drop_only_when_their_window_closed(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up arrivals of one word, one micro-batch per file: seconds after 2024-01-01.
    base = dt.datetime(2024, 1, 1)
    batches = [[100], [125], [126], [101, 121], [1000]]
    src = f"{scratch}/in"
    os.makedirs(src)
    seq = 0
    for i, secs in enumerate(batches):
        rows = []
        for s in secs:
            rows.append({"seq": seq, "ts": base + dt.timedelta(seconds=s), "line": "k"})
            seq += 1
        path = f"{src}/word_lines-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us")), ("line", pa.string())])), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    jobs.word_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", "10 seconds", allowed_lateness="0 seconds", max_files_per_trigger=1)
    got = {(r.window_end - base).total_seconds(): r.freq for r in jobs.read_word_counts(spark, f"{scratch}/out").collect()}
    assert got[110] == 1  # 101 came after the watermark passed its window's end
    assert got[130] == 3  # 121 still counts: its window was open


def test_processing_time_top_words_rank_their_own_counts(spark, scratch):
    src = f"{scratch}/in"
    stage("word_lines", src, 2)
    jobs.word_window_counts_stream(spark, src, f"{scratch}/out", f"{scratch}/ck", "10 seconds", "5 seconds", processing_time=True, max_files_per_trigger=1)
    counts = jobs.read_word_counts(spark, f"{scratch}/out").toPandas()
    # Arrival time exists for every line, so lines with a null ts count too.
    tokens = duck(ODD, f"SELECT count(*) AS n FROM ({words._TOKENS})").n[0]
    assert counts.freq.sum() == 2 * tokens  # every token lands in two arrival-time windows
    expected = []
    for end, g in counts.groupby("window_end"):
        g = g.sort_values(["freq", "word"], ascending=[False, True]).head(5)
        expected += [(end, rank, w, f) for rank, (w, f) in enumerate(zip(g.word, g.freq), 1)]
    top = jobs.read_top_words(spark, f"{scratch}/out", 5).toPandas()
    got = sorted(zip(top.window_end, top["rank"], top.word, top.freq))
    assert got == sorted(expected)
