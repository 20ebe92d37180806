"""Tables that streams keep current: one row per key, corrected by late rows, whole after stops."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, tables_dir
from test_streaming import stage
from streamlens.streaming import jobs_sql, live_words, sinks
from streamlens.streaming.sliced import SlicedTable, time_slice
from streamlens.streaming.late_log import FEEDS, late_record_log, read_late_records

ODD = tables_dir("odd")
SCHEMA = "at timestamp, k string, n bigint"


def _table(spark, path, **options):
    return SlicedTable(spark, path, SCHEMA, time_slice("at"), **options)


def _rows(spark, *rows):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1, hour), k, n) for hour, k, n in rows], SCHEMA)


def _content(df):
    return sorted((r["at"].hour, r.k, r.n) for r in df.collect())


def _put(table, batch, df):
    table.replace(df.select("at", "k"), df, batch)


def test_rows_are_replaced_by_key(spark, scratch):
    table = _table(spark, scratch)
    assert _content(table.read()) == []
    _put(table, 0, _rows(spark, (1, "a", 1), (1, "b", 1), (5, "a", 1)))
    _put(table, 1, _rows(spark, (1, "b", 2), (9, "c", 1)))
    _put(table, 1, _rows(spark, (1, "b", 77)))  # a replayed batch
    expected = [(1, "a", 1), (1, "b", 2), (5, "a", 1), (9, "c", 1)]
    assert _content(table.read()) == _content(_table(spark, scratch).read()) == expected
    gone = _rows(spark, (5, "a", 0), (9, "x", 0)).select("at", "k")
    table.replace(gone, _rows(spark).limit(0), 2)
    table.replace(gone.limit(0), _rows(spark).limit(0), 3)
    assert _content(_table(spark, scratch).read()) == [r for r in expected if r[0] != 5]


def test_unfinished_writes_are_never_seen(spark, scratch, monkeypatch):
    table = _table(spark, scratch)
    _put(table, 0, _rows(spark, (1, "a", 1)))

    def stop(*_):
        raise RuntimeError("made-up stop before the commit, for the test")

    monkeypatch.setattr(table, "_commit", stop)
    with pytest.raises(RuntimeError):
        _put(table, 1, _rows(spark, (1, "a", 2)))
    with open(os.path.join(scratch, "_log", f"{1:012d}-x.json"), "w") as f:
        f.write('{"version": 1, "batch": 1, "sli')  # made up: a writer stopped midway
    again = _table(spark, scratch)
    assert _content(again.read()) == [(1, "a", 1)] and not again.has(1)
    _put(again, 1, _rows(spark, (1, "a", 3)))
    assert _content(_table(spark, scratch).read()) == [(1, "a", 3)]


def test_long_logs_and_replaced_folders(spark, scratch):
    table = _table(spark, scratch, keep_seconds=0)
    for batch in range(23):
        _put(table, batch, _rows(spark, (batch % 2, "a", batch)))
        if batch == 3:
            table = _table(spark, scratch, keep_seconds=0)  # a restart; it leaves older folders alone
    assert _content(_table(spark, scratch).read()) == [(0, "a", 22), (1, "a", 21)]
    folders = {int(f.split("-")[0]) for f in os.listdir(scratch) if f[0].isdigit()}
    assert folders == {2, 3, 21, 22}


def test_slices_with_many_additions_are_written_anew(spark, scratch):
    table, expected = _table(spark, scratch, keep_seconds=0), []
    for batch in range(20):
        table.append(_rows(spark, (1, "a", batch), (batch, "b", 0)), batch, memo={"last": batch})
        table.append(_rows(spark, (1, "a", 99)), batch)  # a replayed batch
        expected += [(1, "a", batch), (batch, "b", 0)]
    again = _table(spark, scratch)
    assert _content(again.read()) == sorted(expected) and again.memo == {"last": 19}
    assert max(map(len, again.slices.values())) <= 16
    first = min(map(int, again.slices))
    assert _content(again.read_between(first + 2, first + 3)) == [(2, "b", 0), (3, "b", 0)]


def test_a_batch_that_was_moved_in_part_is_completed(spark, scratch):
    table, df = f"{scratch}/t", spark.range(40).repartition(4)
    sinks.write_batch_once(df, table, 0)
    note = sinks._read_note(spark, table, 0)
    os.makedirs(f"{table}/{note['staged']}")
    for name in note["files"][:2]:  # as a store leaves it that moves files one by one
        os.rename(f"{table}/batch_id=0/{name}", f"{table}/{note['staged']}/{name}")
    assert sinks.read_appended(spark, table, "id bigint").count() < 40
    sinks.write_batch_once(df.limit(1), table, 0)
    assert sinks.read_appended(spark, table, "id bigint").count() == 40


def _restarted(table, scratch, run, parts=3):
    stage(table, f"{scratch}/in", parts, upto=1)
    run()
    stage(table, f"{scratch}/in", parts)
    run()


def test_leaderboards_follow_the_stream(spark, scratch):
    run = lambda: live_words.leaderboard_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    _restarted("word_lines", scratch, run)
    assert_same_rows(live_words.read_leaders(spark, f"{scratch}/out"), duck(ODD, jobs_sql.SLIDING_TOP_WORDS_SQL))
    assert_same_rows(live_words.read_reports(spark, f"{scratch}/out"), duck(ODD, jobs_sql.SLIDING_WORD_REPORT_SQL))


def test_trends_follow_the_stream(spark, scratch):
    run = lambda: live_words.trending_words_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    _restarted("word_lines", scratch, run)
    assert_same_rows(live_words.read_trends(spark, f"{scratch}/out"), duck(ODD, jobs_sql.TRENDING_WORDS_SQL))


def test_a_late_line_corrects_the_hours_it_touches(spark, scratch):
    os.makedirs(f"{scratch}/in")

    def arrive(seq, hour, line):  # made-up lines
        row = {"seq": [seq], "ts": pa.array([dt.datetime(2024, 1, 1, hour)], pa.timestamp("us")), "line": [line]}
        pq.write_table(pa.table(row), f"{scratch}/in/word_lines-{seq}.parquet")
        live_words.trending_words_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        return sorted((r.hour_start.hour, r["rank"], r.word, r.freq, r.previous) for r in live_words.read_trends(spark, f"{scratch}/out").collect())

    assert arrive(0, 3, "a a b") == [(3, 1, "a", 2, 0), (3, 2, "b", 1, 0)]
    assert arrive(1, 4, "b b b a") == [(3, 1, "a", 2, 0), (3, 2, "b", 1, 0), (4, 1, "b", 3, 1)]
    assert arrive(2, 3, "b b") == [(3, 1, "b", 3, 0), (3, 2, "a", 2, 0)]


def test_late_records_do_not_depend_on_batches(spark, scratch):
    for feed in FEEDS:
        stage(feed, f"{scratch}/in", 1 if feed == "number_lines" else 3, upto=1)
    run = lambda: late_record_log(spark, dict.fromkeys(FEEDS, f"{scratch}/in"), f"{scratch}/log", f"{scratch}/ck", max_files_per_trigger=1)
    run()
    for feed in FEEDS[:3]:
        stage(feed, f"{scratch}/in", 3)
    run()
    assert_same_rows(read_late_records(spark, f"{scratch}/log"), duck(ODD, jobs_sql.LATE_RECORD_LOG_SQL))
    assert read_late_records(spark, f"{scratch}/log").filter(F.col("behind_seconds") <= 0).count() == 0
