"""Operators on small rows built here, checked against hand-worked results and brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from streamlens.operators import (
    classify_amounts,
    latest_by_key,
    lookup,
    one_per_seq,
    ordered_records,
    rank_report,
    rank_in_parts,
    rank_within,
    records,
    session_agg,
    small_then_large,
    tokenize,
    windowed_agg,
    windowed_count,
    with_arrival_watermark,
    with_previous,
    with_running,
    write_counted,
)

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def space_lines(spark):
    # Made-up lines for the test.
    rows = [(1, at(0), "a b a"), (2, at(3), "c a d"), (3, at(5), "b b"), (4, at(12), "e")]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, line string")


def counts_by_end(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.window_end - BASE).total_seconds(), {})[r.word] = r.freq
    return out


def test_tumbling_and_sliding_counts(spark):
    toks = tokenize(space_lines(spark))
    assert counts_by_end(windowed_count(toks, "word", "ts", 5)) == {
        5: {"a": 3, "b": 1, "c": 1, "d": 1},
        10: {"b": 2},
        15: {"e": 1},
    }
    assert counts_by_end(windowed_count(toks, "word", "ts", 10, 5)) == {
        5: {"a": 3, "b": 1, "c": 1, "d": 1},
        10: {"a": 3, "b": 3, "c": 1, "d": 1},
        15: {"b": 2, "e": 1},
        20: {"e": 1},
    }


def test_sliding_counts_add_up(spark):
    rng = random.Random(7)
    rows = [(i, at(rng.uniform(0, 300)), " ".join(rng.choice("abcde") for _ in range(rng.randint(1, 6)))) for i in range(300)]
    lines = spark.createDataFrame(rows, "seq bigint, ts timestamp, line string")
    toks = tokenize(lines)
    total = windowed_count(toks, "word", "ts", 10, 5).agg(F.sum("freq")).first()[0]
    assert total == 2 * toks.count()


def test_top_k_ties_by_word_and_report(spark):
    counts = windowed_count(tokenize(space_lines(spark)), "word", "ts", 5)
    top = rank_within(counts, ["window_end"], "freq", "word", 3)
    first = [(r.rank, r.word, r.freq) for r in top.filter(F.col("window_end") == at(5)).orderBy("rank").collect()]
    assert first == [(1, "a", 3), (2, "b", 1), (3, "c", 1)]
    report = rank_report(top, "window_end").filter(F.col("window_end") == at(10)).first().report
    assert report == " rank: 1 name: b freq: 2\n"


def comma_events(spark):
    # Made-up tag lines for the test.
    rows = [(1, at(0), "a,b,a"), (2, at(4), "a"), (3, at(9), "a,b"), (4, at(15), "a,a,a")]
    lines = spark.createDataFrame(rows, "seq bigint, ts timestamp, line string")
    return tokenize(lines, sep=",")


def test_ranks_of_groups_that_many_tasks_share(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 2]), rng.randint(0, 9), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(5)
    for by in ([], ["g"]):
        got = {r.id: r.place for r in rank_in_parts(df, by, [F.col("v").desc(), F.col("id").asc()], rank="place").collect()}
        groups = {}
        for g, v, i in rows:
            groups.setdefault(g if by else 0, []).append((-v, i))
        assert got == {i: n for members in groups.values() for n, (_, i) in enumerate(sorted(members), 1)}
    assert rank_in_parts(df.limit(0), ["g"], [F.col("id").asc()]).count() == 0


def test_sessions_merge_at_exactly_the_gap(spark):
    s = session_agg(comma_events(spark), ["word"], "ts", "5 seconds", [F.count(F.lit(1)).alias("freq")])
    got = sorted(((r.word, (r.session_start - BASE).total_seconds(), (r.session_end - BASE).total_seconds(), r.freq) for r in s.collect()))
    assert got == [("a", 0, 14, 4), ("a", 15, 20, 3), ("b", 0, 5, 1), ("b", 9, 14, 1)]


def test_every_third_running_count(spark):
    recs = ordered_records(comma_events(spark), ["word"], order=("ts", "seq", "pos"), dedup_on=None)
    out = with_running(recs, {}, position="total").filter(F.col("total") % 3 == 0)
    assert sorted((r.word, r.total) for r in out.collect()) == [("a", 3), ("a", 6)]


def transactions(spark):
    # Made-up transactions for the test: (seq, account, seconds, amount), one case per account.
    rows = [
        (1, 1, 0, 0.5), (2, 1, 10, 600.0), (3, 1, 20, 700.0),
        (4, 2, 0, 0.5), (5, 2, 5, 20.0), (6, 2, 10, 600.0),
        (7, 3, 0, 0.5), (8, 3, 61, 600.0),
        (9, 4, 0, 1.0), (10, 4, 1, 600.0),
        (11, 5, 0, 0.5), (12, 5, 1, 500.0),
        (13, 6, 0, 0.5), (14, 6, 50, 0.2), (15, 6, 100, 501.0),
        (16, 7, 0, -3.0), (17, 7, 60, 600.0),
        (18, 8, 0, 0.5), (19, 8, 1, None), (20, 8, 2, 900.0),
        (21, 9, 0, 0.5), (21, 9, 0, 0.5), (22, 9, 3, 800.0),
    ]
    return spark.createDataFrame([(s, a, at(t), m) for s, a, t, m in rows], "seq bigint, account_id bigint, ts timestamp, amount double")


def test_small_then_large_cases(spark):
    for target in (1_000_000, 1):
        alerts = small_then_large(transactions(spark), target_rows=target)
        assert sorted((r.seq, r.small_seq) for r in alerts.collect()) == [(2, 1), (15, 14), (17, 16), (22, 21)]


def test_classify_amounts_never_both(spark):
    c = classify_amounts(transactions(spark))
    assert c.filter(F.col("is_small") & F.col("is_large")).count() == 0
    assert c.filter(F.col("amount").isNull() & (F.col("is_small") | F.col("is_large"))).count() == 0
    assert c.filter((F.col("amount") == 1.0) & F.col("is_small")).count() == 0
    assert c.filter((F.col("amount") == 500.0) & F.col("is_large")).count() == 0


def random_txns(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        acct = 1 if rng.random() < 0.4 else rng.randint(2, 12)  # one hot account
        ts = at(rng.randint(0, 2000)) if rng.random() > 0.02 else None
        amt = rng.choice([0.5, 0.0, -2.0, 1.0, 20.0, 500.0, 700.0, None])
        rows.append((i, acct, ts, amt))
        if rng.random() < 0.05:
            rows.append((i, acct, ts, amt))  # replay of the same record
    return rows, spark.createDataFrame(rows, "seq bigint, account_id bigint, ts timestamp, amount double")


def brute_running(rows):
    recs = {r[0]: r for r in rows if r[2] is not None}
    by_acct = {}
    for r in recs.values():
        by_acct.setdefault(r[1], []).append(r)
    out = {}
    for acct, rs in by_acct.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        bal, prev = 0.0, None
        for pos, r in enumerate(rs, 1):
            bal += r[3] or 0.0
            out[r[0]] = (pos, round(bal, 6), prev)
            prev = r[0]
    return out


def test_split_scans_equal_brute_force(spark):
    rows, df = random_txns(spark)
    expected = brute_running(rows)
    for target in (1_000_000, 7):
        recs = ordered_records(df.filter(F.col("ts").isNotNull()), ["account_id"], target_rows=target)
        assert recs.split == (target == 7)
        run = with_running(recs, {"balance": F.col("amount")})
        got = {r.seq: (r.position, round(r.balance, 6)) for r in run.collect()}
        assert got == {k: v[:2] for k, v in expected.items()}
        prev = with_previous(recs, ["seq"])
        got_prev = {r.seq: (r.prev.seq if r.prev else None) for r in prev.collect()}
        assert got_prev == {k: v[2] for k, v in expected.items()}


def test_arrival_watermark_equals_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for seq in range(500):
        t = rng.randint(0, 1000)
        rows.append((seq, at(t)))
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp")
    got = {r.seq: r.watermark for r in with_arrival_watermark(df, 30, chunk=37, group_chunks=3).collect()}
    best = None
    for seq, ts in rows:
        want = None if best is None else best - dt.timedelta(seconds=30)
        assert got[seq] == want
        best = ts if best is None else max(best, ts)


def test_latest_by_key_and_lookup_keep_one_row_per_probe(spark):
    # Made-up names and ages for the test.
    ages = spark.createDataFrame([(1, "mira", 31), (2, "mira", 31), (3, "tomo", 45), (4, "kell", 26), (5, "p", 1), (6, "p", 2), (7, None, 3)], "seq bigint, name string, age int")
    names = spark.createDataFrame([(1, "mira"), (2, "tomo"), (3, "kell"), (4, "p"), (5, "p"), (6, "q"), (7, None)], "seq bigint, name string")
    table = latest_by_key(ages, "name", "seq", ["age"])
    assert table.count() == 4
    out = lookup(names, table.select("name", "age"), "name")
    assert out.count() == names.count()
    assert sorted((r.seq, r.age) for r in out.collect()) == [(1, 31), (2, 45), (3, 26), (4, 2), (5, 2), (6, None), (7, None)]


def test_count_while_writing(spark, scratch):
    letters = spark.createDataFrame([(c,) for c in "wxyzq" * 13], "value string").repartition(8)
    n = write_counted(letters, lambda df: df.write.text(f"{scratch}/letters"))
    assert n == 65
    assert spark.read.text(f"{scratch}/letters").count() == 65


def test_window_boundary_goes_to_later_window(spark):
    rows = [(1, at(0), 1), (2, at(4), 2), (3, at(9), 6), (4, at(10), -4), (5, at(31), 2147483647), (6, at(32), 1)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, v int")
    out = windowed_agg(df, [], "ts", 10, [F.sum(F.col("v").cast("bigint")).alias("total"), F.avg("v").alias("mean")])
    got = sorted(((r.window_end - BASE).total_seconds(), r.total, r.mean) for r in out.collect())
    assert got == [(10, 9, 3.0), (20, -4, -4.0), (40, 2147483648, 1073741824.0)]


def test_a_key_spanning_a_year_is_cut_into_even_buckets(spark):
    rows = spark.range(2_200_000).selectExpr("1L AS k", "id AS seq", "timestamp_micros(1700000000000000 + id * 14000000) AS ts")
    recs = ordered_records(rows, ["k"], dedup_on=None)
    assert sorted(r["count"] for r in recs.df.groupBy("_part").count().collect()) == [200_000, *[500_000] * 4]


def test_a_bursty_key_is_cut_by_its_rows(spark):
    # One early row, then two bursts: most of the time span is empty.
    ts = "timestamp_micros(1700000000000000 + CASE WHEN id = 0 THEN 0 WHEN id < 9000 THEN 900000000000 + id * 1000 ELSE 990000000000 + id DIV 2 END)"
    rows = spark.range(20_000).selectExpr("1L AS k", "id AS seq", f"{ts} AS ts")
    recs = ordered_records(rows, ["k"], target_rows=500)
    assert max(r["count"] for r in recs.df.groupBy("_part").count().collect()) <= 1000
    assert recs.df.select("_part").distinct().count() <= recs.buckets
    assert with_running(recs, {}).filter("position != seq + 1").count() == 0
    assert with_previous(recs, ["seq"]).filter("seq > 0 AND prev.seq IS DISTINCT FROM seq - 1").count() == 0


def test_tasks_hold_no_more_rows_when_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_ROWS", 100)
    rows = spark.range(20_000).selectExpr("id AS seq", "id % 4000 AS k", "timestamp_seconds(id) AS ts")
    largest = lambda df: df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest(one_per_seq(rows)) < 200
    assert largest(ordered_records(rows, ["k"]).df) < 200
    assert largest(ordered_records(rows, ["k"], target_rows=4).df) < 200
    assert largest(with_arrival_watermark(rows, 0, chunk=10, dedup=True)) < 250


def test_a_key_whose_clock_stands_still_is_cut_by_arrival(spark):
    rows = spark.range(5_000).selectExpr("1L AS k", "id AS seq", "timestamp_seconds(1700000000) AS ts")
    recs = ordered_records(rows, ["k"], ("seq",), target_rows=500)
    assert max(r["count"] for r in recs.df.groupBy("_part").count().collect()) <= 1000
    assert with_previous(recs, ["seq"]).filter("seq > 0 AND prev.seq IS DISTINCT FROM seq - 1").count() == 0
