"""Every batch job equals its DuckDB statement on the tables with nulls, replays and
repeated keys, and the per-key scans give the same result when hot keys are split."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, tables_dir
from streamlens.operators import records, windowed_count
from streamlens.operators.fraud import with_predecessor
from streamlens.operators.windows import windowed_count_in_parts
from streamlens.plans import ages, arrivals, tags, txns, words

ODD = tables_dir("odd")


SPLIT = [
    (txns, "account_running_balance"),
    (txns, "account_every_third_totals"),
    (txns, "small_then_large_alerts"),
    (txns, "fraud_rule_backtest"),
    (txns, "account_activity_sessions"),
    (txns, "account_session_alerts"),
    (tags, "tag_every_third"),
    (tags, "tag_sessions"),
    (tags, "tag_session_stats"),
]


@pytest.mark.parametrize("module,name", SPLIT, ids=[n for _, n in SPLIT])
def test_split_hot_keys_same_result(spark, module, name):
    df = getattr(module, name)(spark, ODD, target_rows=40)
    assert_same_rows(df, duck(ODD, getattr(module, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["tumbling_word_counts", "rank_words_per_window", "window_top_report", "hourly_top_words"])
def test_window_tasks_hold_no_more_words_when_the_feed_grows(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(records, "TASK_ROWS", 100)
    # Made-up lines for the test: every window has words of its own.
    lines = spark.range(6000).selectExpr("id AS seq", "timestamp_seconds(id * 900) AS ts", "concat('a', id, ' b', id, ' a', id) AS line")
    lines.union(lines.filter("seq < 50")).coalesce(1).write.parquet(f"{scratch}/written")
    shutil.copy(next(Path(f"{scratch}/written").glob("*.parquet")), f"{scratch}/word_lines.parquet")
    df = getattr(words, name)(spark, scratch)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 40 and max(sizes) < 3 * sum(sizes) / 60
    assert_same_rows(df, duck(scratch, getattr(words, name.upper() + "_SQL")))


def test_live_alerts_bring_few_records_together_again(spark, scratch, monkeypatch):
    # Made-up transactions for the test: 50 to a chunk of arrivals, some late, some repeated, some without ts or amount.
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        ts = None if rng.random() < 0.02 else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=8 * i - rng.choice([0, 0, 0, 30, 900]))
        amount = rng.choices([0.5, -3.0, None, 1.0, 20.0, 500.0, 700.0], [8, 2, 2, 2, 60, 1, 6])[0]
        rows += [(i * 1000, rng.choice([1, 1, 2, 3, 4]), ts, amount)] * rng.choice([1] * 20 + [3])
    spark.createDataFrame(rows, "seq bigint, account_id bigint, ts timestamp, amount double").coalesce(1).write.parquet(f"{scratch}/written")
    shutil.copy(next(Path(f"{scratch}/written").glob("*.parquet")), f"{scratch}/account_txns.parquet")
    seen = {}

    def counted(txns, order=("ts", "seq")):
        seen[order] = txns.count()
        return with_predecessor(txns, order=order)

    monkeypatch.setattr(arrivals, "with_predecessor", counted)
    got = arrivals.live_alert_audit(spark, scratch)
    assert {r.verdict for r in got.collect()} == {"same", "changed", "false", "missed"}
    assert_same_rows(got, duck(scratch, arrivals.LIVE_ALERT_AUDIT_SQL))
    assert 0 < seen[("seq",)] < seen[("ts", "seq")] / 2


@pytest.mark.parametrize("size,slide", [(10, 4), ("1 minute", "25 seconds")])
def test_sliding_windows_that_their_slide_does_not_divide(spark, size, slide):
    got = words.word_window_counts(spark, ODD, size, slide)
    wanted = windowed_count(words.word_tokens(spark, ODD, "ts", keep=("ts",)), "word", "ts", size, slide)
    assert_same_rows(got, wanted.toPandas())


@pytest.mark.parametrize("size,slide", [(10, 5), (60, 2), (7, 3), (6, 6)])
def test_sliding_windows_are_put_together_after_the_shuffle(spark, size, slide):
    # Made-up words for the test, also from before 1970, without a time or a word, and repeated.
    rng = random.Random(8)
    times = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s / 2) for s in range(-150, 150)]
    rows = [(rng.choice([*times, None]), rng.choice(["a", "a", "b", "", None])) for _ in range(500)]
    tokens = spark.createDataFrame(rows, "ts timestamp, word string")
    got = windowed_count_in_parts(records.in_batches(tokens, "word", 3, "batch"), "batch", "word", "ts", size, slide, 3, "part")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.count("RepartitionByExpression") == 2
    assert_same_rows(got.drop("part"), windowed_count(tokens, "word", "ts", size, slide).toPandas())
    tasks = got.select("window_end", "part", F.spark_partition_id().alias("task")).distinct()
    assert tasks.groupBy("window_end", "part").count().filter("count > 1").count() == 0


def test_quantiles_within_rank_error(spark):
    import math

    got = txns.approx_amount_quantiles_per_hour(spark, ODD).toPandas()
    amounts = duck(
        ODD,
        "SELECT CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS h, amount FROM "
        "(SELECT DISTINCT ON (seq) * FROM account_txns) WHERE ts IS NOT NULL AND amount IS NOT NULL",
    )
    by_hour = {h: sorted(g.amount.tolist()) for h, g in amounts.groupby("h")}
    assert len(got) == len(by_hour)
    for r in got.itertuples():
        vals = by_hour[r.hour_start.value // 3_600_000_000_000]
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - exact) for p in positions) <= max(1, 0.01 * len(vals))


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    src = spark.read.parquet(f"{ODD}/person_ages.parquet")
    middle = src.approxQuantile("seq", [0.5], 0.0)[0]
    target = f"{scratch}/ages"
    # The later half first, then the earlier half, then everything again.
    ages.merge_ages(spark, src.filter(src.seq > middle), target)
    ages.merge_ages(spark, src.filter(src.seq <= middle), target)
    once = ages.merge_ages(spark, src, target)
    assert_same_rows(once, duck(ODD, ages.AGE_TABLE_UPSERT_SQL))


def test_export_refuses_an_existing_folder(spark, scratch):
    words.counted_text_export(spark, ODD, f"{scratch}/out")
    with pytest.raises(Exception):
        words.counted_text_export(spark, ODD, f"{scratch}/out")


def test_late_jobs_write_their_side_outputs(spark, scratch):
    late = txns.late_txn_quarantine(spark, ODD, timely_path=f"{scratch}/timely")
    records = duck(ODD, "SELECT count(DISTINCT seq) AS n FROM account_txns WHERE ts IS NOT NULL").n[0]
    assert spark.read.parquet(f"{scratch}/timely").count() + late.count() == records
    tags.late_tag_window_counts(spark, ODD, late_path=f"{scratch}/late_tags")
    late_tags = spark.read.parquet(f"{scratch}/late_tags")
    assert late_tags.columns == ["seq", "ts", "watermark"]
    assert late_tags.filter("watermark IS NULL").count() == 0
