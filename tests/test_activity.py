"""Rolling activity from merged sketches against exact figures."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from streamlens.plans.activity import rolling_active_accounts, rolling_activity, summarise_hours
from table_checks import tables_dir

COLUMNS = ["window_end", "txns_day", "accounts_day", "accounts_week", "median_day", "p99_day"]


def check(got, records):
    """``records`` holds (ts, account, amount) once each."""
    hour = timedelta(hours=1)
    ends = {ts.replace(minute=0, second=0, microsecond=0) + hour for ts, _, _ in records}
    assert sorted(r.window_end for r in got) == sorted(ends)
    for r in got:
        day = [x for x in records if r.window_end - 24 * hour <= x[0] < r.window_end]
        week = {x[1] for x in records if r.window_end - 168 * hour <= x[0] < r.window_end}
        assert r.txns_day == len(day)
        assert r.accounts_day == pytest.approx(len({x[1] for x in day}), rel=0.05)
        assert r.accounts_week == pytest.approx(len(week), rel=0.05)
        amounts = sorted(x[2] for x in day if x[2] is not None)
        for q, value in ((0.5, r.median_day), (0.99, r.p99_day)):
            if not amounts:
                assert value is None
                continue
            exact, allowed = math.ceil(q * len(amounts)), max(1, 0.01 * len(amounts))
            assert value in amounts
            assert bisect_left(amounts, value) + 1 - allowed <= exact <= bisect_right(amounts, value) + allowed


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rolling_activity_of_the_tables(spark, scratch, scale):
    got = rolling_active_accounts(spark, tables_dir(scale), f"{scratch}/out", f"{scratch}/hours")
    assert got.columns == COLUMNS
    rows = {r.seq: (r.ts, r.account_id, r.amount) for r in spark.read.parquet(f"{tables_dir(scale)}/account_txns.parquet").filter("ts IS NOT NULL").collect()}
    assert spark.read.parquet(f"{scratch}/hours").count() == got.count()
    check(got.collect(), list(rows.values()))


def test_gaps_and_missing_amounts(spark):
    start = datetime(2024, 1, 1)
    records = [(start + timedelta(hours=h), a, v) for h, a, v in [(0, 1, None), (1, 2, 5.0), (24, 1, 7.0), (49, 3, None), (168, 4, -1.0), (169, 4, 0.0), (400, 1, None)]]
    txns = spark.createDataFrame(records, "ts timestamp, account_id long, amount double")
    check(rolling_activity(summarise_hours(txns)).collect(), records)
    assert rolling_activity(summarise_hours(txns.limit(0))).count() == 0
