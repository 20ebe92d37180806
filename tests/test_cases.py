"""Case files and usual amounts against their SQL, also with busy accounts split."""

from __future__ import annotations

import statistics

import pytest

from table_checks import assert_same_rows, duck, tables_dir
from streamlens.plans import cases
from streamlens.sources.tables import read_transactions

ODD = tables_dir("odd")


@pytest.mark.parametrize("target_rows", [500, 2_000_000])
def test_case_files(spark, target_rows):
    expected = duck(ODD, cases.ALERT_CASE_FILE_SQL)
    assert len(expected) > 50
    assert_same_rows(cases.case_files(read_transactions(spark, ODD), target_rows=target_rows), expected)


def test_unusual_amounts(spark, scratch):
    assert_same_rows(cases.unusual_amounts(spark, ODD, f"{scratch}/out"), duck(ODD, cases.UNUSUAL_AMOUNTS_SQL))


def test_medians(spark):
    groups = {1: [5.0], 2: [1.0, 3.0], 3: [0.01, 0.01, 900.0, 1e6], 4: [2.0] * 9 + [2.01] * 9, 5: [7.0, 7.001, 7.002], 6: [-1.0, 0.0, None]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double")
    got = {r.k: r.usual for r in cases.exact_medians(df, "k", "v").collect()}
    assert got == pytest.approx({k: statistics.median(values) for k, values in groups.items() if k != 6})
    assert cases.exact_medians(df.limit(0), "k", "v").count() == 0
