"""Text and console sinks."""

from __future__ import annotations

import pytest

from streamlens.streaming.sinks import print_rows, write_text


def test_write_text_writes_nulls_as_empty_records_and_refuses_existing_folders(spark, scratch):
    # Made-up lines for the test.
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "seq bigint, line string")
    write_text(df, f"{scratch}/t")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/t").collect()) == ["", "", "a b"]
    with pytest.raises(Exception):
        write_text(df, f"{scratch}/t")


def test_print_rows_shows_a_table(spark, capsys):
    df = spark.createDataFrame([("mira,31",), ("tomo,45",)], "label string")
    assert print_rows(df, 5) is None
    out = capsys.readouterr().out
    assert "mira,31" in out and "tomo,45" in out
