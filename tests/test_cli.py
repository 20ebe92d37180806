"""The command line lists the batch jobs and runs one."""

from __future__ import annotations

from table_checks import assert_same_rows, duck, tables_dir
from streamlens.__main__ import main
from streamlens.plans import words


def test_runs_a_job_into_parquet(spark, scratch):
    odd = tables_dir("odd")
    assert main(["run", "word_totals", odd, f"{scratch}/out"]) == 0
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), duck(odd, words.WORD_TOTALS_SQL))
