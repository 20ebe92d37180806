"""Row counts taken while data is written, without a second pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], name: str = "rows") -> int:
    """Run ``write(df)`` and return how many rows passed through it.

    The count is an observed metric: each task adds its rows while the write runs, and
    the sum arrives with the job's completion, so the input is read once.
    """
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])
