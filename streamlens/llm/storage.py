"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..streaming.paths import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a Parquet table under the cluster's shared checkpoint
    folder and read back, so a lost executor costs no more than the table's own tasks."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
