"""Readers for the stored tables, as batch or streaming DataFrames.

Every reader takes the folder holding the tables (one Parquet file ``<name>.parquet``
each) and applies a fixed schema, so no schema inference runs and a stream's schema
cannot drift between restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_SCHEMA = "seq bigint, account_id bigint, ts timestamp, amount double"
LINE_SCHEMA = "seq bigint, ts timestamp, line string"
AGES_SCHEMA = "seq bigint, name string, age int"
PROBES_SCHEMA = "seq bigint, name string"

SCHEMAS = {
    "account_txns": TXN_SCHEMA,
    "word_lines": LINE_SCHEMA,
    "tag_lines": LINE_SCHEMA,
    "number_lines": LINE_SCHEMA,
    "person_ages": AGES_SCHEMA,
    "name_probes": PROBES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the Parquet files of one table in ``tables_dir``.

    The file source watches a folder, so the table is selected by a file-name filter;
    files matching ``<name>*.parquet`` that appear later are picked up as new input.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def read_transactions(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Card transactions ``(seq, account_id, ts, amount)``."""
    if streaming:
        return read_stream(spark, tables_dir, "account_txns")
    return read_table(spark, tables_dir, "account_txns")


def read_line_table(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    """A line feed ``(seq, ts, line)``: ``word_lines``, ``tag_lines`` or ``number_lines``."""
    if streaming:
        return read_stream(spark, tables_dir, name)
    return read_table(spark, tables_dir, name)
