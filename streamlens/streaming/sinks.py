"""Exactly-once file sinks for ``foreachBatch`` and readers of what they wrote.

A micro-batch that fails after writing is re-run by Spark with the same ``batch_id`` and
the same input after a restart. Each batch therefore goes to its own folder
``<table>/batch_id=<n>``. It is written to a temporary name first, a small note then lists
its files, and they are moved into place. A batch with a note is never written again: if
some of its files have not been moved yet, because the store moves them one by one and the
job was stopped in between, they are moved now. A table is the union of its batch folders.
For tables of updated aggregates see :mod:`streamlens.streaming.sliced`.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException


def file_system(spark: SparkSession, path: str):
    """``path`` as Hadoop knows it, and the file system it lies in."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write one small new file."""
    at, fs = file_system(spark, path)
    out = fs.create(at, False)
    out.write(json.dumps(content).encode())
    out.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """What :func:`write_json` wrote, or None if its writer was stopped midway."""
    at, fs = file_system(spark, path)
    stream = fs.open(at)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _read_note(spark: SparkSession, table: str, batch_id: int) -> dict | None:
    """Where a batch was staged and which files it has; None if it was not written in full."""
    folder, fs = file_system(spark, f"{table}/_notes/{batch_id}")
    for found in fs.listStatus(folder) if fs.exists(folder) else []:
        if (note := read_json(spark, found.getPath().toString())) is not None:
            return note
    return None


def _files_below(fs, folder) -> list[str]:
    """Paths of all data files below ``folder``, relative to it."""
    found, listing, root = [], fs.listFiles(folder, True), fs.makeQualified(folder).toString()
    while listing.hasNext():
        path = listing.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.append(path.toString()[len(root) + 1 :])
    return found


def _move_into_place(spark: SparkSession, table: str, batch_id: int, note: dict) -> None:
    staged, fs = file_system(spark, f"{table}/{note['staged']}")
    final, _ = file_system(spark, f"{table}/batch_id={batch_id}")
    if not fs.exists(final) and not fs.rename(staged, final):
        raise RuntimeError(f"could not commit batch {batch_id} of {table}")
    there = set(_files_below(fs, final))
    for name in note["files"]:
        if name not in there:
            target, _ = file_system(spark, f"{table}/batch_id={batch_id}/{name}")
            fs.mkdirs(target.getParent())
            if not fs.rename(file_system(spark, f"{table}/{note['staged']}/{name}")[0], target):
                raise RuntimeError(f"could not commit {name} of batch {batch_id} of {table}")


def batch_written(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` of ``table`` was written; completes it if a stop left some
    of its files unmoved."""
    note = _read_note(spark, table.rstrip("/"), batch_id)
    if note is not None:
        _move_into_place(spark, table.rstrip("/"), batch_id, note)
    return note is not None or path_exists(spark, f"{table.rstrip('/')}/batch_id={batch_id}")


def write_batch_once(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless that batch is already there."""
    spark, table = df.sparkSession, table.rstrip("/")
    if batch_written(spark, table, batch_id):
        return
    staged = f"_tmp-{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table}/{staged}", partitionBy=partition_by)
    folder, fs = file_system(spark, f"{table}/{staged}")
    note = {"staged": staged, "files": _files_below(fs, folder)}
    write_json(spark, f"{table}/_notes/{batch_id}/{uuid.uuid4().hex}.json", note)
    _move_into_place(spark, table, batch_id, note)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of a batch-folder table with their ``batch_id`` (empty when nothing was written)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").option("pathGlobFilter", "*.parquet").parquet(table)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """An append-only batch-folder table without the batch column."""
    return read_batches(spark, table, schema).drop("batch_id")


def read_latest(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """A table of updated rows: per key, the row from the newest batch."""
    rows = read_batches(spark, table, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


class BatchFolderSink:
    """``foreachBatch`` function writing each micro-batch once to ``table``."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, self.table, batch_id)


def write_checkpointed(df: DataFrame, table: str, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    """Stream ``df`` into a batch-folder table under ``checkpoint``; returns the query.

    With the default ``availableNow`` trigger the call returns once all input present at
    the start is processed; pass ``trigger={"processingTime": "10 seconds"}`` to keep the
    query running.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(BatchFolderSink(table)).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def start(writer, trigger: dict | None = None, restarts: int = 3):
    """Start a streaming writer; with the default ``availableNow`` trigger, wait for it.

    A run to completion that fails is restarted from its checkpoint up to ``restarts``
    times. That is safe because every sink here writes each batch once: a batch that
    failed after its write is replayed without repeating rows. (After a stateful batch
    failed between the state commit and the batch commit, Spark's first restart can fail
    once more; the next one completes the batch.)
    """
    trig = trigger or {"availableNow": True}
    finite = bool(trig.get("availableNow") or trig.get("once"))
    attempt = 0
    while True:
        query = writer.trigger(**trig).start()
        if not finite:
            return query
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException:
            if attempt >= restarts:
                raise
            attempt += 1


def write_text(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text record per row from ``column`` (a null as an empty record) to
    ``path``; by default the write fails when ``path`` exists."""
    df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value")).write.mode(mode).text(path)


def print_rows(df: DataFrame, limit: int = 20, trigger: dict | None = None):
    """Print rows to stdout: ``show`` for a table, the console sink for a stream
    (returns the streaming query)."""
    if df.isStreaming:
        writer = df.writeStream.format("console").option("numRows", limit).option("truncate", False).outputMode("append")
        return start(writer, trigger)
    df.show(limit, truncate=False)
    return None
