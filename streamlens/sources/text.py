"""Plain text files as a source of lines, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the UTF-8 text files in ``folder`` as a ``line string`` column.

    Line terminators (``\\n``, ``\\r\\n``, ``\\r``) are removed; everything else is kept byte
    for byte. As a stream, each new file in the folder is read once, and the file list
    is recorded in the checkpoint so a restart does not read a file twice.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(folder).withColumnRenamed("value", "line")
    return spark.read.text(folder).withColumnRenamed("value", "line")
