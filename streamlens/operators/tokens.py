"""Line tokenizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import split_tokens, whitespace_tokens


def tokenize(df: DataFrame, line: str = "line", sep: str = " ", keep: tuple[str, ...] = ("seq", "ts")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based, int) and ``word``.

    Splits on a literal one-character separator with ``String.split`` rules (see
    :func:`streamlens.functions.split_tokens`). Null lines give no rows. Runs as a
    generator inside the scan stage: no shuffle.
    """
    return df.select(*keep, F.posexplode(split_tokens(line, sep)).alias("pos", "word"))


def tokenize_whitespace(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per maximal run of non-white-space characters: ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(whitespace_tokens(line)).alias("word"))


def token_count(line: str = "line", sep: str = " "):
    """Number of tokens of a line as a column; 0 for a null line."""
    return F.when(F.col(line).isNull(), F.lit(0)).otherwise(F.size(split_tokens(line, sep))).cast("bigint")
