"""Drawing the documents that look most like a target collection.

Every run of up to so many words is a feature, and features fall into buckets. A bucket
gains weight when it is more frequent in the target than in the corpus; a document's weight
is the sum over its features. Adding random noise of the right shape before taking the
highest scores makes the draw a sample with these weights.

Much text repeats line by line, so texts are cut at line ends and the features of each
distinct line of a block of texts are worked out once. They count as often as the line
occurs; runs of words that cross a line end are added on top.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_in_parts
from ..session import ship_to_executors
from ..sources.tables import read_table
from .storage import saved

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

_BLOCK_BYTES = 1 << 24
_LINE_BYTES = 1 << 20
#: Bytes of words as they are, with A-Z lower-cased; white space for all others.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _line_words(line: bytes) -> Iterator[list[bytes]]:
    """The words of a line, in lists that each cover about ``_LINE_BYTES``."""
    line, start = line.translate(_FOLDED), 0
    while start < len(line):
        gap = line.find(b" ", start + _LINE_BYTES)
        end = len(line) if gap < 0 else gap
        yield line[start:end].split()
        start = end


def _runs(words: list[bytes], longest: int, first_end: int = 0, last_start: int | None = None) -> Iterator[int]:
    """Checksums of the runs of up to ``longest`` words that end after ``first_end`` words and
    start before ``last_start``."""
    starts = len(words) if last_start is None else last_start
    for size in range(1, longest + 1):
        for i in range(max(0, first_end - size + 1), min(starts, len(words) - size + 1)):
            yield zlib.crc32(b" ".join(words[i : i + size]))


@dataclass
class TextFeatures:
    """Features of some texts: by distinct line, with the lines of each text, and those that
    cross line ends by text."""

    texts: int
    line_words: np.ndarray
    line_of: np.ndarray  # of each feature within a line
    bucket: np.ndarray
    held_by: np.ndarray  # the text of each occurrence of a line
    held: np.ndarray  # and that line
    crossed_by: np.ndarray  # the text of each feature across lines
    crossing: np.ndarray  # and its bucket

    def totals(self, buckets: int) -> np.ndarray:
        """How many features of all texts fall into each bucket."""
        times = np.bincount(self.held, minlength=len(self.line_words))
        inside = np.bincount(self.bucket, times[self.line_of], buckets)
        return inside.astype(np.int64) + np.bincount(self.crossing, minlength=buckets)

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's features of the ``values`` of their buckets."""
        lines = np.bincount(self.line_of, values[self.bucket], len(self.line_words))
        sums = np.bincount(self.held_by, lines[self.held], self.texts) + np.bincount(self.crossed_by, values[self.crossing], self.texts)
        return np.rint(sums).astype(np.int64)

    def words(self) -> np.ndarray:
        return np.bincount(self.held_by, self.line_words[self.held], self.texts).astype(np.int64)


def text_features(texts: list[bytes | None], longest: int = LONGEST, buckets: int = BUCKETS) -> TextFeatures:
    """The features of UTF-8 texts. Words consist of ASCII letters and digits and of
    characters beyond ASCII, A-Z lower-cased; a null text has none. Very long lines are cut
    between words and treated like several lines."""
    numbers: dict[bytes, list[int]] = {}
    edges: list[tuple[list[bytes], list[bytes]]] = []
    sums, line_words, per_line = array("I"), array("q"), array("q")
    held_by, held, crossed_by, crossing = array("q"), array("q"), array("q"), array("I")
    for i, data in enumerate(texts):
        tail: list[bytes] = []
        for line in (data or b"").split(b"\n"):
            if (pieces := numbers.get(line)) is None:
                pieces = numbers[line] = []
                for words in _line_words(line):
                    before = len(sums)
                    sums.extend(map(zlib.crc32, words) if longest == 1 else _runs(words, longest))
                    pieces.append(len(line_words))
                    line_words.append(len(words))
                    per_line.append(len(sums) - before)
                    edges.append((words[: longest - 1], words[1 - longest :] if longest > 1 else []))
            for piece in pieces:
                held_by.append(i)
                held.append(piece)
                if longest > 1:
                    head, end = edges[piece]
                    found = len(crossing)
                    crossing.extend(_runs(tail + head, longest, len(tail), len(tail)))
                    crossed_by.extend([i] * (len(crossing) - found))
                    tail = end if line_words[piece] >= longest - 1 else (tail + end)[1 - longest :]
    as_buckets = lambda values: (np.frombuffer(values, np.uint32) % buckets).astype(np.int64)
    ints = lambda values: np.frombuffer(values, np.int64)
    return TextFeatures(
        len(texts), ints(line_words), np.repeat(np.arange(len(line_words)), ints(per_line)), as_buckets(sums),
        ints(held_by), ints(held), ints(crossed_by), as_buckets(crossing),
    )


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Stretches of ``texts`` of about ``_BLOCK_BYTES`` each."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or b"")
        if held >= _BLOCK_BYTES or i == len(texts):
            yield start, i
            start, held = i, 0


def bucket_totals(docs: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own texts."""
    ship_to_executors(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for a, b in _blocks(texts.to_pylist()):
                total += text_features(texts[a:b].to_pylist(), longest, buckets).totals(buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target,
    every bucket counting one feature more than it has; rounded down."""
    s_all, t_all, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``; columns of these names are
    replaced."""
    ship_to_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        values, parts = texts.to_list(), [np.zeros((0, 3), np.int64)]
        for a, b in _blocks(values):
            found = text_features(values[a:b], longest, len(shared.value))
            parts.append(np.column_stack((found.words(), found.by_text(np.ones(len(shared.value))), found.by_text(shared.value))))
        return pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    kept = [c for c in docs.columns if c not in ("n_words", "n_features", "weight")]
    return docs.select(*kept, weigh(F.col(text).cast("binary")).alias("_w")).select(*kept, "_w.*")


def noise(key: Column, seed: int = SEED) -> Column:
    """Noise for a draw by weight (Gumbel, in thousandths, rounded down), the same for the
    same key and seed. A null key counts as an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = PERCENT,
    least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those that look
    like the texts of ``target`` being likelier.

    Returns one row per row of ``docs``: its id, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn ones from 1 by falling score (ties to the
    smaller id) and is null for the others. Empty and null texts have no features and weight
    zero. An empty target prefers what is rare in the corpus.
    """
    gains = bucket_gains(bucket_totals(docs, text, longest, buckets), bucket_totals(target, text, longest, buckets))
    weighed = with_weights(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), gains, "_text", longest).drop("_text")
    weighed = saved(weighed.withColumn("score", F.col("weight") + noise(F.col("_id"), seed)), "weights")
    fit = F.col("n_words") >= least_words
    drawn = weighed.filter(fit).count() * percent // 100
    # One order for all: those to choose from come first, so their places are their ranks.
    placed = rank_in_parts(weighed.withColumn("_out", ~fit), [], [F.col("_out").asc(), F.col("score").desc(), F.col("_id").asc()], rank="_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place"))
    return placed.select(F.col("_id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like the benchmark texts."""
    out = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")
