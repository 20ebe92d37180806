"""Whitening embeddings: uncorrelated directions of equal spread, widest first.

Copies of a vector are grouped before anything is fitted. Each distinct vector then enters
the sums and the covariance once, weighted by one or by its number of copies, is whitened
once, and the result is joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from .storage import saved

COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
#: Directions with less than this share of the widest one's variance count as having none.
_FLAT = 1e-12


def on_grid(vector: str, steps: int = GRID_STEPS, origin: int = GRID_ORIGIN) -> Column:
    """A vector's numbers as whole grid steps, so that sums are exact and vectors that differ
    by rounding only are copies. Null when the vector is null or holds a null or non-finite
    number."""
    usable = F.forall(vector, lambda c: F.coalesce(c.cast("double").between(-1.7976931348623157e308, 1.7976931348623157e308), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(origin).cast("long")))


@dataclass
class Whitening:
    """What was fitted: ``weight`` vectors adding up to ``sums``, and their ``directions``
    (one column each) with the ``variances`` along them, out of ``variance`` in all."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.weight * vectors - self.sums) / self.weight

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(groups: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the numbers that ``part`` makes of each batch of vectors and weights.

    Tasks add up their own batches and hand on one row per number, so what reaches the
    driver depends on the length of a vector alone.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)), batch.column(1).to_numpy()).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    rows = groups.mapInArrow(add, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("whole")).orderBy("at").collect()
    return np.array([r.whole for r in rows], dtype=np.int64 if kind == "long" else np.float64)


def _fit(groups: DataFrame, components: int) -> Whitening:
    """Directions of the largest variance among ``groups`` (a vector and its weight)."""
    sums = _added_up(groups, lambda x, w: np.append(w @ x, w.sum()), "long")
    if not len(sums):
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(fitted.sums)

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        c = fitted.centred(x)
        return c.T @ (c * w[:, None])

    covariance = _added_up(groups, products, "double").reshape(size, size) / fitted.weight
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in range(size - 1, -1, -1) if variances[i] > _FLAT * variances[-1]][:components]
    return Whitening(fitted.weight, fitted.sums, directions[:, kept], variances[kept], float(np.trace(covariance)))


def with_whitened(
    df: DataFrame, vector: str, out: str = "whitened", components: int = COMPONENTS, weigh_copies: bool = False
) -> tuple[DataFrame, Whitening]:
    """``df`` with ``out``, the whitened form of each ``vector`` (an array of whole numbers,
    see :func:`on_grid`) along up to ``components`` directions, and what was fitted.

    With ``weigh_copies`` a vector counts as often as it occurs, otherwise once. Fewer
    directions result when vectors are shorter or vary in fewer directions; none when they
    are all equal. Rows keep all their columns (one named ``out`` is replaced). A null vector
    gives null, as does one whose length is not the most common one. ``identity_error`` is
    the largest difference between the covariance of the results and the identity. A vector
    that very many rows share is split over tasks by Spark's skew-join handling.
    """
    ship_to_executors(df.sparkSession)
    groups = saved(df.filter(F.col(vector).isNotNull()).groupBy(F.col(vector).alias("x")).agg(F.count(F.lit(1)).alias("w")), "vectors")
    length = groups.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    groups = groups.filter(F.size("x") == (length["size"] if length else 0)).select("x", F.col("w") if weigh_copies else F.lit(1).cast("long").alias("w"))
    model = _fit(groups, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = model.whiten(_matrix(batch.column(0))) if len(model.variances) else np.zeros((batch.num_rows, 0))
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * made.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))], ["x", "w", "whitened"])

    done = saved(groups.mapInArrow(whiten, "x array<bigint>, w bigint, whitened array<double>"), "whitened")
    if size := len(model.variances):
        moments = _added_up(done.select("whitened", "w"), lambda y, w: np.concatenate((w @ y, (y.T @ (y * w[:, None])).ravel())), "double") / model.weight
        covariance = moments[size:].reshape(size, size) - np.outer(moments[:size], moments[:size])
        model.identity_error = float(np.abs(covariance - np.eye(size)).max())
    back = done.select(F.col("x").alias("_x"), F.col("whitened").alias("_whitened"))
    kept = df.select([c for c in df.columns if c != out])
    return kept.join(back, F.col(vector) == F.col("_x"), "left").withColumnRenamed("_whitened", out).drop("_x"), model


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the 16 widest directions, one row per direction, with the
    exact squared distance from the mean (``deviation``, in grid steps times ``n``, squared)."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", on_grid("embedding").alias("x")).filter("x IS NOT NULL")
    rows, model = with_whitened(vectors, "x")
    n, sums = F.lit(model.weight).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums]).cast("array<long>")
    squares = F.zip_with("x", sums, lambda x, s: (n * x - s) * (n * x - s))
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.variances]).cast("array<double>")
    rows = rows.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
