"""Ranking and top-k within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.report import join_entries_by_rank, report_entry
from streamlens.operators.lookup import sized_for_broadcast
from streamlens.streaming.paths import checkpointed


def rank_within(
    df: DataFrame,
    by: list[str],
    value: str,
    tiebreak: str,
    k: int | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Dense ranks 1, 2, 3, ... within each ``by`` group: ``value`` descending, then
    ``tiebreak`` ascending (strings compare by code point), no shared ranks.

    With ``k``, only ranks ``1..k`` are kept. Spark then plans a ``WindowGroupLimit``
    on both sides of the shuffle, so each task sends at most ``k`` rows per group; a
    group's full member list never meets in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    out = df.withColumn(rank, F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.filter(F.col(rank) <= k)
    return out


def rank_parted(df: DataFrame, by: str, part: str, value: str, tiebreak: str, tasks: int, k: int | None = None) -> DataFrame:
    """:func:`rank_within` of rows partitioned by ``by`` and ``part``, in ``tasks`` tasks,
    however many the session gives a shuffle.

    With ``k``, the best ``k`` rows of each part are found where they are, and only these are
    brought together per group.
    """
    if k is not None:
        df = rank_within(df, [by, part], value, tiebreak, k).drop("rank")
    return rank_within(df.repartition(tasks, by), [by], value, tiebreak, k)


def rank_in_parts(df: DataFrame, by: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """The place 1, 2, 3, ... of every row within its ``by`` group in ``order``, however
    large a group is (``by`` may be empty).

    Rows are sorted over all tasks at once: each task sorts one range, and a row's place
    follows from its place in the range and the sizes of the ranges before it. Only one row
    per range, and one per group, is gathered on top. Rows that tie get different places, so
    ``order`` should name a unique column last where results must not vary.
    """
    keys = [F.col(c).asc() for c in by] + order
    numbered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    numbered = checkpointed(numbered.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)}))
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = numbered.join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range").withColumn(rank, F.col("_before") + F.col("_at") + 1)
    placed = placed.drop("_range", "_before", "_at")
    if not by:
        return placed
    first = placed.groupBy(*by).agg(F.min(rank).alias("_first")).select(*[F.col(c).alias(f"_by_{c}") for c in by], "_first")
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    return placed.join(sized_for_broadcast(first), same).withColumn(rank, F.col(rank) - F.col("_first") + 1).drop("_first", *[f"_by_{c}" for c in by])


def rank_report(df: DataFrame, by: str, rank: str = "rank", word: str = "word", freq: str = "freq") -> DataFrame:
    """One leaderboard text per ``by`` value from ranked rows (keep them to a top-k first).

    Each entry reads ``" rank: R name: W freq: N"`` plus a newline, best first.
    """
    entries = F.collect_list(F.struct(F.col(rank).alias("rank"), report_entry(rank, word, freq).alias("text")))
    return df.groupBy(by).agg(join_entries_by_rank(entries).alias("report"))
