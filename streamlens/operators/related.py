"""Finding the members that share most sets with each other, such as tags of the same lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.lookup import sized_for_broadcast
from streamlens.operators.ranking import rank_within
from streamlens.streaming.paths import checkpointed

#: All pairs of a set are listed only up to this many members.
SHORT_SET = 32


def _similarity(together: Column, n: Column, other: Column) -> Column:
    return together / (n + other - together)


def _counted(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def _scored(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Both directions of every pair of ids, with the share of their sets that hold both."""
    n = sizes.select("id", "member", "n")
    sized = pairs.join(n.toDF("a", "a_member", "a_n"), "a").join(n.toDF("b", "b_member", "b_n"), "b")
    sized = sized.withColumn("similarity", _similarity(F.col("together"), F.col("a_n"), F.col("b_n")))
    one, other = F.col("a_member"), F.col("b_member")
    turned = F.array(F.struct(one.alias("member"), other.alias("related")), F.struct(other.alias("member"), one.alias("related")))
    return sized.select(F.inline(turned), "together", "similarity")


def most_related(sets: DataFrame, members: str, name: str, k: int = 5, short: int = SHORT_SET) -> DataFrame:
    """The ``k`` members most similar to each member: ``name, rank, related, together, similarity``.

    ``members`` is an array column of different strings per row. Similarity is the number of
    rows holding both members (``together``) over the number holding either; ties go to the
    smaller ``related``. Members that are never with others give no row.

    A row of a thousand members has half a million pairs. So only rows of up to ``short``
    members are paired in full. They show how similar a member's ``k`` best partners are at
    least. In the longer rows, a pair is listed only if it could reach that for one of its two
    members, even if every long row that may hold both did. The result is exact, as pairs left
    out can't be among the best of either. How many that spares depends on the data: few where
    most members are rare.
    """
    rows = checkpointed(sets.select(F.col(members).alias("members")).filter(F.size("members") > 0))
    is_long = F.size("members") > short
    sizes = rows.select(F.explode("members").alias("member"), is_long.cast("int").alias("long"))
    sizes = sizes.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.sum("long").alias("n_long"))
    # Pairs hold numbers instead of names, as there are far more pairs to shuffle than members.
    sizes = sized_for_broadcast(sizes.withColumn("id", F.monotonically_increasing_id()))

    later = F.filter("members", lambda m: m > F.col("a"))
    few = _counted(rows.filter(~is_long).select("members", F.explode("members").alias("a")).select("a", F.explode(later).alias("b")))
    ids = sizes.select("member", "id")
    few = few.join(ids.toDF("a", "a_id"), "a").join(ids.toDF("b", "b_id"), "b")
    few = checkpointed(few.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "together"))
    known = _scored(few, sizes)
    # What a member's partners reach at least, and the most short rows it shares with any of them.
    floors = rank_within(known, ["member"], "similarity", "related", k).filter(F.col("rank") == k).select("member", F.col("similarity").alias("floor"))
    most = known.groupBy("member").agg(F.max("together").alias("most"))
    limits = sizes.filter("n_long > 0").join(floors, "member", "left").join(most, "member", "left").na.fill(0, ["floor", "most"])

    longer = rows.filter(is_long).withColumn("row", F.monotonically_increasing_id())
    longer = longer.select("row", F.explode("members").alias("member")).join(sized_for_broadcast(limits), "member")
    longer = longer.groupBy("row").agg(F.collect_list(F.struct("member", "id", "n", "n_long", "floor", "most")).alias("members"))

    def may_matter(m: Column) -> Column:
        together = F.least(m["most"], F.col("own.most")) + F.least(m["n_long"], F.col("own.n_long"))
        together = F.least(together, m["n"], F.col("own.n"))
        return (m["member"] > F.col("own.member")) & (_similarity(together, m["n"], F.col("own.n")) >= F.least(m["floor"], F.col("own.floor")))

    chosen = F.transform(F.filter("members", may_matter), lambda m: m["id"])
    many = longer.select("members", F.explode("members").alias("own")).select(F.col("own.id").alias("a"), F.explode(chosen).alias("b"))
    many = many.withColumn("together", F.lit(1).cast("bigint"))
    # One sum over both, so that the pairs of longer rows are shuffled once.
    pairs = few.unionByName(many).groupBy("a", "b").agg(F.sum("together").alias("together"))
    best = rank_within(_scored(pairs, sizes), ["member"], "similarity", "related", k)
    return best.select(F.col("member").alias(name), "rank", "related", "together", "similarity")
