"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .storage import saved


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """One pass: larger neighbours, then smaller ones, are linked to the smallest nearby."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    up = links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(low, "u")
    up = up.select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    low = up.groupBy("u").agg(F.min("v").alias("m"))
    down = up.join(low, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return down.unionAll(low).distinct()


def _digest(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def component_labels(links: DataFrame) -> DataFrame:
    """The component of every linked node; ``links`` has two columns of one type.

    Returns ``node, component`` where ``component`` is the smallest node reachable. Each
    pass links nodes to the smallest node near them, which leaves one star per component
    after a few passes. Passes aggregate before they shuffle and are saved, so no node's
    links meet in one task. Links with a null end, and links of a node to itself, are
    ignored; nodes without other links are not returned.
    """
    a, b = links.columns
    links = saved(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = saved(_linked_to_smallest(links), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
