"""Per-row arrival watermarks: which rows came too late.

A feed's ``seq`` is its arrival order. When a row arrives, the watermark is the largest
``ts`` among rows that arrived before it, minus a delay. That is a running maximum over
the whole feed in ``seq`` order; computed naively it would need every row in one task.
Here it is a three-level scan:

1. ``seq`` is cut into chunks of ``chunk`` consecutive numbers; each row's running max
   within its chunk is a window over that chunk only (bounded size).
2. One summary row per chunk (its max ``ts``) is scanned within groups of
   ``GROUP_CHUNKS`` chunks, giving the max of the earlier chunks of the same group.
3. One row per group gives, through a window over the group summaries, the max of all
   earlier groups. At a trillion arrivals that is about twenty thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.records import dealt_by

DEFAULT_CHUNK = 50_000
GROUP_CHUNKS = 1024


def with_arrival_watermark(
    df: DataFrame,
    delay_seconds: float,
    seq: str = "seq",
    ts: str = "ts",
    chunk: int = DEFAULT_CHUNK,
    name: str = "watermark",
    earlier_max=None,
    dedup: bool = False,
    group_chunks: int = GROUP_CHUNKS,
    part: str | None = None,
) -> DataFrame:
    """Add ``name``: max ``ts`` of rows with a smaller ``seq`` minus ``delay_seconds``
    (null for the first row). ``df`` holds one row per ``seq`` and no null ``ts``.

    ``earlier_max`` (a timestamp) is the largest ``ts`` of rows that arrived before all
    of ``df``, such as earlier micro-batches of a stream. With ``dedup``, ``df`` may hold
    replays (rows sharing ``seq``); they are dropped inside the chunk partitioning, so the
    rows are shuffled once. With ``part``, a row's chunk number stays as a column of that
    name; after ``dedup``, rows are partitioned by it.
    """
    x = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    # Replays don't change a maximum, so it is taken before rows are dealt out.
    summary = x.groupBy("_chunk").agg(F.max(ts).alias("_chunk_max")).withColumn("_group", F.floor(F.col("_chunk") / F.lit(group_chunks)))
    if dedup:
        # Copies are whole-row equal, so a whole-row distinct (a hash aggregate) drops them.
        x = dealt_by(x, "_chunk").distinct()
    within = Window.partitionBy("_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = x.withColumn("_local_max", F.max(ts).over(within))
    in_group = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = summary.withColumn("_group_prior", F.max("_chunk_max").over(in_group))
    groups = summary.groupBy("_group").agg(F.max("_chunk_max").alias("_group_max"))
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    group_prior = groups.select("_group", F.max("_group_max").over(earlier_groups).alias("_groups_prior"))
    prior = chunks.join(group_prior, "_group", "left").select(
        "_chunk", F.greatest(F.col("_group_prior"), F.col("_groups_prior")).alias("_prior_max")
    )
    delay = F.lit(int(delay_seconds * 1_000_000))
    latest = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    if earlier_max is not None:
        latest = F.greatest(latest, F.lit(earlier_max).cast("timestamp"))
    out = local.join(prior, "_chunk", "left").withColumn(name, F.timestamp_micros(F.unix_micros(latest) - delay)).drop("_local_max", "_prior_max")
    return out.withColumnRenamed("_chunk", part) if part else out.drop("_chunk")
