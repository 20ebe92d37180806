"""Per-key scans in time order that stay parallel when one key is very hot.

A running total or a "previous row" per account is naturally a window function
partitioned by the account. Partitioned that way, an account holding a third of all rows
would be sorted and scanned by one task. Here each key's rows are cut into time buckets
sized so a bucket holds about ``target_rows`` rows:

1. A partial-aggregated count per key (one small row per key and task) finds the hot
   keys; there are at most ``rows / target_rows`` of them, so that table has a proven
   bound and is broadcast only after its size is checked.
2. Rows are hash-partitioned by ``(key, bucket)``; cold keys have bucket 0, hot keys are
   cut into time buckets of equal width, and buckets that bursts leave too full are cut
   again in the same way until they hold at most twice ``target_rows`` or one ``ts``.
3. The scan runs inside each bucket, and a small per-bucket summary (count, sums, last
   row) carries the state across bucket edges through a window over the summaries.

Results are exact: buckets follow time order, and rows with equal ``ts`` share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.records import dealt_by

PART = "_part"
HOT = "_hot"
DEFAULT_TARGET_ROWS = 500_000
MAX_BROADCAST_ROWS = 1_000_000


@dataclass
class OrderedRecords:
    """Deduplicated records partitioned by ``keys`` and :data:`PART`, ready for scans."""

    df: DataFrame
    keys: list[str]
    order: list[str]
    split: bool
    buckets: int = 0  # of hot keys, at most

    @property
    def group(self) -> list[str]:
        """Columns of one scan group: the keys, plus the time bucket when keys were split."""
        return [*self.keys, PART] if self.split else list(self.keys)

    def with_df(self, df: DataFrame) -> "OrderedRecords":
        """The same layout over ``df``, a per-row extension of this one's rows."""
        return OrderedRecords(df, self.keys, self.order, self.split, self.buckets)


def _place(df: DataFrame, first: str) -> Column:
    """Where a row stands in the order: microseconds of a timestamp, or a whole number itself."""
    return F.col(first) if dict(df.dtypes)[first] == "bigint" else F.unix_micros(F.col(first))


def _overfull(df: DataFrame, group: list[str], ts: str, target_rows: int, above: int) -> tuple[DataFrame, int, int, int]:
    """Groups of more than ``above`` rows with different ``ts``, each with its first time
    ``_t0``, the width ``_w`` of its new buckets in microseconds and their number ``_k``; then
    the number of these groups, of their new buckets, and of all rows."""
    at = _place(df, ts)
    stats = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_t0"), F.max(at).alias("_t1"))
    span = F.col("_t1") - F.col("_t0") + 1
    width = F.greatest(F.lit(1), F.floor(span.cast("double") * F.lit(target_rows) / F.col("_n"))).cast("bigint")
    stats = stats.withColumn("_full", (F.col("_n") > above) & (F.col("_t1") > F.col("_t0")))
    # All other groups become one row, which only keeps count of their rows.
    named = [F.when(F.col("_full"), F.col(c)).alias(c) for c in group]
    stats = stats.groupBy(*named, "_full").agg(F.sum("_n").alias("_n"), F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1"))
    stats = stats.withColumn("_w", width).withColumn("_k", F.when(F.col("_full"), F.ceil(span / F.col("_w"))))
    stats = stats.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else stats
    counts = stats.agg(F.count_if("_full"), F.sum("_k"), F.sum("_n")).first()
    return stats.filter("_full").select(*group, "_t0", "_w", "_k"), *(int(c or 0) for c in counts)


def _cut(df: DataFrame, full: DataFrame, n_full: int, group: list[str], ts: str) -> DataFrame:
    """Rows of the ``full`` groups get the start of their new bucket as :data:`PART`."""
    side = F.broadcast(full) if n_full <= MAX_BROADCAST_ROWS else full
    start = F.col("_t0") + F.floor((_place(df, ts) - F.col("_t0")) / F.col("_w")).cast("bigint") * F.col("_w")
    out = df.join(side.drop("_k"), group, "left")
    return out.withColumn(HOT, F.col(HOT) | F.col("_w").isNotNull()).withColumn(PART, F.coalesce(start, F.col(PART))).drop("_t0", "_w")


def ordered_records(
    df: DataFrame,
    keys: list[str],
    order: tuple[str, ...] = ("ts", "seq"),
    dedup_on: tuple[str, ...] | None = ("seq",),
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> OrderedRecords:
    """Partition rows for scans per ``keys`` in ``order`` (its first column is a
    timestamp or a bigint), dropping rows that share ``dedup_on`` (replayed records) on the way.

    The first column of ``order`` must have no nulls. One shuffle, by ``(keys, bucket)``, serves the
    dedup, the scans and the bucket summaries. The small table of hot keys is
    checkpointed to the shared checkpoint folder, so it is computed once and its size is
    known before it is broadcast.
    """
    ts = order[0]
    full, n_full, buckets, rows = _overfull(df, keys, ts, target_rows, target_rows)
    if n_full == 0:
        out = dealt_by(df, *keys, rows=rows)
        if dedup_on:
            out = out.dropDuplicates([*keys, *dedup_on])
        return OrderedRecords(out.withColumn(PART, F.lit(0).cast("bigint")), list(keys), list(order), False)
    parted, group = df.withColumn(PART, F.lit(0).cast("bigint")).withColumn(HOT, F.lit(False)), list(keys)
    while n_full:
        parted, group = _cut(parted, full, n_full, group, ts), [*keys, PART]
        full, n_full, more, _ = _overfull(parted.filter(HOT), group, ts, target_rows, 2 * target_rows)
        buckets += more
    out = dealt_by(parted, *keys, PART, rows=rows)
    if dedup_on:
        out = out.dropDuplicates([*keys, PART, *dedup_on])
    return OrderedRecords(out, list(keys), list(order), True, buckets)


def _join_summaries(recs: OrderedRecords, local: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left-join the bucket summaries (broadcast unless there are very many) back onto the
    scanned rows.

    The join uses null-safe equality: a plain equi-join would let Catalyst infer
    not-null filters on the keys and push them into the summaries' branch only, and the
    two branches would then no longer share one shuffle of the rows.
    """
    side = summaries.select(*[F.col(c).alias(f"_j_{c}") for c in recs.group], *[c for c in summaries.columns if c not in recs.group])
    cond = None
    for c in recs.group:
        eq = F.col(c).eqNullSafe(F.col(f"_j_{c}"))
        cond = eq if cond is None else cond & eq
    side = F.broadcast(side) if recs.buckets <= MAX_BROADCAST_ROWS else side
    return local.join(side, cond, "left").drop(*[f"_j_{c}" for c in recs.group])


def _bucket_summaries(recs: OrderedRecords, local: DataFrame, cols: list[str]) -> DataFrame:
    """One row per bucket of a hot key with the per-bucket ``cols`` (constant within a
    bucket). Taken from the scan's own output, which is already partitioned by bucket,
    so it adds no shuffle of the rows; there are about ``rows / target_rows`` buckets."""
    return local.filter(F.col(HOT)).select(*recs.group, *cols).dropDuplicates(recs.group)


def with_previous(recs: OrderedRecords, carry: list[str], name: str = "prev") -> DataFrame:
    """Attach ``name``: a struct of the ``carry`` columns of the key's previous row in
    order, or null for the key's first row."""
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(*recs.group).orderBy(*recs.order)
    local = recs.df.withColumn(name, F.lag(row).over(w))
    if not recs.split:
        return local
    local = local.withColumn("_last", F.last(row).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    summaries = _bucket_summaries(recs, local, ["_last"])
    carried = summaries.select(
        *recs.group, F.lag("_last").over(Window.partitionBy(*recs.keys).orderBy(PART)).alias("_carry")
    )
    joined = _join_summaries(recs, local.drop("_last"), carried)
    filled = F.when(F.col(HOT), F.coalesce(F.col(name), F.col("_carry"))).otherwise(F.col(name))
    return joined.withColumn(name, filled).drop("_carry")


def with_running(recs: OrderedRecords, sums: dict[str, Column], position: str = "position") -> DataFrame:
    """Attach ``position`` (1-based place in the key's order) and, for each
    ``name -> column`` of ``sums``, the running sum up to and including the row
    (nulls add nothing; 0 before any value)."""
    w = Window.partitionBy(*recs.group).orderBy(*recs.order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = recs.df.withColumn(position, F.row_number().over(w).cast("bigint"))
    for name, c in sums.items():
        out = out.withColumn(name, F.sum(c).over(frame))
    if recs.split:
        whole = Window.partitionBy(*recs.group)
        out = out.withColumn("_cnt", F.count(F.lit(1)).over(whole))
        for n, c in sums.items():
            out = out.withColumn(f"_s_{n}", F.sum(c).over(whole))
        summaries = _bucket_summaries(recs, out, ["_cnt", *[f"_s_{n}" for n in sums]])
        before = Window.partitionBy(*recs.keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        offsets = summaries.select(
            *recs.group,
            F.sum("_cnt").over(before).alias("_off"),
            *[F.sum(f"_s_{n}").over(before).alias(f"_o_{n}") for n in sums],
        )
        out = _join_summaries(recs, out.drop("_cnt", *[f"_s_{n}" for n in sums]), offsets)
        out = out.withColumn(position, F.col(position) + F.when(F.col(HOT), F.coalesce(F.col("_off"), F.lit(0))).otherwise(F.lit(0)))
        for n in sums:
            out = out.withColumn(n, F.when(F.col(f"_o_{n}").isNull(), F.col(n)).otherwise(F.coalesce(F.col(n), F.lit(0)) + F.col(f"_o_{n}")))
        out = out.drop("_off", *[f"_o_{n}" for n in sums])
    for n in sums:
        out = out.withColumn(n, F.coalesce(F.col(n), F.lit(0)))
    return out


def sessions(recs: OrderedRecords, gap_seconds: float, aggs: list[Column]) -> DataFrame:
    """Inactivity sessions per key: a row joins the key's current session when it is at
    most ``gap_seconds`` after the previous row (exactly the gap joins), else it opens a
    new one. Columns: keys, ``session_start`` (first ts), ``session_end`` (last ts plus
    the gap), ``aggs``.

    The previous row and a running count of session breaks come from the split scans
    above, so a key that is busy all the time is still spread over many tasks; the final
    aggregate per (key, session) is combined map-side.
    """
    ts = recs.order[0]
    gap_us = int(gap_seconds * 1_000_000)
    prev = with_previous(recs, [ts], name="_prev")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_prev.{ts}"))
    flagged = prev.withColumn("_brk", F.when(F.col("_prev").isNull() | (gap > gap_us), 1).otherwise(0)).drop("_prev")
    numbered = with_running(recs.with_df(flagged), {"_sid": F.col("_brk")}, position="_pos")
    out = numbered.groupBy(*recs.keys, "_sid").agg(
        F.min(ts).alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max(ts)) + F.lit(gap_us)).alias("session_end"),
        *aggs,
    )
    return out.drop("_sid")


def running_total_every(recs: OrderedRecords, every: int, value: Column | None = None, count: str = "n", total: str = "total") -> DataFrame:
    """Rows that complete an ``every``-th record of their key, with ``count`` (3, 6, 9,
    ...) and, when ``value`` is given, ``total``: the key's running sum since its first
    row, never reset. Rows after the last multiple emit nothing."""
    sums = {total: value} if value is not None else {}
    out = with_running(recs, sums, position=count)
    return out.filter(F.col(count) % every == 0)
