"""Latest-value tables and lookups against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows.
MAX_BROADCAST_ROWS = 2_000_000


def latest_by_key(df: DataFrame, key: str | list[str], order: str | list[str], values: list[str]) -> DataFrame:
    """One row per non-null ``key``: the ``values`` and ``order`` columns of the row with
    the largest ``order``. Rows are not checked otherwise (a null value can win).

    ``max_by`` is a partial aggregate, so a key listed millions of times reaches the
    shuffle as one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    ordering = F.struct(*[F.col(o) for o in orders]) if len(orders) > 1 else F.col(orders[0])
    fields = list(dict.fromkeys(c for c in [*values, *orders] if c not in keys))
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    out = df.filter(cond).groupBy(*keys).agg(F.max_by(row, ordering).alias("_w"))
    return out.select(*keys, "_w.*")


def sized_for_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when its row count is at most ``max_rows``.

    The side is first checkpointed to the shared checkpoint folder, so counting it and
    joining it compute it once, and the join reads a short lineage. Larger sides are
    left to a shuffle join, where adaptive execution splits skewed probe partitions.
    """
    if side.sparkSession.sparkContext.getCheckpointDir():
        side = side.checkpoint()
    n = side.count()
    return F.broadcast(side) if n <= max_rows else side


def lookup(probes: DataFrame, table: DataFrame, on: str | list[str], how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``probes`` to a table holding at most one row per key: one output per probe
    for ``how="left"``. A null key never matches."""
    return probes.join(sized_for_broadcast(table, max_rows), on, how)
