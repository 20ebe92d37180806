"""The small-then-large transaction rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordered import DEFAULT_TARGET_ROWS, HOT, PART, ordered_records, with_previous

SMALL_BELOW = 1.00  # an amount strictly below this is small
LARGE_ABOVE = 500.00  # an amount strictly above this is large
WITHIN_SECONDS = 60  # the large one must come at most this long after the small one


def is_small(amount: str | Column, small_below: float = SMALL_BELOW) -> Column:
    """Strictly below the threshold; zero and refunds are small, null is not."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(a < F.lit(small_below), F.lit(False))


def is_large(amount: str | Column, large_above: float = LARGE_ABOVE) -> Column:
    """Strictly above the threshold; null is not large."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(a > F.lit(large_above), F.lit(False))


def classify_amounts(df: DataFrame, amount: str = "amount", small_below: float = SMALL_BELOW, large_above: float = LARGE_ABOVE) -> DataFrame:
    """Add ``is_small`` and ``is_large`` (never null, never both)."""
    return df.withColumn("is_small", is_small(amount, small_below)).withColumn("is_large", is_large(amount, large_above))


def with_predecessor(
    txns: DataFrame, account: str = "account_id", target_rows: int = DEFAULT_TARGET_ROWS, order: tuple[str, ...] = ("ts", "seq")
) -> DataFrame:
    """Deduplicate transactions by ``seq`` and attach ``prev``: the ``(seq, ts, amount)``
    of the account's directly preceding record in ``order``.

    Rows with a null ``ts`` are ignored. Hot accounts are split by time so no task
    holds a whole account (see :mod:`streamlens.operators.ordered`).
    """
    recs = ordered_records(txns.filter(F.col("ts").isNotNull()), [account], order, target_rows=target_rows)
    return with_previous(recs, ["seq", "ts", "amount"]).drop(PART, HOT)


def alert_candidates(txns: DataFrame, part: str, account: str = "account_id", within_seconds: float = WITHIN_SECONDS) -> DataFrame:
    """The transactions that alerts in ``seq`` order depend on: large ones, and those that may
    directly precede one on the same account within the deadline.

    For transactions, one per ``seq``, whose ``ts`` never falls as ``seq`` grows, such as a
    detector's clock. ``part`` numbers stretches of ``seq``. What follows a transaction in its
    own part is seen there. The last one of an account matters to later parts only if its part
    ends within the deadline. :func:`with_predecessor` finds the same alerts among these few as
    among all, and rows that are partitioned by ``part`` are not shuffled to find them.
    """
    followed_by_large = F.lead(is_large("amount")).over(Window.partitionBy(part, account).orderBy("seq"))
    to_the_end = F.unix_micros(F.max("ts").over(Window.partitionBy(part))) - F.unix_micros("ts")
    precedes = F.coalesce(followed_by_large, to_the_end <= F.lit(int(within_seconds * 1_000_000)))
    return txns.withColumn("_precedes", precedes).filter(is_large("amount") | F.col("_precedes")).drop("_precedes")


def alert_condition(
    small_below: float = SMALL_BELOW,
    large_above: float = LARGE_ABOVE,
    within_seconds: float = WITHIN_SECONDS,
    prev: str = "prev",
) -> Column:
    """True when the row is large, its direct predecessor small, and the gap at most
    ``within_seconds`` (exactly the deadline still alerts)."""
    gap_ok = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col(f"{prev}.ts"))) <= F.lit(int(within_seconds * 1_000_000))
    return F.coalesce(
        is_large("amount", large_above) & is_small(F.col(f"{prev}.amount"), small_below) & gap_ok,
        F.lit(False),
    )


def small_then_large(
    txns: DataFrame,
    small_below: float = SMALL_BELOW,
    large_above: float = LARGE_ABOVE,
    within_seconds: float = WITHIN_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Alerts: ``account_id, seq, ts, amount`` of each large row that directly follows a
    small row of the same account within the deadline, plus ``small_seq``.

    Any row in between, whatever its amount, prevents the alert, so this is a
    previous-row comparison and not an interval join.
    """
    flagged = with_predecessor(txns, target_rows=target_rows)
    return flagged.filter(alert_condition(small_below, large_above, within_seconds)).select(
        "account_id", "seq", "ts", "amount", F.col("prev.seq").alias("small_seq")
    )


def flag_alerts(
    txns: DataFrame,
    small_below: float = SMALL_BELOW,
    large_above: float = LARGE_ABOVE,
    within_seconds: float = WITHIN_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Every deduplicated record with a ts, plus a boolean ``alert`` column."""
    flagged = with_predecessor(txns, target_rows=target_rows)
    return flagged.withColumn("alert", alert_condition(small_below, large_above, within_seconds)).drop("prev")
