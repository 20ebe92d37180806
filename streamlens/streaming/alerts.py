"""Fraud alerts from a stream in which no record is too late.

The rule compares a record with the one directly before it on the same account, at most
``within_seconds`` earlier. A new record can therefore only change alerts up to
``within_seconds`` after it. Time is cut into blocks of that length; every micro-batch
saves its records, reads back the blocks that they can change, judges these blocks anew and
appends what changed to the alert table: new alerts (``change`` 1) and withdrawals of
alerts that no longer hold (``change`` -1).

Nothing is kept in streaming state, and no task holds more of an account than two blocks.
Replayed records change nothing, as the blocks are judged without copies. Records and
standing alerts are stored in slices of time (:mod:`streamlens.streaming.sliced`), so a
micro-batch reads only what lies near its own records, however old the stream is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.fraud import LARGE_ABOVE, SMALL_BELOW, WITHIN_SECONDS, alert_condition
from streamlens.sources.tables import TXN_SCHEMA, read_stream
from streamlens.streaming.sliced import SlicedTable
from streamlens.streaming.sinks import read_batches, start, write_batch_once

ALERT_SCHEMA = "account_id bigint, seq bigint, ts timestamp, amount double, small_seq bigint"
ALERT_COLUMNS = ["account_id", "seq", "ts", "amount", "small_seq"]
CHANGE_SCHEMA = f"{ALERT_SCHEMA}, change int"
SLICE_SECONDS = 3600


def _block(width_us: int) -> Column:
    """Start of the block holding ``ts``, in epoch microseconds."""
    us = F.unix_micros("ts")
    return us - F.pmod(us, F.lit(width_us))


def _in_own_and_next_block(rows: DataFrame, width_us: int) -> DataFrame:
    """Every row twice: in its own block, and as ``context`` of the block after it."""
    own = _block(width_us)
    places = F.array(
        F.struct(own.alias("block"), F.lit(False).alias("context")),
        F.struct((own + width_us).alias("block"), F.lit(True).alias("context")),
    )
    return rows.select("*", F.inline(places))


def own_and_next_blocks(rows: DataFrame, width_us: int) -> DataFrame:
    """The blocks that ``rows`` can change: account_id, block."""
    return _in_own_and_next_block(rows, width_us).select("account_id", "block").distinct()


def judge_blocks(records: DataFrame, touched: DataFrame, width_us: int, rule: Column) -> DataFrame:
    """Alerts among ``records`` in the ``touched`` blocks (account_id, block)."""
    placed = _in_own_and_next_block(records, width_us).join(touched, ["account_id", "block"], "left_semi").distinct()
    before = F.lag(F.struct("seq", "ts", "amount")).over(Window.partitionBy("account_id", "block").orderBy("ts", "seq"))
    judged = placed.withColumn("prev", before).filter(~F.col("context") & rule)
    return judged.select("account_id", "seq", "ts", "amount", F.col("prev.seq").alias("small_seq"))


def standing(changes: DataFrame) -> DataFrame:
    """Alerts that were written and not withdrawn since."""
    return changes.groupBy(*ALERT_COLUMNS).agg(F.sum("change").alias("n")).filter("n > 0").drop("n")


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The standing alerts of an alert table: account_id, seq, ts, amount, small_seq."""
    return standing(read_batches(spark, alerts, CHANGE_SCHEMA))


def fraud_alert_stream(
    spark: SparkSession,
    input_dir: str,
    alerts: str,
    checkpoint: str,
    small_below: float = SMALL_BELOW,
    large_above: float = LARGE_ABOVE,
    within_seconds: float = WITHIN_SECONDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append small-then-large alerts, and withdrawals of those that late records
    disprove, to the table ``alerts``; :func:`read_alerts` gives the alerts that stand.

    Transactions are read with the fixed schema (seq, account_id, ts, amount); those
    without a ``ts`` are ignored. Alerts appear with the micro-batch that brings their record.
    """
    root = checkpoint.rstrip("/")
    width_us = max(1, int(within_seconds * 1_000_000))
    rule = alert_condition(small_below, large_above, within_seconds)
    slice_us = width_us * max(1, SLICE_SECONDS * 1_000_000 // width_us)  # no block lies in two slices
    seen = SlicedTable(spark, f"{root}/records", TXN_SCHEMA, F.floor(F.unix_micros("ts") / F.lit(slice_us)))
    known = SlicedTable(spark, f"{root}/standing", f"{ALERT_SCHEMA}, block bigint", F.floor(F.col("block") / F.lit(slice_us)))

    def judge(df: DataFrame, batch_id: int) -> None:
        if known.has(batch_id):
            return
        new = df.filter("ts IS NOT NULL").select("seq", "account_id", "ts", "amount").persist()
        try:
            seen.append(new, batch_id)
            # A record reaches into the next block, whose judgement looks back at its own block.
            touched = own_and_next_blocks(new, width_us).persist()
            blocks = F.inline(F.array(*[F.struct(F.timestamp_micros(F.col("block") - back).alias("ts")) for back in (0, width_us)]))
            near = seen.read_near(touched.select(blocks))
            now = judge_blocks(near, touched, width_us, rule).withColumn("change", F.lit(1))
            old = known.read_near(touched).join(touched, ["account_id", "block"], "left_semi")
            both = now.unionByName(old.select(*ALERT_COLUMNS, F.lit(-1).alias("change")))
            changes = both.groupBy(*ALERT_COLUMNS).agg(F.sum("change").cast("int").alias("change")).filter("change <> 0")
            write_batch_once(changes, alerts, batch_id)
            known.replace(touched, now.select(*ALERT_COLUMNS, _block(width_us).alias("block")), batch_id)
            touched.unpersist()
        finally:
            new.unpersist()

    source = read_stream(spark, input_dir, "account_txns", max_files_per_trigger)
    return start(source.writeStream.foreachBatch(judge).option("checkpointLocation", f"{root}/alerts"), trigger)
