"""Batch jobs on how late records arrive, and what that does to live results.

A feed's ``seq`` is its arrival order. Rows sharing a ``seq`` are replays and count once;
rows without a ``ts`` are ignored. Each ``*_SQL`` constant states the same result in DuckDB
SQL over views named like the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.fraud import LARGE_ABOVE, SMALL_BELOW, WITHIN_SECONDS, alert_candidates, alert_condition, with_predecessor
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.records import not_null
from streamlens.sources.tables import read_table, read_transactions
from streamlens.streaming.paths import checkpointed

FEEDS = ("account_txns", "word_lines", "tag_lines", "number_lines")
DELAYS = (1, 10, 60, 300, 1800, 3600, 86400)


def watermark_delay_backtest(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """Records that each feed would lose under watermark delays of so many seconds, to choose
    a delay: feed, delay_seconds, records, lost, lost_share.

    A record is lost when its ``ts`` is at or before the newest earlier arrival's minus the delay.
    """

    def losses(feed: str) -> DataFrame:
        rows = not_null(read_table(spark, tables_dir, feed).select("seq", "ts"), "ts")
        behind = F.unix_micros("newest") - F.unix_micros("ts")
        counted = with_arrival_watermark(rows, 0, name="newest", dedup=True).agg(
            F.count(F.lit(1)).alias("records"), *[F.count_if(behind >= d * 1_000_000).alias(f"lost_{d}") for d in delays]
        )
        per_delay = F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.col(f"lost_{d}").alias("lost")) for d in delays])
        return counted.filter("records > 0").select(F.lit(feed).alias("feed"), "records", F.inline(per_delay))

    out = reduce(DataFrame.unionByName, [losses(feed) for feed in FEEDS])
    return out.select("feed", "delay_seconds", "records", "lost", (F.col("lost") / F.col("records")).alias("lost_share"))


def live_alert_audit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fraud alerts as a live detector raises them, in arrival order, against those of the
    true time order: account_id, seq, ts, amount, live_small_seq, final_small_seq, verdict
    (same, changed, false or missed). Written to ``output`` when given.

    The live detector's clock is the newest ``ts`` that has arrived. It stands still while only
    older records arrive, so busy accounts are split by ``seq``, the arrival order itself.
    Records are brought together per account once, for the true order. For the live one,
    most are ruled out where the clock is worked out.
    """
    rows = not_null(read_transactions(spark, tables_dir), "ts")
    arrived = with_arrival_watermark(rows, 0, name="newest", dedup=True, part="part")
    live = arrived.select("part", "account_id", "seq", F.greatest("newest", "ts").alias("ts"), "amount", F.col("ts").alias("own_ts"))
    live = checkpointed(alert_candidates(live, "part").drop("part"))
    none = F.lit(None).cast("bigint")
    alerts = with_predecessor(live, order=("seq",)).filter(alert_condition()).select(
        "account_id", "seq", F.col("own_ts").alias("ts"), "amount", F.col("prev.seq").alias("live_small_seq"), none.alias("final_small_seq")
    ).unionByName(with_predecessor(rows).filter(alert_condition()).select(
        "account_id", "seq", "ts", "amount", none.alias("live_small_seq"), F.col("prev.seq").alias("final_small_seq")
    ))
    both = alerts.groupBy("account_id", "seq", "ts", "amount").agg(
        F.max("live_small_seq").alias("live_small_seq"), F.max("final_small_seq").alias("final_small_seq")
    )
    verdict = (
        F.when(F.col("final_small_seq").isNull(), "false")
        .when(F.col("live_small_seq").isNull(), "missed")
        .when(F.col("live_small_seq") == F.col("final_small_seq"), "same")
        .otherwise("changed")
    )
    out = both.withColumn("verdict", verdict)
    if output:
        out.write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return out


_ARRIVALS = "\nUNION ALL\n".join(f"SELECT DISTINCT '{feed}' AS feed, seq, epoch_us(ts) AS us FROM {feed} WHERE ts IS NOT NULL" for feed in FEEDS)

WATERMARK_DELAY_BACKTEST_SQL = f"""
SELECT feed, delay_seconds, count(*) AS records, count(*) FILTER (us <= newest - delay_seconds * 1000000) AS lost,
       count(*) FILTER (us <= newest - delay_seconds * 1000000) / count(*) AS lost_share
FROM (SELECT feed, us, max(us) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM ({_ARRIVALS})), (SELECT CAST(unnest({list(DELAYS)}) AS BIGINT) AS delay_seconds)
GROUP BY feed, delay_seconds
"""


def _small_before(order: str, clock: str) -> str:
    """``seq`` of the small record that makes a record alert under an order and a clock, else null."""
    over = f"OVER (PARTITION BY account_id ORDER BY {order})"
    rule = f"amount > {LARGE_ABOVE} AND lag(amount) {over} < {SMALL_BELOW} AND {clock} - lag({clock}) {over} <= {WITHIN_SECONDS * 1_000_000}"
    return f"CASE WHEN {rule} THEN lag(seq) {over} END"


LIVE_ALERT_AUDIT_SQL = f"""
SELECT account_id, seq, make_timestamp(us) AS ts, amount, live_small_seq, final_small_seq,
       CASE WHEN final_small_seq IS NULL THEN 'false' WHEN live_small_seq IS NULL THEN 'missed'
            WHEN live_small_seq = final_small_seq THEN 'same' ELSE 'changed' END AS verdict
FROM (SELECT *, {_small_before("seq", "clock")} AS live_small_seq, {_small_before("us, seq", "us")} AS final_small_seq
      FROM (SELECT *, max(us) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock
            FROM (SELECT DISTINCT seq, account_id, epoch_us(ts) AS us, amount FROM account_txns WHERE ts IS NOT NULL)))
WHERE live_small_seq IS NOT NULL OR final_small_seq IS NOT NULL
"""
