"""Batch jobs that help investigators look at single transactions of ``account_txns``.

Rows sharing a ``seq`` are one record. Each ``*_SQL`` constant states the same result in DuckDB
SQL over a view named ``account_txns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.fraud import LARGE_ABOVE, SMALL_BELOW, WITHIN_SECONDS, alert_condition, with_predecessor
from streamlens.operators.lookup import sized_for_broadcast
from streamlens.operators.ordered import DEFAULT_TARGET_ROWS, ordered_records, with_running
from streamlens.operators.records import one_per_seq
from streamlens.sources.tables import read_transactions
from streamlens.streaming.paths import checkpointed, delivered

BEFORE_SECONDS = 86_400
AFTER_SECONDS = 3_600
#: Amounts are first counted in bands one part in so many wide.
BANDS = 100


def case_files(txns: DataFrame, before_seconds: int = BEFORE_SECONDS, after_seconds: int = AFTER_SECONDS, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Every fraud alert with what its account did shortly before and after it.

    Totals of a stretch of time are differences of running totals. So that no join by time is
    needed, both ends of every alert's stretch are put among the account's records as marks
    that count for nothing, and one ordered scan, which splits busy accounts, gives the running
    totals at the alert and at its marks. Amounts are added up as decimals, since differences
    of large rounded sums would be off.
    """
    judged = with_predecessor(txns, target_rows=target_rows).withColumn("alert", alert_condition())
    judged = checkpointed(judged.select("account_id", "seq", "ts", "amount", "alert", F.when(F.col("alert"), F.col("prev.seq")).alias("small_seq")))
    moved = lambda seconds: F.timestamp_micros(F.unix_micros("ts") + F.lit(seconds * 1_000_000))
    marks = F.array(*[F.struct(moved(s).alias("ts"), F.lit(place).alias("place")) for s, place in ((-before_seconds, 0), (after_seconds, 2))])
    records = judged.withColumn("place", F.lit(1))
    marked = judged.filter("alert").select("account_id", "seq", F.inline(marks)).withColumn("alert", F.lit(False))
    scan = ordered_records(records.unionByName(marked, allowMissingColumns=True), ["account_id"], ("ts", "place", "seq"), None, target_rows)
    sums = {
        "txns": F.when(F.col("place") == 1, 1).otherwise(0), "alerts": F.col("alert").cast("int"),
        "total": F.col("amount").try_cast("decimal(28,6)"),
    }
    running = with_running(scan, sums, position="_at").filter("alert OR place <> 1")
    at = lambda place, c: F.max(F.when(F.col("place") == place, F.col(c)))
    own = F.coalesce(at(1, "amount").try_cast("decimal(28,6)"), F.lit(0))
    return running.groupBy("account_id", "seq").agg(
        at(1, "ts").alias("ts"), at(1, "amount").alias("amount"), at(1, "small_seq").alias("small_seq"), (at(1, "alerts") - 1).alias("earlier_alerts"),
        (at(1, "txns") - 1 - at(0, "txns")).alias("before_txns"), (at(1, "total") - own - at(0, "total")).cast("double").alias("before_total"),
        (at(2, "txns") - at(1, "txns")).alias("after_txns"), (at(2, "total") - at(1, "total")).cast("double").alias("after_total"),
    )


def alert_case_file(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each small-then-large alert with the account's records of the day before and the hour after it."""
    return delivered(case_files(read_transactions(spark, tables_dir)), output)


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """The median of the positive numbers ``value`` per ``key``: ``key, usual``.

    The values are counted in narrow bands first. That shows in which band the middle lies, so
    only this band's values are put in order, equal ones as one row; no task sees all rows of
    a key. Of two middle values the mean is taken.
    """
    rows = df.filter(F.col(value) > 0).select(key, F.col(value).alias("_v"), F.floor(F.log(value) * BANDS).alias("_band"))
    counts = checkpointed(rows.groupBy(key, "_band", "_v").agg(F.count(F.lit(1)).alias("_n")))
    bands = counts.groupBy(key, "_band").agg(F.sum("_n").alias("_n"))
    upto = Window.partitionBy(key).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(key, "_band", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(key)).alias("_all"), F.col("_n").alias("_in"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    holds = lambda place: (F.col("_before") < place) & (place <= F.col("_before") + F.col("_in"))
    near = counts.join(bands.filter(holds(low) | holds(high)), [key, "_band"])
    within = Window.partitionBy(key, "_band").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    near = near.withColumn("_to", F.col("_before") + F.sum("_n").over(within))
    at = lambda place: F.max(F.when((F.col("_to") - F.col("_n") < place) & (place <= F.col("_to")), F.col("_v")))
    return near.groupBy(key).agg(((at(low) + at(high)) / 2).alias("usual"))


def unusual_amounts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every transaction with its account's usual amount, and how many times that it is."""
    txns = one_per_seq(read_transactions(spark, tables_dir))
    scored = txns.join(sized_for_broadcast(exact_medians(txns, "account_id", "amount")), "account_id", "left")
    return delivered(scored.select("seq", "account_id", "ts", "amount", "usual", (F.col("amount") / F.col("usual")).alias("times_usual")), output)


ALERT_CASE_FILE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (seq) seq, account_id, epoch_us(ts) AS us, amount FROM account_txns WHERE ts IS NOT NULL),
     p AS (SELECT *, lag(seq) OVER w AS small_seq, lag(amount) OVER w AS small, us - lag(us) OVER w AS gap
           FROM t WINDOW w AS (PARTITION BY account_id ORDER BY us, seq)),
     a AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY us, seq) - 1 AS earlier_alerts
           FROM p WHERE amount > {LARGE_ABOVE} AND small < {SMALL_BELOW} AND gap <= {WITHIN_SECONDS * 1_000_000})
SELECT a.account_id, a.seq, make_timestamp(a.us) AS ts, a.amount, a.small_seq, a.earlier_alerts,
       count(t.seq) FILTER ((t.us, t.seq) < (a.us, a.seq)) AS before_txns,
       coalesce(sum(t.amount) FILTER ((t.us, t.seq) < (a.us, a.seq)), 0) AS before_total,
       count(t.seq) FILTER ((t.us, t.seq) > (a.us, a.seq)) AS after_txns,
       coalesce(sum(t.amount) FILTER ((t.us, t.seq) > (a.us, a.seq)), 0) AS after_total
FROM a JOIN t ON t.account_id = a.account_id AND t.us BETWEEN a.us - {BEFORE_SECONDS * 1_000_000} AND a.us + {AFTER_SECONDS * 1_000_000}
GROUP BY ALL
"""

UNUSUAL_AMOUNTS_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) seq, account_id, make_timestamp(epoch_us(ts)) AS ts, amount FROM account_txns),
     u AS (SELECT account_id, median(amount) AS usual FROM t WHERE amount > 0 GROUP BY account_id)
SELECT seq, account_id, ts, amount, usual, amount / usual AS times_usual FROM t LEFT JOIN u USING (account_id)
"""
