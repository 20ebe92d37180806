"""Batch jobs over card transactions ``account_txns`` (seq, account_id, ts, amount).

Rows sharing a ``seq`` are replays of one record and count once. Per-account scans in
time order (running balance, every-third totals, the fraud rule) go through
:mod:`streamlens.operators.ordered`, which splits very busy accounts by time so no task
holds a whole account. Hours and days are whole UTC units.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``account_txns``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import hour_start, utc_day
from streamlens.operators.fraud import (
    LARGE_ABOVE,
    SMALL_BELOW,
    WITHIN_SECONDS,
    alert_condition,
    classify_amounts,
    flag_alerts,
    with_predecessor,
)
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.lookup import latest_by_key
from streamlens.operators.metrics import write_counted
from streamlens.operators.ordered import (
    DEFAULT_TARGET_ROWS,
    ordered_records,
    running_total_every,
    sessions,
    with_previous,
    with_running,
)
from streamlens.operators.ranking import rank_within
from streamlens.operators.records import not_null, one_per_seq
from streamlens.operators.windows import windowed_agg, windowed_count
from streamlens.sources.tables import read_transactions
from streamlens.streaming.paths import checkpointed, fresh_dir

# Threshold grid for back-testing the fraud rule.
BACKTEST_SMALL_BELOW = (1.00, 5.00, 10.00)
BACKTEST_LARGE_ABOVE = (100.00, 500.00, 1000.00)
BACKTEST_WITHIN_SECONDS = (60, 600)


def txn_rows(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    """Raw rows (replays included) whose ``required`` columns are set."""
    return not_null(read_transactions(spark, tables_dir), *required)


def txn_records(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    """One row per record whose ``required`` columns are set."""
    return one_per_seq(txn_rows(spark, tables_dir, *required))


def classify_txn_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with ``is_small`` (< 1.00) and ``is_large`` (> 500.00)."""
    recs = txn_records(spark, tables_dir)
    return classify_amounts(recs).select("seq", "account_id", "amount", "is_small", "is_large")


def account_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: txns, total, min, max and mean amount (nulls skipped)."""
    recs = txn_records(spark, tables_dir, "ts")
    return recs.groupBy("account_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
    )


def top_accounts_per_hour(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per one-hour window, the ``k`` accounts with the largest total amount."""
    recs = txn_records(spark, tables_dir, "ts", "amount")
    totals = windowed_agg(recs, ["account_id"], "ts", "1 hour", [F.sum("amount").alias("total")])
    return rank_within(totals, ["window_start"], "total", "account_id", k).select("window_start", "rank", "account_id", "total")


def sliding_top_accounts_by_count(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per 10-minute window sliding every 5 minutes, the ``k`` accounts with most records."""
    recs = txn_records(spark, tables_dir, "ts")
    counts = windowed_count(recs, "account_id", "ts", "10 minutes", "5 minutes", name="txns")
    return rank_within(counts, ["window_end"], "txns", "account_id", k).select("window_end", "rank", "account_id", "txns")


def account_activity_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Activity sessions per account closed by ``gap_seconds`` of silence (30 minutes):
    account_id, session_start, session_end (last ts plus the gap), txns, total."""
    recs = ordered_records(txn_rows(spark, tables_dir, "ts"), ["account_id"], target_rows=target_rows)
    return sessions(recs, gap_seconds, [F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total")])


def account_running_balance(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Every record with its account's cumulative amount and 1-based position in (ts, seq) order."""
    recs = ordered_records(txn_rows(spark, tables_dir, "ts"), ["account_id"], target_rows=target_rows)
    out = with_running(recs, {"balance": F.col("amount")})
    return out.select("account_id", "seq", "ts", "amount", F.col("balance").cast("double"), "position")


def account_every_third_totals(spark: SparkSession, tables_dir: str, every: int = 3, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The account's running total after each ``every``-th record (amounts never reset)."""
    recs = ordered_records(txn_rows(spark, tables_dir, "ts", "amount"), ["account_id"], target_rows=target_rows)
    out = running_total_every(recs, every, F.col("amount"))
    return out.select("account_id", "n", "seq", F.col("total").cast("double"))


def latest_amount_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's record with the largest (ts, seq): account_id, seq, ts, amount.

    Replays are identical, so no dedup is needed: ``max_by`` picks the same values.
    """
    rows = txn_rows(spark, tables_dir, "ts")
    return latest_by_key(rows, "account_id", ["ts", "seq"], ["seq", "ts", "amount"]).select("account_id", "seq", "ts", "amount")


def small_then_large_alerts(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Alerts of the fraud rule over the whole history: account_id, seq, ts, amount, small_seq."""
    flagged = with_predecessor(txn_rows(spark, tables_dir, "ts"), target_rows=target_rows)
    return flagged.filter(alert_condition()).select("account_id", "seq", "ts", "amount", F.col("prev.seq").alias("small_seq"))


def account_session_alerts(
    spark: SparkSession, tables_dir: str, gap_seconds: int = 1800, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Each account's activity sessions (30 minutes of silence closes one) with their
    records and fraud-rule alerts: account_id, session_start, session_end, txns, alerts.

    The previous record of each record serves both rules, so the rows are shuffled once
    and hot accounts are split by time.
    """
    recs = ordered_records(txn_rows(spark, tables_dir, "ts"), ["account_id"], target_rows=target_rows)
    flagged = with_previous(recs, ["seq", "ts", "amount"]).withColumn("_alert", alert_condition().cast("bigint"))
    gap = F.unix_micros("ts") - F.unix_micros("prev.ts")
    flagged = flagged.withColumn("_brk", F.when(F.col("prev").isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)).drop("prev")
    numbered = with_running(recs.with_df(flagged), {"_sid": F.col("_brk")}, position="_pos")
    out = numbered.groupBy("account_id", "_sid").agg(
        F.min("ts").alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max("ts")) + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
        F.count(F.lit(1)).alias("txns"),
        F.sum("_alert").alias("alerts"),
    )
    return out.drop("_sid")


def alert_session_share(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per UTC day of session start: account activity sessions, sessions holding at
    least one fraud-rule alert, and their share."""
    s = account_session_alerts(spark, tables_dir, target_rows=target_rows)
    out = s.groupBy(utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("alerts") > 0, 1)).alias("alerted_sessions")
    )
    return out.withColumn("alert_share", F.col("alerted_sessions") / F.col("sessions"))


def alert_counts_per_account_day(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per account and UTC day: records and fraud-rule alerts."""
    flagged = flag_alerts(txn_rows(spark, tables_dir, "ts"), target_rows=target_rows)
    return flagged.groupBy("account_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum(F.col("alert").cast("bigint")).alias("alerts")
    )


def hourly_alert_rate(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per UTC hour: records, fraud-rule alerts and their share."""
    flagged = flag_alerts(txn_rows(spark, tables_dir, "ts"), target_rows=target_rows)
    out = flagged.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum(F.col("alert").cast("bigint")).alias("alerts")
    )
    return out.withColumn("alert_share", F.col("alerts") / F.col("txns"))


def fraud_rule_backtest(
    spark: SparkSession,
    tables_dir: str,
    small_below=BACKTEST_SMALL_BELOW,
    large_above=BACKTEST_LARGE_ABOVE,
    within_seconds=BACKTEST_WITHIN_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Alerts and alerting accounts for every (small, large, deadline) combination.

    The predecessor of every record is found once. Only pairs that can alert under the
    loosest thresholds are kept, and each is expanded to the grid points it satisfies (at
    most the grid size per pair) before one aggregate by grid point.
    """
    grid = [(float(s), float(lg), int(d)) for s in small_below for lg in large_above for d in within_seconds]
    flagged = with_predecessor(txn_rows(spark, tables_dir, "ts"), target_rows=target_rows)
    gap_s = (F.unix_micros("ts") - F.unix_micros("prev.ts")) / F.lit(1_000_000.0)
    cand = flagged.filter(
        (F.col("amount") > min(large_above)) & (F.col("prev.amount") < max(small_below)) & (gap_s <= max(within_seconds))
    ).select("account_id", F.col("amount"), F.col("prev.amount").alias("small_amount"), gap_s.alias("gap"))
    points = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(lg).alias("l"), F.lit(d).alias("d")) for s, lg, d in grid])
    hits = cand.select(
        "account_id",
        F.explode(F.filter(points, lambda p: (F.col("amount") > p["l"]) & (F.col("small_amount") < p["s"]) & (F.col("gap") <= p["d"]))).alias("p"),
    )
    per_account = hits.groupBy("p", "account_id").agg(F.count(F.lit(1)).alias("n"))
    per_point = per_account.groupBy("p").agg(F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("accounts"))
    all_points = spark.createDataFrame(grid, "small_below double, large_above double, within_seconds int")
    joined = all_points.join(
        F.broadcast(
            per_point.select(
                F.col("p.s").alias("small_below"), F.col("p.l").alias("large_above"), F.col("p.d").alias("within_seconds"), "alerts", "accounts"
            )
        ),
        ["small_below", "large_above", "within_seconds"],
        "left",
    )
    return joined.select(
        "small_below",
        "large_above",
        "within_seconds",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
    )


def approx_amount_quantiles_per_hour(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: exact n and Greenwald-Khanna estimates of the 50th, 90th and 99th
    percentile amount (rank error about ``n / accuracy``)."""
    recs = txn_records(spark, tables_dir, "ts", "amount")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = recs.groupBy(hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_accounts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per UTC hour: hour_start, accounts.

    Exact, so every hour meets the error bound (a sketch cannot promise it for quiet
    hours): distinct (hour, account) pairs are combined map-side, then counted. Replays
    need no dedup, since a copy adds no new pair.
    """
    rows = txn_rows(spark, tables_dir, "ts").select(hour_start("ts").alias("hour_start"), "account_id")
    pairs = rows.groupBy("hour_start", "account_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).cast("double").alias("accounts"))


def late_txn_quarantine(spark: SparkSession, tables_dir: str, delay_seconds: int = 300, timely_path: str | None = None) -> DataFrame:
    """Records arriving at or behind the arrival watermark (max earlier ts minus
    ``delay_seconds``): seq, account_id, ts, amount, watermark. The timely records are
    passed on unchanged to ``timely_path`` (by default a new folder under the shared
    checkpoint folder), for the stateful rules downstream."""
    marked = checkpointed(with_arrival_watermark(txn_rows(spark, tables_dir, "ts"), delay_seconds, dedup=True))
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    target = timely_path or fresh_dir(spark, "timely_txns")
    marked.filter(~late).select("seq", "account_id", "ts", "amount").write.mode("errorifexists").parquet(target)
    return marked.filter(late).select("seq", "account_id", "ts", "amount", "watermark")


def watermarked_alerts(spark: SparkSession, tables_dir: str, delay_seconds: int = 300, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Fraud-rule alerts over the records that were not at or behind the arrival
    watermark (max earlier ts minus ``delay_seconds``) when they arrived."""
    marked = with_arrival_watermark(txn_rows(spark, tables_dir, "ts"), delay_seconds, dedup=True)
    timely = marked.filter(~F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))).drop("watermark")
    flagged = with_predecessor(timely, target_rows=target_rows)
    return flagged.filter(alert_condition()).select("account_id", "seq", "ts", "amount", F.col("prev.seq").alias("small_seq"))


def count_rows_observed(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every transaction row unchanged and count the rows during that write."""
    target = output_path or fresh_dir(spark, "count_rows_observed")
    n = write_counted(read_transactions(spark, tables_dir), lambda df: df.write.mode("errorifexists").parquet(target))
    return spark.createDataFrame([(n,)], "rows_seen bigint")


# --- DuckDB statements of the same results -------------------------------------------------

_REC = "SELECT DISTINCT ON (seq) seq, account_id, ts, amount FROM account_txns"
_HOUR = "make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000)"
_DAY = "CAST(make_timestamp(CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT) * 86400000000) AS DATE)"


def _prev_sql(source: str) -> str:
    return f"""
SELECT *, lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts, lag(seq) OVER w AS p_seq
FROM ({source}) WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq)
"""


_PREV = _prev_sql(_REC)


def _alert_sql(s: float = SMALL_BELOW, lg: float = LARGE_ABOVE, d: int = WITHIN_SECONDS) -> str:
    return f"coalesce(amount > {lg} AND p_amount < {s} AND epoch_us(ts) - epoch_us(p_ts) <= {d * 1_000_000}, false)"


CLASSIFY_TXN_AMOUNTS_SQL = f"""
SELECT seq, account_id, amount, coalesce(amount < 1.0, false) AS is_small, coalesce(amount > 500.0, false) AS is_large
FROM ({_REC})
"""

ACCOUNT_DAILY_STATS_SQL = f"""
SELECT account_id, {_DAY} AS day, count(*) AS txns, sum(amount) AS total, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(amount) AS mean_amount
FROM ({_REC}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TOP_ACCOUNTS_PER_HOUR_SQL = f"""
SELECT window_start, rank, account_id, total FROM (
  SELECT {_HOUR} AS window_start, account_id, sum(amount) AS total,
         CAST(row_number() OVER (PARTITION BY {_HOUR} ORDER BY sum(amount) DESC, account_id) AS INTEGER) AS rank
  FROM ({_REC}) WHERE ts IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5
"""

SLIDING_TOP_ACCOUNTS_BY_COUNT_SQL = f"""
SELECT window_end, rank, account_id, txns FROM (
  SELECT ws + INTERVAL 10 MINUTE AS window_end, account_id, count(*) AS txns,
         CAST(row_number() OVER (PARTITION BY ws ORDER BY count(*) DESC, account_id) AS INTEGER) AS rank
  FROM (SELECT unnest([make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000),
                       make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 - 300000000)]) AS ws,
               account_id
        FROM ({_REC}) WHERE ts IS NOT NULL)
  GROUP BY ws, account_id)
WHERE rank <= 5
"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT account_id, seq, ts, amount,
                  CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
           FROM ({_REC}) WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq)),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT account_id, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end, count(*) AS txns, sum(amount) AS total
FROM s GROUP BY account_id, sid
"""

ACCOUNT_RUNNING_BALANCE_SQL = f"""
SELECT account_id, seq, make_timestamp(epoch_us(ts)) AS ts, amount,
       coalesce(sum(amount) OVER w, 0) AS balance, row_number() OVER w AS position
FROM ({_REC}) WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
"""

ACCOUNT_EVERY_THIRD_TOTALS_SQL = f"""
SELECT account_id, n, seq, total FROM (
  SELECT account_id, seq, row_number() OVER w AS n, sum(amount) OVER w AS total
  FROM ({_REC}) WHERE ts IS NOT NULL AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING))
WHERE n % 3 = 0
"""

LATEST_AMOUNT_PER_ACCOUNT_SQL = f"""
SELECT account_id, seq, make_timestamp(epoch_us(ts)) AS ts, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, seq DESC) AS rn
  FROM ({_REC}) WHERE ts IS NOT NULL)
WHERE rn = 1
"""

SMALL_THEN_LARGE_ALERTS_SQL = f"""
SELECT account_id, seq, make_timestamp(epoch_us(ts)) AS ts, amount, p_seq AS small_seq FROM ({_PREV}) WHERE {_alert_sql()}
"""

ALERT_COUNTS_PER_ACCOUNT_DAY_SQL = f"""
SELECT account_id, {_DAY} AS day, count(*) AS txns, CAST(sum(CASE WHEN {_alert_sql()} THEN 1 ELSE 0 END) AS BIGINT) AS alerts
FROM ({_PREV}) GROUP BY 1, 2
"""

HOURLY_ALERT_RATE_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS txns, CAST(sum(CASE WHEN {_alert_sql()} THEN 1 ELSE 0 END) AS BIGINT) AS alerts,
       sum(CASE WHEN {_alert_sql()} THEN 1 ELSE 0 END) / count(*) AS alert_share
FROM ({_PREV}) GROUP BY 1
"""

FRAUD_RULE_BACKTEST_SQL = (
    "WITH p AS (" + _PREV + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({s} AS DOUBLE) AS small_below, CAST({lg} AS DOUBLE) AS large_above, CAST({d} AS INTEGER) AS within_seconds, "
        f"CAST(count(*) FILTER (WHERE {_alert_sql(s, lg, d)}) AS BIGINT) AS alerts, "
        f"CAST(count(DISTINCT account_id) FILTER (WHERE {_alert_sql(s, lg, d)}) AS BIGINT) AS accounts FROM p"
        for s in BACKTEST_SMALL_BELOW
        for lg in BACKTEST_LARGE_ABOVE
        for d in BACKTEST_WITHIN_SECONDS
    )
)

APPROX_DISTINCT_ACCOUNTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour_start, CAST(count(DISTINCT account_id) AS DOUBLE) AS accounts
FROM account_txns WHERE ts IS NOT NULL GROUP BY 1
"""

LATE_TXN_QUARANTINE_SQL = f"""
SELECT seq, account_id, make_timestamp(epoch_us(ts)) AS ts, amount, make_timestamp(wm) AS watermark FROM (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS wm
  FROM ({_REC}) WHERE ts IS NOT NULL)
WHERE epoch_us(ts) <= wm
"""

COUNT_ROWS_OBSERVED_SQL = "SELECT count(*) AS rows_seen FROM account_txns"

_TIMELY_5MIN = f"""
SELECT seq, account_id, ts, amount FROM (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS wm
  FROM ({_REC}) WHERE ts IS NOT NULL)
WHERE wm IS NULL OR epoch_us(ts) > wm
"""

WATERMARKED_ALERTS_SQL = f"""
SELECT account_id, seq, make_timestamp(epoch_us(ts)) AS ts, amount, p_seq AS small_seq FROM ({_prev_sql(_TIMELY_5MIN)}) WHERE {_alert_sql()}
"""

ACCOUNT_SESSION_ALERTS_SQL = f"""
WITH p AS ({_PREV}),
     b AS (SELECT *, CASE WHEN p_ts IS NULL OR epoch_us(ts) - epoch_us(p_ts) > 1800000000 THEN 1 ELSE 0 END AS brk,
                  CASE WHEN {_alert_sql()} THEN 1 ELSE 0 END AS alert FROM p),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT account_id, make_timestamp(min(epoch_us(ts))) AS session_start, make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end,
       count(*) AS txns, CAST(sum(alert) AS BIGINT) AS alerts
FROM s GROUP BY account_id, sid
"""

ALERT_SESSION_SHARE_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE alerts > 0) AS alerted_sessions,
       (count(*) FILTER (WHERE alerts > 0)) / count(*) AS alert_share
FROM ({ACCOUNT_SESSION_ALERTS_SQL}) GROUP BY 1
"""
