"""Rolling figures over ``account_txns`` from small hourly summaries that can be merged.

Each hour is summarised once: its number of records, a sketch of its different accounts and a
sketch of its amounts. Days and weeks come from merging sketches, so old transactions are not
read again. Account numbers are estimates within a few percent, and quantiles are amounts whose
position is within one percent of the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.records import not_null, one_per_seq
from streamlens.sources.tables import read_transactions
from streamlens.streaming.paths import checkpointed, delivered, fresh_dir

HOUR_US = 3_600_000_000
DAY_HOURS = 24
WEEK_DAYS = 7
#: Sizes of the sketches: about one percent standard error, and 0.4% of the positions.
ACCOUNT_BITS = 13
AMOUNT_ITEMS = 1000


def summarise_hours(txns: DataFrame) -> DataFrame:
    """One row per UTC hour with records: hour (since 1970), txns, accounts, amounts, with_amount."""
    hours = txns.select(F.expr(f"unix_micros(ts) div {HOUR_US}").alias("hour"), "account_id", "amount")
    return hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("txns"), F.hll_sketch_agg("account_id", ACCOUNT_BITS).alias("accounts"),
        F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amounts"), F.count("amount").alias("with_amount"),
    )


def rolling_activity(summaries: DataFrame) -> DataFrame:
    """The figures of the day and week up to the end of every summarised hour.

    A week is merged from seven days, not from 168 hours, so each summary is copied 31 times only.
    """
    ends = summaries.select((F.col("hour") + 1).alias("end"))
    later = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + DAY_HOURS)).alias("end")
    amounts = F.when(F.col("with_amount") > 0, F.col("amounts"))
    days = summaries.select(later, "txns", "accounts", amounts.alias("amounts"), "with_amount").groupBy("end").agg(
        F.sum("txns").alias("txns_day"), F.hll_union_agg("accounts").alias("accounts"),
        F.kll_merge_agg_double("amounts").alias("amounts"), F.sum("with_amount").alias("with_amount"),
    )
    days = checkpointed(days)
    reached = F.explode(F.array(*[F.col("end") + DAY_HOURS * d for d in range(WEEK_DAYS)])).alias("end")
    weeks = days.select(reached, "accounts").join(ends, "end", "left_semi").groupBy("end").agg(F.hll_union_agg("accounts").alias("accounts_of_week"))
    quantile = lambda q: F.when(F.col("with_amount") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    return days.join(weeks, "end").select(
        F.timestamp_micros(F.col("end") * HOUR_US).alias("window_end"), "txns_day", F.hll_sketch_estimate("accounts").cast("double").alias("accounts_day"),
        F.hll_sketch_estimate("accounts_of_week").cast("double").alias("accounts_week"), quantile(0.5).alias("median_day"), quantile(0.99).alias("p99_day"),
    )


def rolling_active_accounts(spark: SparkSession, tables_dir: str, output: str | None = None, summary: str | None = None) -> DataFrame:
    """After every hour with records: the active accounts of the last day and week, and typical amounts.

    The hourly summaries are stored in the new folder ``summary``, by default one under the
    shared checkpoint folder.
    """
    txns = one_per_seq(not_null(read_transactions(spark, tables_dir), "ts"))
    stored = delivered(summarise_hours(txns), summary or fresh_dir(spark, "hourly_activity"))
    return delivered(rolling_activity(stored), output)
