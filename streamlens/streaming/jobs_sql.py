"""DuckDB statements of the final output of the streaming jobs in :mod:`streamlens.streaming.jobs`.

A stream's final table equals a batch computation over the whole feed; these state
it over views named like the tables (``word_lines``, ``account_txns``, ...).
"""

from streamlens.plans import arrivals, numbers, tags, txns, words

LINE_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, make_timestamp(epoch_us(ts)) AS ts, line
FROM word_lines WHERE ts IS NOT NULL AND line IS NOT NULL
"""

TXN_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, account_id, make_timestamp(epoch_us(ts)) AS ts, amount
FROM account_txns WHERE ts IS NOT NULL AND amount IS NOT NULL
"""

CHECKPOINTED_WORD_COUNTS_SQL = f"SELECT window_end, word, freq FROM ({words.TUMBLING_WORD_COUNTS_SQL})"

SLIDING_TOP_WORDS_SQL = f"""
SELECT window_end, rank, word, freq FROM (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
  FROM ({words.SLIDING_WORD_COUNTS_SQL}))
WHERE rank <= 5
"""

SLIDING_WORD_REPORT_SQL = f"""
SELECT window_end, string_agg(' rank: ' || rank || ' name: ' || word || ' freq: ' || freq || chr(10), '' ORDER BY rank) AS report
FROM ({SLIDING_TOP_WORDS_SQL}) GROUP BY window_end
"""

TRENDING_WORDS_SQL = f"""
WITH counts AS (SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, word, count(*) AS freq
                FROM ({words._TOKENS}) WHERE ts IS NOT NULL GROUP BY ALL),
     rises AS (SELECT c.hour_start, c.word, c.freq, coalesce(b.freq, 0) AS previous
               FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.hour_start = c.hour_start - INTERVAL 1 HOUR)
SELECT * FROM (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY freq - previous DESC, word) AS INTEGER) AS rank, word, freq, previous
               FROM rises WHERE freq > previous)
WHERE rank <= 10
"""

LATE_RECORD_LOG_SQL = f"""
SELECT feed, seq, make_timestamp(us) AS ts, make_timestamp(newest) AS newest_ts, (newest - us) / 1e6 AS behind_seconds
FROM (SELECT *, max(us) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM ({arrivals._ARRIVALS}))
WHERE us < newest
"""

TUMBLING_TOP_WORDS_SQL = f"SELECT * FROM ({words.RANK_WORDS_PER_WINDOW_SQL}) WHERE rank <= 3"

INT_WINDOW_SUM_SQL = f"SELECT window_start, window_end, total FROM ({numbers.INT_WINDOW_SUMS_SQL})"

INT_WINDOW_MEAN_SQL = numbers.INT_WINDOW_MEANS_SQL

FRAUD_ALERTS_SQL = txns.SMALL_THEN_LARGE_ALERTS_SQL

WATERMARKED_FRAUD_ALERTS_SQL = txns.WATERMARKED_ALERTS_SQL

TAG_SESSIONS_SQL = tags.TAG_SESSIONS_SQL

TAG_EVERY_THIRD_SQL = tags.TAG_EVERY_THIRD_SQL

WATERMARKED_TAG_SESSIONS_SQL = tags.WATERMARKED_TAG_SESSIONS_SQL
