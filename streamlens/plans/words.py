"""Batch jobs over the space-separated text feed ``word_lines`` (seq, ts, line).

Every job first drops replayed records (rows sharing ``seq``) and splits lines on the
single space character with ``String.split`` rules: no trimming or case folding, leading
and inner empty tokens kept, trailing empty tokens dropped, an empty line is one empty
token, a line of only spaces has none. Windows are epoch-aligned and half-open.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``word_lines``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import WHITE_SPACE, nfc_lower, split_tokens, whitespace_tokens
from streamlens.functions.time import hour_start
from streamlens.operators.lookup import sized_for_broadcast
from streamlens.operators.metrics import write_counted
from streamlens.operators.ranking import rank_parted, rank_report, rank_within
from streamlens.operators.records import in_batches, not_null, one_per_seq, tasks_for
from streamlens.operators.tokens import tokenize, tokenize_whitespace
from streamlens.operators.windows import windowed_count_in_parts
from streamlens.session import ship_to_executors
from streamlens.sources.tables import read_line_table
from streamlens.streaming.paths import checkpointed, delivered, fresh_dir
from streamlens.streaming.sinks import write_text

TABLE = "word_lines"


def word_records(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    """One row per record of ``word_lines`` whose ``required`` columns are set."""
    return one_per_seq(not_null(read_line_table(spark, tables_dir, TABLE), *required))


def word_tokens(spark: SparkSession, tables_dir: str, *required: str, keep=("seq", "ts")) -> DataFrame:
    return tokenize(word_records(spark, tables_dir, "line", *required), keep=keep)


def tokenize_space_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's tokens with their 0-based position: seq, pos, word."""
    return word_tokens(spark, tables_dir, keep=("seq",))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (lines without a ts count too): word, freq."""
    return word_tokens(spark, tables_dir, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def parted_window_counts(spark: SparkSession, tables_dir: str, size: int | str, slide: int | str | None = None) -> tuple[DataFrame, int]:
    """:func:`word_window_counts` with rows of the same window_end and _part in one task, and the number of tasks.

    The number of different words per window grows with the feed, so the number of tasks
    that count and rank them does too.
    """
    lines = not_null(read_line_table(spark, tables_dir, TABLE), "line", "ts")
    tasks = tasks_for(lines)
    tokens = tokenize(in_batches(lines, "seq", tasks, "_batch").distinct(), keep=("ts", "_batch"))
    return windowed_count_in_parts(tokens, "_batch", "word", "ts", size, slide, tasks, "_part"), tasks


def word_window_counts(spark: SparkSession, tables_dir: str, size: int | str, slide: int | str | None = None) -> DataFrame:
    """Occurrences per word and window: window_start, window_end, word, freq."""
    return parted_window_counts(spark, tables_dir, size, slide)[0].drop("_part")


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second tumbling window."""
    return word_window_counts(spark, tables_dir, 5)


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window sliding every 5 seconds (each token in two windows)."""
    return word_window_counts(spark, tables_dir, 10, 5)


def ranked_words(spark: SparkSession, tables_dir: str, size, slide=None, k: int | None = None) -> DataFrame:
    counts, tasks = parted_window_counts(spark, tables_dir, size, slide)
    return rank_parted(counts, "window_end", "_part", "freq", "word", tasks, k).select("window_end", "rank", "word", "freq")


def rank_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of each 5-second window ranked by count, ties by word: window_end, rank, word, freq."""
    return ranked_words(spark, tables_dir, 5)


def top_words(spark: SparkSession, tables_dir: str, size, slide=None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words per window: window_end, rank, word, freq."""
    return ranked_words(spark, tables_dir, size, slide, k)


def sliding_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five words per 10-second window sliding every 5 seconds."""
    return top_words(spark, tables_dir, 10, 5, 5)


def tumbling_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three words per 5-second tumbling window."""
    return top_words(spark, tables_dir, 5, None, 3)


def hourly_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten words per one-hour window sliding every 15 minutes."""
    return top_words(spark, tables_dir, "1 hour", "15 minutes", 10)


def window_top_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard text of the top three words per 5-second window: window_end, report."""
    return rank_report(tumbling_top_words(spark, tables_dir), "window_end")


def word_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: first and last event time it occurred at, and its count."""
    return (
        word_tokens(spark, tables_dir, "ts", keep=("ts",))
        .groupBy("word")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("freq"))
    )


def next_words(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 3) -> DataFrame:
    """The ``k`` words that most often stand directly after each word: word, rank, next_word, freq, share.

    Words are compared as in :func:`case_folded_word_totals`. Pairs are counted as written
    first, so that only different ones are folded.
    """
    ship_to_executors(spark)
    words = word_records(spark, tables_dir, "line").select(whitespace_tokens("line").alias("words")).filter(F.size("words") > 1)
    pair = lambda w, i: F.struct(w.alias("word"), F.get("words", i + 1).alias("next_word"))
    written = words.select(F.inline(F.transform(F.slice("words", 1, F.size("words") - 1), pair))).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("freq"))
    folded = written.select(nfc_lower("word").alias("word"), nfc_lower("next_word").alias("next_word"), "freq")
    counts = checkpointed(folded.groupBy("word", "next_word").agg(F.sum("freq").alias("freq")))
    totals = counts.groupBy("word").agg(F.sum("freq").alias("followed"))
    best = rank_within(counts, ["word"], "freq", "next_word", k).join(totals, "word")
    return delivered(best.select("word", "rank", "next_word", "freq", (F.col("freq") / F.col("followed")).alias("share")), output)


def case_folded_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after splitting on any Unicode white space and folding to NFC lower case."""
    ship_to_executors(spark)
    recs = word_records(spark, tables_dir, "line").select(nfc_lower("line").alias("line"))
    return tokenize_whitespace(recs, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def window_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window: lines (null lines included), tokens, distinct words.

    One pass: every record is exploded into its tokens, and a record without tokens
    (a null line or only spaces) keeps one row with a null word. A first aggregate per
    (window, word) counts tokens and line starts; a second per window adds them up and
    counts the non-null words.
    """
    recs = word_records(spark, tables_dir, "ts")
    exploded = recs.select(
        F.window("ts", "60 seconds").start.alias("window_start"),
        F.posexplode_outer(split_tokens("line", " ")).alias("pos", "word"),
    )
    per_word = exploded.groupBy("window_start", "word").agg(
        F.count("word").alias("_tokens"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("_lines"),
    )
    return per_word.groupBy("window_start").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_tokens").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


def approx_distinct_words_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words per one-minute window: window_start, distinct_words.

    The count is exact, which meets any error bound: a per-window HyperLogLog sketch
    cannot promise a 5% bound on every window, because at the small counts of a quiet
    minute one register collision already costs more. Distinct (window, word) pairs are
    combined map-side, so only those pairs are shuffled, then counted per window.
    """
    pairs = word_window_counts(spark, tables_dir, 60)
    out = pairs.groupBy("window_start").agg(F.count(F.lit(1)).cast("double").alias("distinct_words"))
    return out


def approx_heavy_words_per_hour(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of an hour's tokens: window_start, word, freq.

    Counts are exact: the per-(hour, word) count is combined map-side, so only distinct
    pairs are shuffled; the hour totals are one small row per hour.
    """
    toks = word_tokens(spark, tables_dir, "ts", keep=("ts",)).withColumn("window_start", hour_start("ts"))
    counts = toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("freq"))
    totals = counts.groupBy("window_start").agg(F.sum("freq").alias("_n"))
    return (
        counts.join(sized_for_broadcast(totals), "window_start")
        .filter(F.col("freq") >= F.lit(share) * F.col("_n"))
        .select("window_start", "word", "freq")
    )


def export_lines(spark: SparkSession, input_path: str, target: str) -> int:
    """Write every row's line (replays included, null as an empty record) as text files to
    ``target``, which must not exist yet; return the number of rows written, counted
    during the write."""
    rows = spark.read.schema("seq bigint, ts timestamp, line string").parquet(input_path)
    return write_counted(rows, lambda df: write_text(df, target, "line"))


def counted_text_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """:func:`export_lines` of ``word_lines`` into a new folder: one row, rows_written."""
    n = export_lines(spark, f"{tables_dir.rstrip('/')}/{TABLE}.parquet", target or fresh_dir(spark, "line_export"))
    return spark.createDataFrame([(n,)], "rows_written bigint")


# --- DuckDB statements of the same results -------------------------------------------------

_RECORDS = "SELECT DISTINCT ON (seq) seq, ts, line FROM word_lines"
_TOKENS = f"""
  SELECT seq, ts, unnest(toks) AS word, unnest(range(len(toks))) AS pos
  FROM (SELECT seq, ts,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM ({_RECORDS}) WHERE line IS NOT NULL)
"""


def _win(size_us: int, offset_us: int = 0) -> str:
    return f"make_timestamp(CAST(floor(epoch_us(ts) / {size_us}) AS BIGINT) * {size_us} - {offset_us})"


TOKENIZE_SPACE_LINES_SQL = f"SELECT seq, CAST(pos AS INTEGER) AS pos, word FROM ({_TOKENS})"

WORD_TOTALS_SQL = f"SELECT word, count(*) AS freq FROM ({_TOKENS}) GROUP BY word"

TUMBLING_WORD_COUNTS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*) AS freq
FROM (SELECT {_win(5_000_000)} AS ws, word FROM ({_TOKENS}) WHERE ts IS NOT NULL)
GROUP BY ws, word
"""

SLIDING_WORD_COUNTS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, word, count(*) AS freq
FROM (SELECT unnest([{_win(5_000_000)}, {_win(5_000_000, 5_000_000)}]) AS ws, word
      FROM ({_TOKENS}) WHERE ts IS NOT NULL)
GROUP BY ws, word
"""

_RANKED_5S = f"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
FROM ({TUMBLING_WORD_COUNTS_SQL})
"""

RANK_WORDS_PER_WINDOW_SQL = _RANKED_5S

WINDOW_TOP_REPORT_SQL = f"""
SELECT window_end,
       string_agg(' rank: ' || rank || ' name: ' || word || ' freq: ' || freq || chr(10), '' ORDER BY rank) AS report
FROM ({_RANKED_5S}) WHERE rank <= 3 GROUP BY window_end
"""

HOURLY_TOP_WORDS_SQL = f"""
SELECT window_end, rank, word, freq FROM (
  SELECT ws + INTERVAL 1 HOUR AS window_end,
         CAST(row_number() OVER (PARTITION BY ws ORDER BY count(*) DESC, word) AS INTEGER) AS rank,
         word, count(*) AS freq
  FROM (SELECT unnest([{_win(900_000_000)}, {_win(900_000_000, 900_000_000)},
                       {_win(900_000_000, 1_800_000_000)}, {_win(900_000_000, 2_700_000_000)}]) AS ws, word
        FROM ({_TOKENS}) WHERE ts IS NOT NULL)
  GROUP BY ws, word)
WHERE rank <= 10
"""

WORD_FIRST_LAST_SEEN_SQL = f"""
SELECT word, make_timestamp(min(epoch_us(ts))) AS first_ts, make_timestamp(max(epoch_us(ts))) AS last_ts, count(*) AS freq
FROM ({_TOKENS}) WHERE ts IS NOT NULL GROUP BY word
"""

WINDOW_TOKEN_STATS_SQL = f"""
WITH r AS (SELECT {_win(60_000_000)} AS ws, line,
                  CASE WHEN line IS NULL THEN 0 WHEN line = '' THEN 1
                       WHEN rtrim(line, ' ') = '' THEN 0
                       ELSE len(string_split(rtrim(line, ' '), ' ')) END AS n
           FROM ({_RECORDS}) WHERE ts IS NOT NULL),
     d AS (SELECT {_win(60_000_000)} AS ws, count(DISTINCT word) AS distinct_words
           FROM ({_TOKENS}) WHERE ts IS NOT NULL GROUP BY 1)
SELECT r.ws AS window_start, count(*) AS lines, CAST(sum(n) AS BIGINT) AS tokens,
       coalesce(any_value(d.distinct_words), 0) AS distinct_words
FROM r LEFT JOIN d ON r.ws = d.ws GROUP BY r.ws
"""

APPROX_DISTINCT_WORDS_PER_MINUTE_SQL = f"""
SELECT {_win(60_000_000)} AS window_start, CAST(count(DISTINCT word) AS DOUBLE) AS distinct_words
FROM ({_TOKENS}) WHERE ts IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_WORDS_PER_HOUR_SQL = f"""
WITH c AS (SELECT {_win(3_600_000_000)} AS window_start, word, count(*) AS freq
           FROM ({_TOKENS}) WHERE ts IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT window_start, sum(freq) AS total FROM c GROUP BY 1)
SELECT c.window_start, c.word, c.freq FROM c JOIN n USING (window_start) WHERE c.freq >= 0.01 * n.total
"""

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]"

CASE_FOLDED_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS freq FROM (
  SELECT unnest(regexp_split_to_array(lower(nfc_normalize(line)), '{_WS_CLASS}+')) AS word
  FROM ({_RECORDS}) WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

NEXT_WORDS_SQL = f"""
WITH l AS (SELECT list_filter(regexp_split_to_array(lower(nfc_normalize(line)), '{_WS_CLASS}+'), lambda w: w <> '') AS w FROM ({_RECORDS}) WHERE line IS NOT NULL),
     p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM l WHERE len(w) > 1),
     c AS (SELECT word, next_word, count(*) AS freq FROM p GROUP BY ALL)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY freq DESC, next_word) AS INTEGER) AS rank, next_word, freq,
       freq / sum(freq) OVER (PARTITION BY word) AS share
FROM c QUALIFY rank <= 3
"""

COUNTED_TEXT_EXPORT_SQL = "SELECT count(*) AS rows_written FROM word_lines"
