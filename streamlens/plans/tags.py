"""Batch jobs over the comma-separated tag feed ``tag_lines`` (seq, ts, line).

Lines split on the single character ``,`` with ``String.split`` rules; spaces, tabs and
newlines stay inside tags. Each token occurrence is one event of its tag at the line's
``ts``. Rows sharing a ``seq`` are replays and count once. Each ``*_SQL`` constant
states the same result in DuckDB SQL over a view named ``tag_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import WHITE_SPACE, nfc_lower
from streamlens.functions.time import seconds_between
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.ordered import DEFAULT_TARGET_ROWS, ordered_records, running_total_every, sessions
from streamlens.operators.ranking import rank_within
from streamlens.operators.records import not_null, one_per_seq
from streamlens.operators.related import SHORT_SET, most_related
from streamlens.operators.tokens import tokenize
from streamlens.operators.windows import windowed_count
from streamlens.session import ship_to_executors
from streamlens.sources.tables import read_line_table
from streamlens.streaming.paths import checkpointed, delivered, fresh_dir

TABLE = "tag_lines"
SESSION_GAP_SECONDS = 5


def tag_records(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    return one_per_seq(not_null(read_line_table(spark, tables_dir, TABLE), *required))


def tag_events(records: DataFrame) -> DataFrame:
    """One row per tag occurrence: seq, ts, pos, word."""
    return tokenize(records, sep=",", keep=("seq", "ts"))


def tokenize_comma_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's tags with their 0-based position: seq, pos, word."""
    return tokenize(tag_records(spark, tables_dir, "line"), sep=",", keep=("seq",))


def sessions_of(events: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per tag and inactivity session: word, session_start, session_end, freq.

    Events are scanned per tag in (ts, seq, pos) order; busy tags are split by time.
    """
    recs = ordered_records(events, ["word"], order=("ts", "seq", "pos"), dedup_on=None, target_rows=target_rows)
    return sessions(recs, gap_seconds, [F.count(F.lit(1)).alias("freq")]).select("word", "session_start", "session_end", "freq")


def tag_sessions(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each tag's activity sessions closed after 5 s without it: word, session_start, session_end, freq."""
    return sessions_of(tag_events(tag_records(spark, tables_dir, "ts", "line")), target_rows=target_rows)


def tag_session_stats(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per tag: sessions, events, most events in a session, longest session in seconds."""
    s = tag_sessions(spark, tables_dir, target_rows)
    return s.groupBy("word").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("freq").alias("events"),
        F.max("freq").alias("max_events"),
        F.max(seconds_between("session_end", "session_start")).alias("longest_seconds"),
    )


def tag_every_third(spark: SparkSession, tables_dir: str, every: int = 3, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each tag's running count at every ``every``-th occurrence in (ts, seq, pos) order:
    word, total, at_ts. Busy tags are split by time (see ``operators.ordered``)."""
    events = tag_events(tag_records(spark, tables_dir, "ts", "line"))
    recs = ordered_records(events, ["word"], order=("ts", "seq", "pos"), dedup_on=None, target_rows=target_rows)
    out = running_total_every(recs, every, count="total")
    return out.select("word", "total", F.col("ts").alias("at_ts"))


def hourly_top_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags per UTC hour (ties by tag): window_start, rank, word, freq."""
    events = tag_events(tag_records(spark, tables_dir, "ts", "line"))
    counts = windowed_count(events, "word", "ts", "1 hour")
    return rank_within(counts, ["window_start"], "freq", "word", k).select("window_start", "rank", "word", "freq")


def related_tags(spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 5, short: int = SHORT_SET) -> DataFrame:
    """The ``k`` tags that each tag shares its lines with most: tag, rank, related, together, similarity.

    Here tags are compared without surrounding white space, in composed form and lower case.
    """
    ship_to_executors(spark)
    records = tag_records(spark, tables_dir, "line").select("seq", F.split(nfc_lower("line"), ",").alias("tags"))
    trimmed = F.transform("tags", lambda t: F.btrim(t, F.lit(WHITE_SPACE)))
    lines = records.select("seq", F.array_distinct(F.filter(trimmed, lambda t: t != "")).alias("tags"))
    return delivered(most_related(lines, "tags", "tag", k, short), output)


def _with_watermark(spark: SparkSession, tables_dir: str, delay_seconds: float) -> DataFrame:
    rows = not_null(read_line_table(spark, tables_dir, TABLE), "ts", "line")
    return with_arrival_watermark(rows, delay_seconds, dedup=True)


def late_tag_window_counts(spark: SparkSession, tables_dir: str, delay_seconds: float = 10, late_path: str | None = None) -> DataFrame:
    """Tag counts per one-minute window, without rows whose window had closed when they
    arrived (window end at or before the arrival watermark): window_start, word, freq.

    The dropped rows (seq, ts, watermark) are kept as a side output in ``late_path`` (by
    default a new folder under the shared checkpoint folder).
    """
    marked = checkpointed(_with_watermark(spark, tables_dir, delay_seconds))
    window_end = F.window("ts", "60 seconds").end
    late = F.coalesce(window_end <= F.col("watermark"), F.lit(False))
    target = late_path or fresh_dir(spark, "late_tags")
    marked.filter(late).select("seq", "ts", "watermark").write.mode("errorifexists").parquet(target)
    counts = windowed_count(tag_events(marked.filter(~late)), "word", "ts", 60)
    return counts.select("window_start", "word", "freq")


def watermarked_tag_sessions(spark: SparkSession, tables_dir: str, delay_seconds: float = 10, late_path: str | None = None) -> DataFrame:
    """Tag sessions (5 s gap) over rows that were not behind the arrival watermark."""
    marked = _with_watermark(spark, tables_dir, delay_seconds)
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    if late_path:
        marked.filter(late).select("seq", "ts", "watermark").write.mode("errorifexists").parquet(late_path)
    return sessions_of(tag_events(marked.filter(~late)))


# --- DuckDB statements of the same results -------------------------------------------------

_REC = "SELECT DISTINCT ON (seq) seq, ts, line FROM tag_lines"


def _tokens(source: str) -> str:
    return f"""
  SELECT seq, ts, unnest(toks) AS word, unnest(range(len(toks))) AS pos
  FROM (SELECT seq, ts,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS toks
        FROM ({source}) WHERE line IS NOT NULL)
"""


def _sessions(events: str) -> str:
    return f"""
WITH e AS (SELECT word, ts, seq, pos,
                  CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 5000000 THEN 1 ELSE 0 END AS brk
           FROM ({events}) WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY ts, seq, pos)),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY ts, seq, pos ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT word, make_timestamp(min(epoch_us(ts))) AS session_start, make_timestamp(max(epoch_us(ts)) + 5000000) AS session_end,
       count(*) AS freq
FROM s GROUP BY word, sid
"""


def _watermarked(delay_us: int) -> str:
    return f"""
SELECT seq, ts, line, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_us} AS wm
FROM ({_REC}) WHERE ts IS NOT NULL AND line IS NOT NULL
"""


TOKENIZE_COMMA_LINES_SQL = f"SELECT seq, CAST(pos AS INTEGER) AS pos, word FROM ({_tokens(_REC)})"

TAG_SESSIONS_SQL = _sessions(_tokens(_REC))

TAG_SESSION_STATS_SQL = f"""
SELECT word, count(*) AS sessions, sum(freq) AS events, max(freq) AS max_events,
       max((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS longest_seconds
FROM ({TAG_SESSIONS_SQL}) GROUP BY word
"""

TAG_EVERY_THIRD_SQL = f"""
SELECT word, total, make_timestamp(epoch_us(ts)) AS at_ts FROM (
  SELECT word, ts, row_number() OVER (PARTITION BY word ORDER BY ts, seq, pos) AS total
  FROM ({_tokens(_REC)}) WHERE ts IS NOT NULL)
WHERE total % 3 = 0
"""

LATE_TAG_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS window_start, word, count(*) AS freq
FROM ({_tokens(f"SELECT * FROM ({_watermarked(10_000_000)}) WHERE wm IS NULL OR CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000 + 60000000 > wm")})
GROUP BY 1, 2
"""

WATERMARKED_TAG_SESSIONS_SQL = _sessions(_tokens(f"SELECT * FROM ({_watermarked(10_000_000)}) WHERE wm IS NULL OR epoch_us(ts) > wm"))

HOURLY_TOP_TAGS_SQL = f"""
SELECT window_start, rank, word, freq FROM (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS window_start, word, count(*) AS freq,
         CAST(row_number() OVER (PARTITION BY CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM ({_tokens(_REC)}) WHERE ts IS NOT NULL
  GROUP BY 1, 2, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT))
WHERE rank <= 10
"""

_FOLDED_TAGS = f"""
SELECT DISTINCT seq, trim(tag, '{WHITE_SPACE}') AS tag
FROM (SELECT seq, unnest(string_split(lower(nfc_normalize(line)), ',')) AS tag FROM ({_REC}) WHERE line IS NOT NULL)
WHERE trim(tag, '{WHITE_SPACE}') <> ''
"""

RELATED_TAGS_SQL = f"""
WITH t AS MATERIALIZED ({_FOLDED_TAGS}),
     n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
     p AS (SELECT a.tag, b.tag AS related, count(*) AS together FROM t a JOIN t b ON a.seq = b.seq AND a.tag <> b.tag GROUP BY ALL),
     s AS (SELECT p.*, together / (x.n + y.n - together) AS similarity FROM p JOIN n x ON x.tag = p.tag JOIN n y ON y.tag = p.related)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related) AS INTEGER) AS rank, related, together, similarity
FROM s QUALIFY rank <= 5
"""
