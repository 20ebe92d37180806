"""Laws that hold for any input: tokenizing, window sums, time-zone independence."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import tables_dir
from streamlens.functions import split_tokens
from streamlens.plans import txns

ALPHABET = st.sampled_from(["a", "b", "Z", " ", ",", "\t", "\n", "\r", "é", "é", "字"])


def java_split(line: str, sep: str) -> list[str]:
    """``String.split`` with a one-character literal separator, stated in plain Python."""
    kept = line.split(sep)
    while len(kept) > 1 and kept[-1] == "":
        kept.pop()
    if kept == [""] and line != "":
        return []
    return kept


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40), st.sampled_from([" ", ","]))
def test_split_matches_string_split_and_joins_back(spark, lines, sep):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in rows.select("i", split_tokens("line", sep).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line, sep)
        assert sep.join(got[i]) == ("" if line.strip(sep) == "" else line.rstrip(sep))


def test_hours_and_days_ignore_session_time_zone(spark):
    odd = tables_dir("odd")

    def as_micros(tz):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            hours = txns.hourly_alert_rate(spark, odd).select(F.unix_micros("hour_start").alias("h"), "txns", "alerts").collect()
            days = txns.account_daily_stats(spark, odd).select("account_id", F.unix_date("day").alias("d"), "txns").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        return sorted(map(tuple, hours)), sorted(map(tuple, days))

    assert as_micros("Asia/Kolkata") == as_micros("UTC")


def brute_sessions(rows, gap):
    """Sessions per account in plain Python: (account, start, end, count)."""
    recs = {}
    for seq, acct, t in rows:
        recs[seq] = (seq, acct, t)
    by_acct = {}
    for seq, acct, t in recs.values():
        by_acct.setdefault(acct, []).append((t, seq))
    out = []
    for acct, items in by_acct.items():
        items.sort()
        start = last = items[0][0]
        n = 1
        for t, _ in items[1:]:
            if t - last > gap:
                out.append((acct, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((acct, start, last + gap, n))
    return sorted(out)


EVENTS = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(min_value=0, max_value=400)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(EVENTS, st.sampled_from([3, 7, 1000]))
def test_split_sessions_equal_brute_force(spark, events, target):
    import datetime as dt

    from streamlens.operators import ordered_records, sessions

    # Made-up transactions: account 1 is hot; some seconds repeat; every fifth row is replayed.
    rows = [(i, acct, t) for i, (acct, t) in enumerate(events)]
    rows += rows[::5]
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(s, a, base + dt.timedelta(seconds=t)) for s, a, t in rows], "seq bigint, account_id bigint, ts timestamp")
    recs = ordered_records(df, ["account_id"], target_rows=target)
    got = sorted(
        (r.account_id, int((r.session_start - base).total_seconds()), int((r.session_end - base).total_seconds()), r.n)
        for r in sessions(recs, 30, [F.count(F.lit(1)).alias("n")]).collect()
    )
    assert got == brute_sessions(rows, 30)
