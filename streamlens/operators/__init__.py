"""DataFrame -> DataFrame building blocks."""

from streamlens.operators.fraud import classify_amounts, flag_alerts, small_then_large, with_predecessor
from streamlens.operators.lateness import with_arrival_watermark
from streamlens.operators.lookup import latest_by_key, lookup, sized_for_broadcast
from streamlens.operators.metrics import write_counted
from streamlens.operators.ordered import ordered_records, running_total_every, sessions, with_previous, with_running
from streamlens.operators.ranking import rank_in_parts, rank_report, rank_within
from streamlens.operators.records import not_null, one_per_seq
from streamlens.operators.tokens import token_count, tokenize, tokenize_whitespace
from streamlens.operators.windows import session_agg, window_column, windowed_agg, windowed_count

__all__ = [
    "classify_amounts",
    "flag_alerts",
    "latest_by_key",
    "lookup",
    "not_null",
    "one_per_seq",
    "ordered_records",
    "rank_in_parts",
    "rank_report",
    "rank_within",
    "running_total_every",
    "session_agg",
    "sessions",
    "sized_for_broadcast",
    "small_then_large",
    "token_count",
    "tokenize",
    "tokenize_whitespace",
    "window_column",
    "windowed_agg",
    "windowed_count",
    "with_arrival_watermark",
    "with_predecessor",
    "with_previous",
    "with_running",
    "write_counted",
]
