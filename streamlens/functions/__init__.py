"""Column expressions shared by the operators and jobs."""
from streamlens.functions.report import join_entries_by_rank, name_value_label, report_entry
from streamlens.functions.text import name_match_form, nfc_lower, split_tokens, whitespace_tokens
from streamlens.functions.time import floor_to, hour_start, seconds_between, utc_day

__all__ = [
    "floor_to",
    "hour_start",
    "join_entries_by_rank",
    "name_match_form",
    "name_value_label",
    "nfc_lower",
    "report_entry",
    "seconds_between",
    "split_tokens",
    "utc_day",
    "whitespace_tokens",
]
