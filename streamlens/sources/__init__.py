"""Table and text sources."""

from streamlens.sources.tables import (
    AGES_SCHEMA,
    LINE_SCHEMA,
    PROBES_SCHEMA,
    TXN_SCHEMA,
    read_line_table,
    read_stream,
    read_table,
    read_transactions,
    table_path,
)
from streamlens.sources.text import read_lines

__all__ = [
    "AGES_SCHEMA",
    "LINE_SCHEMA",
    "PROBES_SCHEMA",
    "TXN_SCHEMA",
    "read_line_table",
    "read_lines",
    "read_stream",
    "read_table",
    "read_transactions",
    "table_path",
]
