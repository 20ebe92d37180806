"""Text column expressions: literal-separator splitting and Unicode folding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space in Java regex syntax: (?U) makes \s follow the Unicode property.
UNICODE_SPACE_RUN = r"(?U)\s+"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """Quote a literal separator for Java regex."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_tokens(line: str | Column, sep: str = " ") -> Column:
    """Split ``line`` on a literal one-character separator the way ``String.split`` does.

    Leading and inner empty tokens are kept, trailing empty tokens are removed, an empty
    line gives one empty token and a line made only of separators gives none. Nothing is
    trimmed or case folded, so tabs and newlines stay inside tokens. A null line gives null.
    """
    if len(sep) != 1:
        raise ValueError("split_tokens takes a one-character separator")
    c = _col(line)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, _quote(sep), -1))
    )


def whitespace_tokens(line: str | Column) -> Column:
    """Maximal runs of characters that are not Unicode white space; never empty tokens."""
    return F.filter(F.split(_col(line), UNICODE_SPACE_RUN, -1), lambda t: t != "")


@F.pandas_udf(T.StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), then default lower-case mapping."""
    return s.str.normalize("NFC").str.lower()


@F.pandas_udf(T.StringType())
def name_match_form(s: pd.Series) -> pd.Series:
    """Match form of a name: strip surrounding white space, NFC, lower case."""
    return s.str.strip(WHITE_SPACE).str.normalize("NFC").str.lower()
