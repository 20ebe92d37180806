"""Counting a document's tokens by section.

A tokenizer gives different tokens when sections are encoded one by one, so each document is
encoded once as a whole. Every token covers a range of the text's bytes, and so does every
section; tokens are joined to sections by these ranges. A token that crosses a boundary
belongs to the section that holds the larger part of it, and on a tie to the earlier one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_to_executors
from ..sources.tables import read_table

#: How the vocabularies named below expect text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_ROWS = 1 << 16
#: The tokenizer's splitter overflows on white space of several hundred thousand characters.
_LONG_SPACE = regex.compile(r"\s{65536,}+")


@lru_cache(maxsize=2)
def load_tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, and the number of bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, also where white space runs on for very long.

    All of such a run but its last character is one word to the splitter, so it is merged on
    its own; the last character may join what follows.
    """
    tokens, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += tokenizer.encode_ordinary(text[start : run.start()]) + tokenizer._encode_single_piece(text[run.start() : end])
        start = end
    return tokens + tokenizer.encode_ordinary(text[start:])


def section_counts(token_sizes: np.ndarray, section_sizes: np.ndarray) -> np.ndarray:
    """How many tokens belong to each section; both are given as consecutive byte sizes.

    Works on doubled positions, so that the middle of a token is exact: a token belongs where
    its middle lies, and a middle on a boundary counts for the section before it. Sections
    without bytes get no tokens.
    """
    ends = np.cumsum(token_sizes)
    middles = 2 * ends - token_sizes
    owner = np.searchsorted(2 * np.cumsum(section_sizes), middles, side="left")
    return np.bincount(owner, minlength=len(section_sizes))


def count_section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Returns the id, ``section`` (from 0), ``start`` (its first character), ``n_chars``
    (including the line end, which belongs to the line before it) and ``n_tokens``. The counts
    of a document add up to its tokens when encoded whole. An empty text is one section
    without tokens; a null text has no sections.
    """
    ship_to_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, sizes = load_tokenizer(shared.value)
        for rows in batches:
            made, held = [], 0
            for doc, value in zip(rows.iloc[:, 0], rows.iloc[:, 1]):
                if value is None:
                    continue
                lines = value.split("\n")
                chars = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
                chars[-1] -= 1
                if value.isascii():
                    widths = chars
                else:
                    widths = np.fromiter((len(line.encode("utf-8", "surrogatepass")) for line in lines), np.int64, len(lines)) + 1
                    widths[-1] -= 1
                tokens = np.array(encode_text(tokenizer, value), dtype=np.int64)
                counts = section_counts(sizes[tokens], widths)
                made.append(pd.DataFrame({id_col: doc, "section": np.arange(len(lines)), "start": np.cumsum(chars) - chars, "n_chars": chars, "n_tokens": counts}))
                held += len(lines)
                if held >= _ROWS:
                    yield pd.concat(made)
                    made, held = [], 0
            if made:
                yield pd.concat(made)

    return docs.select(id_col, text).mapInPandas(count, f"`{id_col}` {kind}, section int, start long, n_chars long, n_tokens long")


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, with the vocabulary in ``tokenizer_dir``
    (default: the folder that the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()
    return count_section_tokens(read_table(spark, tables_dir, "documents"), ranks)
