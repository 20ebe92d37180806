"""Finding test-set phrases in a training corpus with one FM-index per shard of documents.

A test item is cut into windows of consecutive words. Each shard's text, as a sequence of
word numbers, is indexed by its Burrows-Wheeler transform with ranks from a wavelet matrix;
all windows are searched backwards at once, their occurrences located through sampled suffix
positions, and overlapping occurrences merged into spans that can be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from .words import word_blocks

SHARD_WORDS = 1 << 19
#: Words of test items searched for in one pass over the corpus.
PART_WORDS = 1 << 21
_SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` in sorted order (no two suffixes may be equal),
    by sorting on prefixes of doubling length."""
    _, rank = np.unique(symbols, return_inverse=True)
    n, step = len(symbols), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank.astype(np.int64) * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Ranks and look-ups in a sequence of small numbers, many positions at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for k in reversed(range(bits)):
            bit = (symbols >> k) & 1
            ones = np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32)
            zeros = len(symbols) - int(ones[-1])
            self.levels.append((k, ones, zeros))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first occurrence of ``symbol`` at or after ``at`` stands once the
        sequence is grouped by symbol; differences between two places are ranks."""
        for k, ones, zeros in self.levels:
            before = ones[at]
            at = np.where((symbol >> k) & 1, zeros + before, at - before)
        return at

    def symbol_at(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.int64)
        for k, ones, zeros in self.levels:
            before = ones[at]
            bit = ones[at + 1] - before
            out |= bit.astype(np.int64) << k
            at = np.where(bit, zeros + before, at - before)
        return out


class PhraseIndex:
    """FM-index of a text of numbers from 1 to ``largest``; zeros end its passages.

    The last number must be zero. Phrases hold no zeros, so no match crosses a passage.
    """

    def __init__(self, text: np.ndarray, largest: int):
        ends = np.flatnonzero(text == 0)
        unlike = text.astype(np.int64) + len(ends)
        unlike[ends] = np.arange(len(ends))  # every end differs, so that sorting stops there
        order = suffix_order(unlike)
        self.ranks = WaveletMatrix(text[order - 1], int(largest).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        # Passage starts are sampled too, so that walking back never passes an end.
        self.sampled = (order % _SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.order = np.where(self.sampled, order, -1)

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.ranks.place(symbol, row) - self.ranks.place(symbol, np.zeros_like(row))

    def rows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (one phrase a row)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.order), np.int64)
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            low[live], high[live] = self._back(symbol[live], low[live]), self._back(symbol[live], high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the next sampled one."""
        out, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            done = self.sampled[rows[left]]
            out[left[done]] = self.order[rows[left[done]]] + steps
            left = left[~done]
            rows = rows.copy()
            rows[left] = self._back(self.ranks.symbol_at(rows[left]), rows[left])
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct windows of test items as word numbers, grouped by length."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    owners: dict[tuple[int, ...], set[str]] = field(default_factory=dict)

    def add(self, item_id: str | None, text: bytes | None, window: int) -> int:
        """Add an item's windows (all its words, if fewer) and return how many words it has."""
        words = [self.numbers.setdefault(w, len(self.numbers) + 1) for block in word_blocks(text, spaced=False) for w in block]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            self.owners.setdefault(tuple(words[i : i + window]), set()).update([item_id] if item_id is not None else [])
        return len(words)

    def arrays(self) -> list[tuple[np.ndarray, list[set[str]]]]:
        """Per length, the windows as rows of an array, and whose they are."""
        sizes: dict[int, list[tuple[int, ...]]] = {}
        for phrase in self.owners:
            sizes.setdefault(len(phrase), []).append(phrase)
        return [(np.array(rows, dtype=np.int64), [self.owners[r] for r in rows]) for rows in sizes.values()]


class _Shard:
    """Collects passages of documents that could hold a phrase, then searches them all."""

    def __init__(self, phrases: Phrases):
        self.numbers, self.groups = phrases.numbers, phrases.arrays()
        self.scale = len(self.numbers) + 1
        pairs = [(rows[:, :-1] * self.scale + rows[:, 1:]).ravel() for rows, _ in self.groups]
        self.pairs = np.unique(np.concatenate([*pairs, [-1]]))
        self.shortest = min((rows.shape[1] for rows, _ in self.groups), default=1)

    def passages(self, data: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """How many words a text has; numbers and places of those in passages where every two
        neighbours are neighbours in some phrase too (no phrase can occur elsewhere)."""
        blocks = [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)) for words in word_blocks(data, spaced=False)]
        words = np.concatenate(blocks) if blocks else np.zeros(0, np.int64)
        if not len(words):
            return 0, words, words
        known = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        pair = words[known] * self.scale + words[known + 1]
        joined = np.zeros(len(words), dtype=bool)  # to the word after
        joined[known] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        starts = np.flatnonzero((words > 0) & ~np.concatenate(([False], joined[:-1])))
        lengths = np.flatnonzero((words > 0) & ~joined) - starts + 1
        keep = lengths >= self.shortest
        starts, lengths = starts[keep], lengths[keep] + 1  # with the end
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        numbers = np.append(words, 0)[at]
        numbers[np.cumsum(lengths) - 1] = 0
        return len(words), numbers, at

    def search(self, texts: list[np.ndarray], places: list[np.ndarray]) -> tuple[list[list[str]], list[list[tuple[int, int]]]]:
        """Per document, the items found in it and the merged spans of words they cover."""
        items: list[set[str]] = [set() for _ in texts]
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        text = np.concatenate([*texts, np.zeros(0, np.int64)])
        if len(text):
            place, owner = np.concatenate(places), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            index, cover = PhraseIndex(text, self.scale - 1), np.zeros(len(text) + 1, dtype=np.int64)
            for rows, names in self.groups:
                low, high = index.rows(rows)
                count = high - low
                which = np.repeat(np.arange(len(rows)), count)
                found = index.positions(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
                np.add.at(cover, found, 1)
                np.add.at(cover, found + rows.shape[1], -1)
                for doc, phrase in np.unique(np.stack([owner[found], which], 1), axis=0):
                    items[doc] |= names[phrase]
            hit = np.concatenate(([False], np.cumsum(cover[:-1]) > 0, [False]))
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            for a, b in edges.reshape(-1, 2):
                spans[owner[a]].append((int(place[a]), int(place[b - 1]) + 1))
        return [sorted(i) for i in items], spans


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searcher(phrases: Phrases, last: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = _Shard(phrases)

        def results(rows: pd.DataFrame, read: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
            items, spans = shard.search([r[1] for r in read], [r[2] for r in read])
            rows = rows.assign(
                n_words=[r[0] for r in read],
                items=[sorted({*old, *new}) for old, new in zip(rows["items"], items)],
                spans=[[{"start": a, "end": b} for a, b in merged([*((s["start"], s["end"]) for s in old), *new])] for old, new in zip(rows["spans"], spans)],
            )
            return rows.drop(columns="text") if last else rows

        for rows in batches:
            start, size, read = 0, 0, []
            for i, text in enumerate(rows.text):
                read.append(shard.passages(text))
                size += len(read[-1][1])
                if size >= SHARD_WORDS or i == len(rows) - 1:
                    yield results(rows.iloc[start : i + 1], read)
                    start, size, read = i + 1, 0, []

    return search


def phrase_hits(
    docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Which test items have a window of ``window`` words in each document, and where.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased. An
    item of fewer words is one window; items and texts without words, or null, match nothing.
    Returns one row per document: its id, ``n_words``, ``items`` (distinct item ids as
    strings, sorted as such; an item without an id still counts in the spans) and ``spans``,
    the merged ranges of matched words (from 0, end exclusive).

    Test items are read in parts of bounded size; each further part adds one pass over the
    documents within the same tasks.
    """
    ship_to_executors(docs.sparkSession)
    parts, words = [Phrases()], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).toLocalIterator():
        if words >= PART_WORDS:
            parts.append(Phrases())
            words = 0
        words += parts[-1].add(row[0], bytes(row[1]) if row[1] is not None else None, window)
    found = "n_words long, items array<string>, spans array<struct<start:long,end:long>>"
    out = docs.select(
        F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
    )
    kind = out.schema["id"].dataType.simpleString()
    for k, part in enumerate(parts):
        last = k == len(parts) - 1
        out = out.mapInPandas(_searcher(part, last), f"id {kind}, {'' if last else 'text binary, '}{found}")
    return out.withColumnRenamed("id", id_col)


def with_contamination(hits: DataFrame) -> DataFrame:
    """``hits`` with ``n_hit``, the number of matched words, and ``contaminated``, whether
    they make up at least a twentieth of the document."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats test items, and a digest of which."""
    hits = with_contamination(phrase_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
