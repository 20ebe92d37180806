"""Byte-pair encoding and decoding of whole texts, from a vocabulary file.

Texts are split into words, and all new words of a block of texts are encoded together. An
index maps each pair of neighbouring tokens that the vocabulary can merge to all places
where it stands. Merges are then applied in the order of their ranks, each to all its places
at once, and only the places around them enter the index anew. Words met before are not
encoded again.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ..session import ship_to_executors
from ..sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies expect text to be split before merging: letters, digits, English
#: endings, other characters, and white space, of which the last character joins what follows.
WORDS = regex.compile(r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
#: The same for ASCII texts, for which the standard library is faster.
ASCII_WORDS = re.compile(r""" ?[A-Za-z]++| ?[0-9]++|'(?:[stmd]|re|ve|ll)| ?[^ \t-\rA-Za-z0-9]++|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+""")

PIECE_CHARS = 1 << 20
BLOCK_CHARS = 1 << 22
_KNOWN_CHARS = 1 << 22
_GAP = regex.compile(r"(?<=\S)(?=\s)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others take the letters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Rows:
    """Arrays of different lengths, one after another in a single one."""

    def __init__(self, kind: type):
        self.flat, self.sizes = np.empty(0, kind), np.empty(0, np.int64)
        self.starts = self.sizes

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.flat, self.sizes = np.concatenate((self.flat, flat)), np.concatenate((self.sizes, sizes))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """The numbered arrays joined in this order."""
        parts = []
        for at in range(0, len(numbers), 1 << 20):
            some = numbers[at : at + (1 << 20)]
            sizes = self.sizes[some]
            shift = self.starts[some] - (np.cumsum(sizes) - sizes)
            parts.append(self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())])
        return np.concatenate(parts) if parts else self.flat[:0]


class Numbers(dict):
    """Counts on: a new key gets the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class BytePairs:
    """A vocabulary: tokens, merges by rank, and added tokens that are looked for first."""

    def __init__(self, content: str):
        file = json.loads(content)
        model, letters = file["model"], byte_letters()
        ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        if file.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("this vocabulary changes texts before it splits them")
        self.stops = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.spaced = any(regex.search(r"\s", token) for token in self.added)
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: token.encode() for token, i in self.added.items()}
        self.size = max(tokens) + 1
        self.bytes = Rows(np.uint8)
        shown = [tokens.get(i, b"") for i in range(self.size)]
        self.bytes.add(np.frombuffer(b"".join(shown), np.uint8), np.array([len(t) for t in shown]))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)
        made = np.full(self.size, -1)
        made[self.merges[:, 2]] = np.arange(len(merges))
        if (made[self.merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        self.base = np.array([ids[c] for c in sorted(letters, key=letters.get)], dtype=np.int64)
        keys = self.merges[:, 0] * self.size + self.merges[:, 1]
        self.ranks = np.append(np.argsort(keys, kind="stable"), -1)
        self.keys = np.append(np.sort(keys), self.size**2)
        self.forget()

    def forget(self) -> None:
        """Begin anew with no known words but the added tokens."""
        self.numbers, self.known, self.held = Numbers({token: i for i, token in enumerate(self.added)}), Rows(np.int32), 0
        self.known.add(np.array([*self.added.values()], np.int32), np.ones(len(self.added), np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, -1 where there is none."""
        pair = left * self.size + right
        at = self.keys.searchsorted(pair)
        return np.where(self.keys[at] == pair, self.ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and how many each has; words are not empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        token = np.append(self.base[np.frombuffer(b"".join(words), np.uint8)], -1)
        none = len(token) - 1  # the place that stands for no neighbour
        ends = np.cumsum(sizes)
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[ends - 1] = after[none] = before[ends - sizes] = none
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            follows = after[at]
            rank = np.where(follows != none, self.rank(token[at], token[follows]), -1)
            found = np.flatnonzero(rank >= 0)
            found = found[rank[found].argsort(kind="stable")]
            at, rank = at[found], rank[found]
            first = np.append(True, rank[1:] != rank[:-1]).nonzero()[0].tolist() if len(at) else []
            for r, a, b in zip(rank[first].tolist(), first, [*first[1:], len(at)]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(at[a:b])

        enter(np.arange(none))
        while active:
            r = heapq.heappop(active)
            left, right, made = self.merges[r].tolist()
            at = np.sort(np.concatenate(places.pop(r)))
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping places, every second one counts
                i = np.arange(len(at))
                linked = np.append(False, before[at[1:]] == at[:-1])
                at = at[(i - np.maximum.accumulate(np.where(linked, 0, i))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = made, -1
            after[at] = after[gone]
            before[after[at]] = at
            ahead = before[at]
            enter(np.concatenate((ahead[(ahead != none) & (token[ahead] != made)], at)))
        alive = token[:none] >= 0
        return token[:none][alive].astype(np.int32), np.add.reduceat(alive, ends - sizes, dtype=np.int64)

    def split(self, text: str) -> list[str]:
        """The words and added tokens that make up a text."""
        words = (ASCII_WORDS if text.isascii() else WORDS).findall
        if self.stops is None or not self.stops.search(text):
            return words(text)
        return [w for part in self.stops.split(text) for w in ([part] if part in self.added else words(part))]

    def pieces(self, text: str) -> Iterator[str]:
        """A text in pieces of about ``PIECE_CHARS``, cut before white space that follows
        something else, where words end anyway."""
        start = 0
        while start < len(text):
            end = start + PIECE_CHARS
            gap = _GAP.search(text, end) if end < len(text) and not self.spaced else None
            end = gap.start() if gap else len(text)
            yield text[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; all their new words are merged together."""
        if self.held > _KNOWN_CHARS:
            self.forget()
        met, number = len(self.numbers), self.numbers.__getitem__
        split = []
        for text in texts:
            split.append(array("q"))
            for piece in self.pieces(text or ""):
                split[-1].extend(map(number, self.split(piece)))
        if new := [w.encode() for w in islice(self.numbers, met, None)]:
            self.known.add(*self.merge(new))
            self.held += sum(map(len, new))
        return [self.known.take(np.frombuffer(words, np.int64)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes.take(ids).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_byte_pairs(content: str) -> BytePairs:
    """The vocabulary of a file's content, kept for the next task of the same process."""
    return BytePairs(content)


def text_blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts in blocks of about ``BLOCK_CHARS``."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= BLOCK_CHARS or i == len(texts):
            yield texts[start:i]
            start, held = i, 0


def with_token_ids(docs: DataFrame, content: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` (``array<int>``) as ``out`` in its place, given a
    vocabulary file's content. A null or empty text has no tokens; a column that is already
    named ``out`` is replaced."""
    ship_to_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    kept = docs.select(*[c for c in docs.columns if c not in (text, out)], F.col(text).cast("string").alias(text))

    names = [*kept.columns[:-1], out]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(shared.value)
        for batch in batches:
            start = 0
            for block in text_blocks(batch.column(batch.num_columns - 1).to_pylist()):
                ids = pairs.encode(block)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                others = batch.slice(start, len(block)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, pa.ListArray.from_arrays(ends, np.concatenate(ids))], names)
                start += len(block)

    return kept.mapInArrow(encode, StructType([*kept.schema.fields[:-1], StructField(out, ArrayType(IntegerType()))]))


def decoder(spark: SparkSession, content: str):
    """A function from a column of token ids to the text they stand for; null for null."""
    ship_to_executors(spark)
    shared = spark.sparkContext.broadcast(content)

    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        pairs = load_byte_pairs(shared.value)
        return pd.Series([None if ids is None else pairs.decode(ids) for ids in tokens], dtype=object)

    return decode


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they
    decode to. The vocabulary is read from ``tokenizer_dir`` (default: the folder that the
    environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        content = f.read()
    docs = with_token_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), content)
    docs = docs.withColumn("decoded", decoder(spark, content)("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"),
    )
