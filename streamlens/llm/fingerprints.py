"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree.

A fingerprint has 64 bits: a bit is set when more than half of the text's word shingles
have it set in their hash, so texts that share most shingles differ in few bits.
Fingerprints within a small Hamming distance are found by multi-index hashing: cut the
fingerprint into segments; two fingerprints that differ in few bits must nearly agree on
one of them, so each fingerprint looks up, per segment, the small Hamming ball around its
value, and every match has its complete distance checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from .components import component_labels
from .storage import saved
from .words import word_blocks

HASH_SEED = 42
_COUNT_ROWS = 1 << 16


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    values = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(values), _COUNT_ROWS):
        counts += np.unpackbits(values[i : i + _COUNT_ROWS], axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return counts


def text_fingerprint(data: bytes | None, shingle_words: int = 4) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number.

    Words are separated by ASCII white space, A-Z lower-cased. A text of fewer words than a
    shingle has its whole word sequence as its one shingle; a text without words (or null)
    has fingerprint zero.
    """
    digest = xxhash.xxh64_intdigest
    counts, total, carry = np.zeros(64, dtype=np.int64), 0, []
    for block in word_blocks(data, spaced=True):
        words = carry + block
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
            hashes = [digest(joined[a:b], HASH_SEED) for a, b in spans]
            counts += _bit_counts(hashes)
            total += len(hashes)
            carry = words[len(words) - shingle_words + 1 :]
        else:
            carry = words
    if not total and carry:
        counts, total = _bit_counts([digest(b" ".join(carry), HASH_SEED)]), 1
    return int(((2 * counts > total).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum())


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit column ``out``."""
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.withColumn(out, fingerprint(F.col(text).cast("binary")))


def _segments(segments: int, distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment, so that fingerprints within ``distance`` bits
    are within ``radius`` bits on at least one segment.

    If every segment differed by more than its radius, the differing bits would add up to
    more than ``distance``: the first ``distance % segments + 1`` segments get radius
    ``distance // segments``, the others one less (none at all below zero).
    """
    radius, rest = divmod(distance, segments)
    out, shift = [], 0
    for k in range(segments):
        width = (64 - shift) // (segments - k)
        if (r := radius if k <= rest else radius - 1) >= 0:
            out.append((shift, width, r))
        shift += width
    return out


def _ball(width: int, radius: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """All pairs ``a < b`` of the distinct values in ``fingerprints`` (one column of signed
    64-bit numbers, no value twice) that differ in at most ``distance`` bits."""
    value = F.col(fingerprints.columns[0])
    table, probes = [], []
    for k, (shift, width, radius) in enumerate(_segments(segments, distance)):
        part = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))
        table.append(F.struct(F.lit(k).alias("segment"), part.alias("part")))
        near = [part.bitwiseXOR(F.lit(x).cast("long")) for x in _ball(width, radius)]
        probes += [F.struct(F.lit(k).alias("segment"), x.alias("part")) for x in near]
    table = fingerprints.select(value.alias("b"), F.inline(F.array(*table)))
    probes = fingerprints.select(value.alias("a"), F.inline(F.array(*probes)))
    found = probes.join(table.hint("shuffle_hash"), ["segment", "part"])
    return found.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b").distinct()


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Groups of texts connected by links between fingerprints of at most ``distance``
    differing bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (signed 64 bits) and
    ``component_id``, the smallest id in its group. Rows with a null id belong to groups but
    never name one (a group of such rows only has a null ``component_id``). Texts without
    words have fingerprint zero and are linked like any other. Copies share a fingerprint,
    so groups of copies are never expanded into pairs.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    prints = saved(with_fingerprints(texts, "text", "fp", shingle_words).select("id", "fp"), "fingerprints")
    values = prints.groupBy("fp").agg(F.min("id").alias("least_id"))
    labels = component_labels(fingerprint_links(values.select("fp"), distance))
    values = values.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = values.groupBy("component").agg(F.min("least_id").alias("component_id"))
    values = values.join(least, "component").select("fp", "component_id")
    return prints.join(values, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest ``doc_id`` of
    the group of near copies it belongs to."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
