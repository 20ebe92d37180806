"""Removing passages that already occur in an earlier document.

A byte is removed when some run of ``MATCH`` bytes covering it also starts in a document with
a smaller id. All runs of ``MATCH`` bytes are judged, in three steps:

1. Each run is keyed by the smallest hash of the grams in it, so equal runs have equal keys
   wherever they stand. Neighbouring runs with one key form a segment.
2. Segments are compared by key and hash. One that stands whole in an earlier document is
   settled; a key that only one segment has is settled too.
3. What is left are the edges of shared passages. Their bytes are collected by key, those
   that agree with no other document's around the gram of smallest hash are set aside, the
   Burrows-Wheeler transforms of shards of them are merged by refining how the shards
   interleave, and the suffixes that agree on ``MATCH`` bytes form repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from .phrase_search import suffix_order
from .storage import saved

MATCH = 50
GRAM = 20
#: Bytes of text whose segments one task compares, on average.
BUCKET_TEXT = 16 << 20
#: Bytes of segment edges whose transforms one task merges, on average.
BUCKET_EDGES = 1 << 19
#: Keys shared by more segments than this are settled run by run, which no key can overload.
BUSY_KEY = 20_000

_PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ROW = np.dtype([("key", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("runs", "<u4")])


def _gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    raw, n = data.tobytes(), len(data)
    eight = np.empty(n - 7, dtype=np.uint64)
    for o in range(8):
        eight[o::8] = np.frombuffer(raw, "<u8", (n - o) // 8, o)
    count, out = n - size + 1, np.zeros(n - size + 1, dtype=np.uint64)
    for at in (*range(0, size - 8, 8), size - 8):
        out = (out ^ eight[at : at + count]) * _ODD
        out ^= out >> np.uint64(31)
    return out


def segments(docs: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The segments of texts, as rows of key, hash, document, start and number of runs."""
    ids, bases, parts = [], [], []
    for doc, text in zip(docs, texts):
        for at in range(0, len(text) - MATCH + 1, _PIECE):
            ids.append(doc)
            bases.append(at)
            parts.append(text[at : at + _PIECE + MATCH - 1])
    if not parts:
        return np.zeros(0, _ROW)
    sizes = np.array([len(p) for p in parts])
    begin = np.cumsum(sizes) - sizes
    grams = _gram_hashes(np.frombuffer(b"".join(parts), np.uint8))
    span, low, wide = MATCH - GRAM + 1, grams, 1
    while 2 * wide <= span:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    n = len(grams) - span + 1
    low = np.minimum(low[:n], low[span - wide : span - wide + n])
    runs = sizes - MATCH + 1
    at = np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())  # runs within one piece
    key, owner = low[at], np.repeat(np.arange(len(parts)), runs)
    first = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))))
    count = np.diff(np.append(first, len(key)))
    # A segment's hash is a polynomial in its grams, from running sums over the whole block.
    power = np.cumprod(np.full(len(grams), _ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * power)))
    start, owner = at[first], owner[first]
    back = np.cumprod(np.full(len(grams), _BACK))
    out = np.empty(len(first), _ROW)
    out["key"], out["doc"], out["runs"] = key[first], np.array(ids)[owner], count
    out["text"] = (sums[start + count + span - 1] - sums[start]) * back[start] + count.astype(np.uint64)
    out["start"] = start - begin[owner] + np.array(bases)[owner]
    return out


def settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare segments: those that stand in an earlier document of ``rows``; those whose
    key has other segments too; and those that still speak for ``rows`` elsewhere (of each
    key, all of the earliest document that has it)."""
    rows = rows[np.lexsort((rows["doc"], rows["text"], rows["key"]))]
    if not len(rows):
        return rows, rows, rows
    new_key = np.concatenate(([True], rows["key"][1:] != rows["key"][:-1]))
    new_text = new_key | np.concatenate(([True], rows["text"][1:] != rows["text"][:-1]))
    earliest = rows["doc"][np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
    repeated = rows["doc"] > earliest
    keys = np.cumsum(new_key) - 1
    contested = np.bincount(keys, new_text)[keys] > 1
    least = np.minimum.reduceat(rows["doc"], np.flatnonzero(new_key))[keys]
    return rows[repeated], rows[contested & ~repeated], rows[~repeated & (rows["doc"] == least)]


def merged_order(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of several byte strings in common order of their first ``depth`` symbols.

    Each shard is a text of numbers in which zeros end the pieces. Only shards are sorted;
    their transforms are then merged: starting from one shard after another, each pass
    deals the interleaving out by the symbols before the suffixes, which orders the suffixes
    by one more symbol. Returns the positions in the joined shards and, for each, whether
    its first ``depth`` symbols differ from those of the suffix before. Pieces that end
    within ``depth`` symbols are unlike any other.
    """
    offset, orders, before = 0, [], []
    for text in shards:
        ends = np.flatnonzero(text == 0)
        unlike = text.astype(np.int64) + len(ends)
        unlike[ends] = np.arange(len(ends))
        order = suffix_order(unlike)
        orders.append(order + offset)
        before.append(text[order - 1].astype(np.uint8 if text.max() < 256 else np.uint16))
        offset += len(text)
    before, orders = np.concatenate(before), np.concatenate(orders)
    small = np.uint8 if len(shards) < 256 else np.uint16
    shard = np.repeat(np.arange(len(shards), dtype=small), [len(s) for s in shards])
    changes = np.concatenate(([True], np.diff(np.sort(before)) != 0))  # first symbols, once in order
    ends = int((before == 0).sum())
    block, symbols = np.zeros(offset, dtype=np.int32), np.empty_like(before)
    for _ in range(depth):
        symbols[np.argsort(shard, kind="stable")] = before
        moved = np.argsort(symbols, kind="stable")
        shard, block = shard[moved], block[moved]
        shard[:ends] = np.sort(shard[:ends], kind="stable")
        differs = changes.copy()
        differs[1:] |= block[1:] != block[:-1]
        differs[: ends + 1] = True
        block = np.cumsum(differs, dtype=np.int32)
    out = np.empty_like(orders)
    out[np.argsort(shard, kind="stable")] = orders
    return out, differs


def may_repeat(docs: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Which pieces, each a segment's bytes, could share a run with another document's piece.

    All runs of a segment hold its gram of smallest hash, so equal runs agree on that gram and
    on 30 bytes around it, and thereby on at least one of six windows of 45 bytes.
    """
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces) + bytes(MATCH), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    at = np.arange(len(owner))
    grams = _gram_hashes(data)[: len(owner)]
    grams[at + GRAM > (begin + sizes)[owner]] = np.iinfo(np.uint64).max
    at = at[grams == np.minimum.reduceat(grams, begin)[owner]]
    step = 5
    around = _gram_hashes(data, MATCH - step)
    out = np.zeros(len(pieces), dtype=bool)
    for left in range(0, MATCH - GRAM, step):
        start, piece = at - left, owner[at]
        whole = (start >= begin[piece]) & (start + MATCH - step <= (begin + sizes)[piece])
        piece = piece[whole]
        text = around[start[whole]]
        order = np.argsort(text)
        text, piece = text[order], piece[order]
        if not len(text):
            continue
        new = np.concatenate(([True], text[1:] != text[:-1]))
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        several = np.minimum.reduceat(docs[piece], first) < np.maximum.reduceat(docs[piece], first)
        out[piece[several[group]]] = True
    return out


def repeated_runs(docs: np.ndarray, starts: np.ndarray, pieces: list[bytes], shard_bytes: int = 1 << 16) -> pd.DataFrame:
    """Runs of ``MATCH`` bytes in ``pieces`` (of document ``docs``, from byte ``starts``)
    that also stand in a piece of an earlier document: ``doc``, ``start`` and ``size``."""
    texts = [np.append(np.frombuffer(p, np.uint8).astype(np.uint16) + 1, 0) for p in pieces]
    cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // shard_bytes)) + 1
    shards = [np.concatenate(texts[a:b]).astype(np.uint16) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
    order, differs = merged_order(shards, MATCH)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)[order]
    doc, first = docs[owner], np.flatnonzero(differs)
    least = np.minimum.reduceat(doc, first)[np.cumsum(differs) - 1]
    hit = doc > least
    found = order[hit] - (np.cumsum(sizes) - sizes)[owner[hit]] + starts[owner[hit]]
    return _joined(doc[hit], found, found + MATCH)


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans of each document, those that touch or overlap joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return pd.DataFrame({"doc": doc, "start": start, "size": end})
    step = int(end.max()) + 1
    group = np.concatenate(([0], np.cumsum(doc[1:] != doc[:-1])))
    reach = np.maximum.accumulate(end + group * step)
    new = np.concatenate(([True], start[1:] + group[1:] * step > reach[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return pd.DataFrame({"doc": doc[first], "start": start[first], "size": reach[last] - group[last] * step - start[first]})


def _spans(rows: np.ndarray) -> pd.DataFrame:
    start = rows["start"].astype(np.int64)
    return _joined(rows["doc"], start, start + rows["runs"] + MATCH - 1).assign(key=0, edge=False)


def _edges(rows: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"doc": rows["doc"], "start": rows["start"].astype(np.int64), "size": rows["runs"].astype(np.int64) + MATCH - 1, "key": rows["key"].view(np.int64), "edge": True})


#: Numbers are never null here: pandas would hold a column with nulls as floats, which round.
_FOUND = "doc long, start long, size long, key long, edge boolean"


def _pack(rows: np.ndarray) -> bytes:
    """Rows column by column, which compresses better; the hashes keep 56 and 40 bits."""
    rows = rows[np.lexsort((rows["start"], rows["doc"]))]
    wide = lambda c, n: np.ascontiguousarray(rows[c]).view(np.uint8).reshape(-1, 8)[:, 8 - n :].tobytes()
    return wide("key", 7) + wide("text", 5) + rows["doc"].tobytes() + np.diff(rows["start"], prepend=np.uint32(0)).tobytes() + rows["runs"].astype("<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = len(data) // 28
    rows, at = np.empty(n, _ROW), 0
    for name, size in (("key", 7), ("text", 5)):
        full = np.zeros((n, 8), np.uint8)
        full[:, 8 - size :] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
        rows[name] = full.view("<u8").ravel()
        at += n * size
    rows["doc"] = np.frombuffer(data, "<i8", n, at)
    rows["start"] = np.cumsum(np.frombuffer(data, "<u4", n, at + 8 * n), dtype=np.uint32)
    rows["runs"] = np.frombuffer(data, "<u4", n, at + 12 * n)
    return rows


def _compared(texts: DataFrame, buckets: int) -> DataFrame:
    """Spans settled by comparing segments, and edges left to compare (``edge``), with their key.

    Tasks first compare the segments they read, and send on one document's per key, so no
    key fills a task however many documents share it.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cuts = np.flatnonzero(np.diff(np.cumsum(rows.text.str.len()) // (2 * _PIECE))) + 1
            parts = [rows.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
            found = np.concatenate([segments(p.doc.to_numpy(), list(p.text)) for p in parts])
            found["key"] &= ~np.uint64(0xFF)  # as much as is sent on
            found["text"] &= ~np.uint64(0xFFFFFF)
            repeated, contested, sent = settle(found)
            known = pd.concat([_spans(repeated), _edges(contested)])
            yield known.assign(bucket=known.doc % buckets, rows=None)
            bucket = (sent["key"] >> np.uint64(8)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packed = [(b, _pack(sent[order[ends[b] : ends[b + 1]]])) for b in range(buckets) if ends[b] < ends[b + 1]]
            yield pd.DataFrame(packed, columns=["bucket", "rows"]).assign(doc=0, start=0, size=0, key=0, edge=False)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, held = None, []

        def results() -> pd.DataFrame:
            repeated, contested, _ = settle(np.concatenate([_unpack(r) for r in held]))
            return pd.concat([_spans(repeated), _edges(contested)])

        for rows in batches:
            packed = rows["rows"].notna()
            yield rows.loc[~packed, ["doc", "start", "size", "key", "edge"]]
            for b, data in zip(rows.bucket[packed], rows["rows"][packed]):
                if b != bucket and held:
                    yield results()
                    held = []
                bucket = b
                held.append(data)
        if held:
            yield results()

    scanned = texts.mapInPandas(scan, f"{_FOUND}, bucket long, rows binary")
    return scanned.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInPandas(compare, _FOUND)


def _edge_spans(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """Spans of edges that also stand in an edge of an earlier document."""
    busy = edges.groupBy("key").count().filter(F.col("count") > BUSY_KEY).select("key", F.lit(True).alias("busy"))
    edges = edges.join(busy, "key", "left").hint("shuffle_hash")
    pieces = texts.join(edges, "doc").select("doc", "start", "key", "busy", F.expr("substring(text, int(start) + 1, int(size))").alias("piece"))
    buckets = -(-(edges.agg(F.sum("size")).first()[0] or 1) // BUCKET_EDGES)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc")
        rows = rows[may_repeat(rows.doc.to_numpy(), list(rows.piece))]
        if rows.empty:
            return pd.DataFrame({"doc": [], "start": [], "size": []}, dtype="int64")
        return repeated_runs(rows.doc.to_numpy(), rows.start.to_numpy(), list(rows.piece))

    calm = pieces.filter("busy IS NULL").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).drop("busy", "key")
    merged = calm.groupBy("bucket").applyInPandas(merge, "doc long, start long, size long")
    at = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - MATCH)).alias("at")
    runs = pieces.filter("busy").select("doc", "start", "piece", at).select("doc", (F.col("start") + F.col("at")).alias("start"), F.expr(f"substring(piece, at + 1, {MATCH})").alias("run"))
    least = runs.groupBy("run").agg(F.min("doc").alias("least"))
    return merged.unionAll(runs.join(least, "run").filter("doc > least").select("doc", "start", F.lit(MATCH).cast("long").alias("size")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes of each document that repeat an earlier one.

    Returns ``doc, start, size`` rows, which may overlap; together they cover exactly the
    bytes to remove. Ids are whole numbers; rows without one, null texts and texts shorter
    than ``MATCH`` bytes have no spans and remove nothing elsewhere. Rows repeated with one id
    count as one document.
    """
    ship_to_executors(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    texts = texts.filter(F.col("doc").isNotNull() & (F.octet_length("text") >= MATCH))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = saved(_compared(texts, max(1, -(-total // BUCKET_TEXT))), "segments")
    edges = found.filter("edge").drop("edge").distinct()
    return found.filter("NOT edge").drop("key", "edge").unionAll(_edge_spans(texts, edges))


def with_repeats_removed(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs that
    do not touch) and ``kept``, the remaining bytes. A null text counts as empty."""
    spans = repeated_spans(docs, id_col, text).select("doc", (F.shiftleft("start", 31) + F.col("size")).alias("span"))
    spans = spans.groupBy("doc").agg(F.collect_list("span").alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, packed in zip(texts, spans):
            if packed is None:
                out.append((0, 0, data))
                continue
            start, size = np.asarray(packed) >> 31, np.asarray(packed) & ((1 << 31) - 1)
            runs = _joined(np.zeros(len(start), np.int64), start, start + size)
            kept, at = [], 0
            for a, n in zip(runs.start.tolist(), runs["size"].tolist()):
                kept.append(data[at:a])
                at = a + n
            out.append((int(runs["size"].sum()), len(runs), b"".join(kept) + data[at:]))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(id_col), F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    joined = texts.join(spans.hint("shuffle_hash"), "doc", "left").withColumn("cut", cut("text", "spans"))
    return joined.select(id_col, F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what remains."""
    cut = with_repeats_removed(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
