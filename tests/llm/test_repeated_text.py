"""Removal of repeated text against a table of every run of bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streamlens.llm import repeated_text
from streamlens.llm.repeated_text import MATCH, may_repeat, merged_order, with_repeats_removed


def plain_removal(docs: dict[int, str]) -> dict[int, tuple[int, int, bytes]]:
    least: dict[bytes, int] = {}
    out = {}
    for doc in sorted(docs):
        data = (docs[doc] or "").encode()
        hit = bytearray(len(data))
        for i in range(len(data) - MATCH + 1):
            if least.setdefault(data[i : i + MATCH], doc) < doc:
                hit[i : i + MATCH] = b"\1" * MATCH
        runs = len([r for r in bytes(hit).split(b"\0") if r])
        out[doc] = (sum(hit), runs, bytes(c for c, h in zip(data, hit) if not h))
    return out


def sample_docs() -> dict[int, str]:
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [some(n) for n in (49, 50, 51, 80, 200)]
    docs = {k: "".join(rng.choice([some(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(0, 8))) for k in range(60)}
    docs |= {70: docs[11], 71: None, 72: "", 73: "ab" * 200, 74: "ba" * 150, 75: "x" * 49, 76: "x" * 49, 77: "y" * 60 + "z", 78: "y" * 50}
    return docs


@pytest.mark.parametrize("busy", [20_000, 3])
def test_removal_matches_definition(spark, monkeypatch, busy):
    monkeypatch.setattr(repeated_text, "BUSY_KEY", busy)
    monkeypatch.setattr(repeated_text, "BUCKET_TEXT", 4096)
    docs = sample_docs()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, doc int").repartition(5)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in with_repeats_removed(df).collect()}
    assert got == plain_removal(docs)


def test_wide_ids_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_EDGES", 1024)
    monkeypatch.setattr(repeated_text, "BUCKET_TEXT", 4096)
    docs = {(1 << 60) + k: t for k, t in sample_docs().items()}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in with_repeats_removed(df).collect()}
    assert got == plain_removal(docs)


def test_odd_rows(spark):
    text = "the same sentence, long enough to be noticed when it is repeated"
    df = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_removed) for r in with_repeats_removed(df).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, len(text))]
    assert with_repeats_removed(df.limit(0)).count() == 0


def test_merged_order_equals_sorting():
    rng = np.random.default_rng(2)
    shards = [np.append(rng.integers(0, 3, n), 0) for n in (50, 1, 30, 7)]
    text = np.concatenate(shards)
    order, differs = merged_order(shards, 4)
    prefixes = []
    for i in order:
        part = text[i : i + 4].tolist()
        prefixes.append(part[: part.index(0)] + [0] if 0 in part else part)
    assert sorted(order.tolist()) == list(range(len(text))) and prefixes == sorted(prefixes)
    same = [a == b and 0 not in a for a, b in zip(prefixes, prefixes[1:])]
    assert (~differs[1:]).tolist() == same


def test_pieces_that_share_a_run_are_never_set_aside():
    # Made-up texts around shared passages at every offset; segments are cut as in a real run.
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n)).encode()
    shared = [some(n) for n in (30, 50, 52, 70)]
    texts = [some(rng.randint(0, 40)) + rng.choice(shared) + some(rng.randint(0, 40)) for _ in range(80)]
    texts = [t for t in texts if len(t) >= MATCH]
    rows = repeated_text.segments(np.arange(len(texts)), texts)
    pieces = [texts[r["doc"]][r["start"] : r["start"] + r["runs"] + MATCH - 1] for r in rows]
    kept = may_repeat(rows["doc"], pieces)
    runs = [{p[i : i + MATCH] for i in range(len(p) - MATCH + 1)} for p in pieces]
    partners = [any(runs[i] & runs[j] for j in range(len(pieces)) if rows["doc"][i] != rows["doc"][j]) for i in range(len(pieces))]
    assert all(k or not p for k, p in zip(kept, partners)) and any(partners) and not kept.all()
