"""Phrase search against a plain scan of every window."""

from __future__ import annotations

import random
import re

import numpy as np

from streamlens.llm.phrase_search import PhraseIndex, phrase_hits, with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    here, hit, found = words(text), set(), set()
    for item, phrase in items:
        there = words(phrase)
        for i in range(max(1, len(there) - window + 1) if there else 0):
            part = there[i : i + window]
            for k in range(len(here) - len(part) + 1):
                if here[k : k + len(part)] == part:
                    hit.update(range(k, k + len(part)))
                    found.update([str(item)] if item is not None else [])
    return len(here), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for _ in range(20):
        text = rng.integers(0, 4, 200)
        text[-1] = 0
        index = PhraseIndex(text, 3)
        phrases = rng.integers(1, 4, (30, 3))
        low, high = index.rows(phrases)
        for phrase, a, b in zip(phrases, low, high):
            expected = [i for i in range(len(text) - 2) if (text[i : i + 3] == phrase).all()]
            assert sorted(index.positions(np.arange(a, b)).tolist()) == expected


def test_hits_match_a_plain_scan(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "éf", "g7", "h", "i"]) for _ in range(n))
    items = [(k, some(rng.randint(5, 9))) for k in range(12)] + [(20, "h i"), (21, None), (22, "..."), (None, "zz top"), (3, some(6))]
    docs = [(k, some(rng.randint(0, 60))) for k in range(40)] + [(50, None), (51, ""), (52, "H-I, zz TOP"), (None, "h i"), (52, "h i")]
    docs += [(60, some(3000))]
    items_df = spark.createDataFrame(items, "item_id long, text string")
    docs_df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int")
    got = with_contamination(phrase_hits(docs_df, items_df, window=5)).collect()
    key = lambda r: str(r)
    expected = [(i, *plain_hits(t, items, 5)) for i, t in docs]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)
    assert phrase_hits(docs_df, items_df.limit(0)).filter("size(items) > 0").count() == 0
    assert phrase_hits(docs_df.limit(0), items_df).count() == 0


def test_many_items_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr("streamlens.llm.phrase_search.PART_WORDS", 4)
    items = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, "c d")], "item_id long, text string")
    row = phrase_hits(spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string"), items).first()
    assert (row["items"], [tuple(s) for s in row.spans]) == (["1", "2", "3"], [(0, 6)])
