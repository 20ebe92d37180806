"""Fingerprints and groups of near copies against direct definitions."""

from __future__ import annotations

import random

import xxhash

from streamlens.llm.components import component_labels
from streamlens.llm.fingerprints import _ball, _segments, fingerprint_links, near_copy_groups, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(b"\t\n\x0b\x0c\r", " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "One", "a b c", "a b c d", "Ä b c d e\rf", "x " * 500]
    texts += [" ".join(rng.choice(["red", "Blue", "green", "ÖL", "x1"]) for _ in range(n)) for n in (5, 17, 300)]
    for text in texts:
        assert text_fingerprint(text.encode() if text is not None else None) == plain_fingerprint(text)


def test_every_close_pair_shares_a_segment_ball():
    rng = random.Random(1)
    for distance in range(7):
        for segments in (1, 2, 3, 4, 5):
            parts = _segments(segments, distance)
            for _ in range(50):
                flips = rng.sample(range(64), distance)
                assert any(sum(s <= f < s + w for f in flips) <= r for s, w, r in parts)
    assert len(_ball(5, 2)) == 1 + 5 + 10


def test_links_are_complete(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert expected and {tuple(r) for r in links.collect()} == expected


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)]
    links = spark.createDataFrame([*chain, (50, 40), (40, 50), (60, 60), (None, 3), (70, 71), (72, 70)], "a long, b long")
    found = {r.node: r.component for r in component_labels(links).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 50: 40, 70: 70, 71: 70, 72: 70}
    assert component_labels(links.limit(0)).count() == 0


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text + " more"), (9, text.upper()), (9, text.upper()), (None, text), (7, None), (8, ""), (1, "something else entirely, in fact")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = sorted(((r.doc_id or 0), r.component_id) for r in near_copy_groups(docs).collect())
    assert found == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3), (9, 3)]
    assert near_copy_groups(docs.limit(0)).count() == 0
