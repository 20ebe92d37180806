"""Feature counts, weights and draws against direct computations. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from streamlens.llm import resampling
from streamlens.llm.resampling import resample, text_features

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def _features(text, longest):
    words = _words(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _texts(n, seed=1):
    rng = random.Random(seed)
    lines = ["", "one", "Two words", "three more words", "ÄÖ-x 9", " . ", "a b c d e f"]
    return ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(n)] + [None, "", "\n\n"]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_features_by_line_equal_those_of_whole_texts(longest, monkeypatch):
    monkeypatch.setattr(resampling, "_LINE_BYTES", 5)
    texts = _texts(200)
    found = text_features([t if t is None else t.encode() for t in texts], longest, 97)
    direct = [[h % 97 for h in _features(t, longest)] for t in texts]
    assert found.totals(97).tolist() == [sum(b.count(i) for b in direct) for i in range(97)]
    values = [(i * 31) % 17 - 8 for i in range(97)]
    assert found.by_text(resampling.np.array(values)).tolist() == [sum(values[i] for i in b) for b in direct]
    assert found.words().tolist() == [len(_words(t)) for t in texts]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw(spark, longest):
    docs, target = list(enumerate(_texts(400, 2))), _texts(30, 3)
    docs += [(1000 + i, docs[5][1]) for i in range(50)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, weight string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resample(df, wanted, least_words=5, longest=longest, buckets=50).collect()}
    s, t = [0] * 50, [0] * 50
    for counts, texts in ((s, [d for _, d in docs]), (t, target)):
        for text in texts:
            for h in _features(text, longest):
                counts[h % 50] += 1
    gain = [math.floor(1000 * math.log((t[i] + 1) * (sum(s) + 50) / ((s[i] + 1) * (sum(t) + 50)))) for i in range(50)]
    exact = {}
    for i, text in docs:
        hashes = _features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x % 50] for x in hashes)
        exact[i] = [len(hashes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i, text in docs if len(_words(text)) >= 5), key=lambda i: (-exact[i][2], i))
    for place, i in enumerate(fit[: len(fit) * 10 // 100], 1):
        exact[i][3] = place
    assert got == {i: tuple(v) for i, v in exact.items()}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (1, None), (2, "word " * 30)], "doc_id long, text string")
    assert resample(empty, some).count() == 0
    assert resample(some, empty, percent=100).filter("rank IS NOT NULL").count() == 3
