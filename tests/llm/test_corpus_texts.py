"""Licences, token counts, toxicity and mixing. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import regex
from pyspark.sql import functions as F

from streamlens.llm import section_tokens
from streamlens.llm.license_scan import license_spans, with_licenses
from streamlens.llm.mixing import learn_topics, rake, with_sampling, with_terms
from streamlens.llm.section_tokens import VOCABULARY, count_section_tokens, encode_text, load_tokenizer
from streamlens.llm.toxicity import text_scorer, train_toxicity_model


def test_licences(spark):
    notice = "Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software"
    rows = [(1, "The MIT-License, or MIT license: Apache License"), (2, "mit the license"), (3, notice), (4, None), (5, ""), (6, "GNU general public LICENSE"), (7, "ÄMIT license")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in with_licenses(docs).collect()}
    assert got == {
        1: (8, 3, 1, 6, "apache,mit", "apache,mit"), 2: (3, None, None, None, None, None), 3: (17, 0, None, None, "", "mit"),
        4: (0, None, None, None, None, None), 5: (0, None, None, None, None, None), 6: (4, 1, 1, 1, "gpl", "gpl"), 7: (2, None, None, None, None, None),
    }
    span = license_spans(docs).filter("doc_id = 3").first()
    assert (span["first"], span["last"]) == (0, 16) and 0.8 < span.share < 1
    assert with_licenses(docs.limit(0)).count() == 0


def test_section_tokens_add_up(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()
    texts = [(1, "One line\n\n  two, très 漢字 lines\nend\n"), (2, ""), (3, None), (4, "\n\n\n"), (5, "word " * 5000), (5, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, section int")
    rows = count_section_tokens(docs, ranks).collect()
    tokenizer, _ = load_tokenizer(ranks)
    for doc in (1, 2, 4, 5):
        own = [r for r in rows if r.doc_id == doc]
        same = [t for i, t in texts if i == doc]
        assert sum(r.n_tokens for r in own) == sum(len(tokenizer.encode_ordinary(t)) for t in same)
        assert sum(r.n_chars for r in own) == sum(map(len, same))
        assert len(own) == sum(t.count("\n") + 1 for t in same)
    assert not [r for r in rows if r.doc_id == 3]


def test_tokens_of_very_long_runs(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        tokenizer, sizes = load_tokenizer(f.read())
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", " \t" * 500_000 + "end", "a" * 1_000_000):
        assert sizes[encode_text(tokenizer, text)].sum() == len(text)
    monkeypatch.setattr(section_tokens, "_LONG_SPACE", regex.compile(r"\s{3,}+"))
    rng = random.Random(7)
    for _ in range(500):
        text = "".join(rng.choices(["a", " ", "   ", "\n\n", "\n", "x1", "é", "\t"], k=30))
        assert encode_text(tokenizer, text) == tokenizer.encode_ordinary(text)


def test_tokens_belong_to_the_line_that_holds_most_of_them(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()
    tokenizer, _ = load_tokenizer(ranks)
    rng = random.Random(3)
    texts = {i: "".join(rng.choices(["one", " ", "\n", "\n\n", "  two", "é", "漢字\n", ".\n"], k=25)) for i in range(60)}
    got: dict[int, dict[int, int]] = {}
    for r in count_section_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ranks).collect():
        got.setdefault(r.doc_id, {})[r.section] = r.n_tokens
    for i, text in texts.items():
        line_of = [n for n, line in enumerate(text.split("\n")) for _ in range(len(line.encode()) + 1)][:-1]
        expected, at = dict.fromkeys(range(text.count("\n") + 1), 0), 0
        for token in tokenizer.encode_ordinary(text):
            size = len(tokenizer.decode_single_token_bytes(token))
            held = line_of[at : at + size]
            expected[max(sorted(set(held)), key=lambda n: (held.count(n), -n)) if 2 * held.count(held[0]) != size else held[0]] += 1
            at += size
        assert {k: v for k, v in got[i].items() if v} == {k: v for k, v in expected.items() if v}


def test_toxicity_reaches_unseen_spellings(spark):
    rng = random.Random(6)
    plain = ["stone", "river", "cloud", "window", "paper", "garden", "letter", "morning", "bridge", "candle"]
    bad = ["grumblefink", "snortwaddle"]
    say = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, say(plain, 40) + (" " + say(bad, 2) + " " + say(plain, 10) if i % 4 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (1, None), (999, 1)], "doc_id long, toxic int")
    score = text_scorer(spark, train_toxicity_model(docs, labels))
    new = [(1, say(plain, 60) + " grumblefinks"), (2, say(plain, 60)), (3, ""), (4, None), (5, say(plain, 30) + " snortwadle")]
    got = {r.doc_id: r.score for r in spark.createDataFrame(new, "doc_id long, text string").select("doc_id", score("text").alias("score")).collect()}
    assert got[1] > 0.5 > got[2] and got[5] > 0.5 > got[3] and got[4] == got[3]
    nothing = text_scorer(spark, train_toxicity_model(docs, labels.limit(0)))
    assert docs.limit(3).select(nothing("text").alias("s")).distinct().collect()[0].s == 0.5


def test_raking_meets_all_targets(spark):
    rng = random.Random(8)
    cells = [(f"s{a}", b, c, rng.randint(1, 10_000)) for a in range(6) for b in ("de", "en") for c in range(3)]
    wanted = {"source": {f"s{a}": (a + 1) / 21 for a in range(6)}, "lang": {"de": 0.5, "en": 0.5}, "topic": {0: 0.2, 1: 0.3, 2: 0.5}}
    got = rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"), wanted)
    for column, shares in wanted.items():
        have = dict(got.groupBy(column).agg(F.sum(F.col("tokens") * F.col("weight"))).collect())
        assert have == pytest.approx(shares, rel=1e-3)


def test_topics_come_from_all_texts(spark):
    # Words of three made-up subjects; every text also has a word of its own.
    words = [[f"{subject}{i}" for i in range(12)] for subject in ("sea", "law", "art")]
    docs = spark.createDataFrame([(" ".join([*words[i % 3], f"own{i}"]),) for i in range(9000)], "text string")
    centres = learn_topics(with_terms(docs, "text"), topics=3).centres
    # 9,000 different words fall into nearly all of the 1,024 bins, those of fewer texts do not.
    assert len(centres) == 3 and (centres.sum(0) > 0).mean() > 0.995


def test_sample_meets_the_targets(spark):
    size = {"hot": 900, "small": 60, "tiny": 40}
    rows = [(i, f"alpha beta gamma delta {i % 7}", source, "en" if i % 9 else "de") for source, n in size.items() for i in range(n)]
    out = with_sampling(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    for column in ("source", "lang", "topic"):
        got = {r[0]: (r.tokens, r.kept) for r in out.groupBy(column).agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")).collect()}
        roots, kept = sum(n**0.5 for n, _ in got.values()), sum(k for _, k in got.values())
        assert {c: k / kept for c, (_, k) in got.items()} == pytest.approx({c: n**0.5 / roots for c, (n, _) in got.items()}, rel=0.01)


def test_small_groups_are_repeated_to_reach_their_share(spark):
    rows = [(i, f"alpha beta gamma delta {i % 7}", "hot" if i < 1990 else "tiny", "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    out = with_sampling(docs, {"source": {"hot": 0.6, "tiny": 0.4}}, size=0.5)
    got = {r.source: r for r in out.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("rate")).alias("expected"), F.sum(F.col("tokens") * F.col("copies")).alias("taken"), F.min("copies").alias("least")
    ).collect()}
    whole = 0.5 * 5 * 2000
    assert [got["hot"].expected, got["tiny"].expected] == pytest.approx([0.6 * whole, 0.4 * whole], rel=0.01)
    assert [got["hot"].taken, got["tiny"].taken] == pytest.approx([0.6 * whole, 0.4 * whole], rel=0.1)
    assert got["tiny"].least > 1 and "text" not in with_sampling(docs, keep_text=False).columns


def test_sampling_odd_rows(spark):
    rows = [(i, f"alpha beta gamma {i} " * 5, "big" if i % 4 else "small", "en") for i in range(400)] + [(None, None, None, None), (1, "", "big", "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, lang string, weight int")
    out = with_sampling(docs).cache()
    assert out.count() == len(rows)
    kept = {r.source: r.share for r in out.dropna().groupBy("source").agg(F.avg(F.col("sampled").cast("int")).alias("share")).collect()}
    assert kept["small"] > kept["big"] > 0
    assert with_sampling(docs.limit(0)).count() == 0
