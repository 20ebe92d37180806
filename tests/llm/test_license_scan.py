"""Licence notices whole, in part, altered and scrambled; names against a plain search."""

from __future__ import annotations

import re

from streamlens.llm.license_scan import license_report, license_spans, with_licenses
from streamlens.llm.license_texts import BSD, GPL, ISC, MIT, NAMES, NOTICES
from table_checks import tables_dir

ODD = tables_dir("odd")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r.labels or "" for r in with_licenses(docs).collect()}


def test_every_notice_gets_its_own_label(spark):
    got = labels(spark, [text for _, text in NOTICES])
    assert got == {i: label for i, (label, _) in enumerate(NOTICES)}


def test_parts_and_altered_notices(spark):
    body = MIT[MIT.index("THE SOFTWARE IS") :]
    conditions = BSD[BSD.index("1. Redist") : BSD.index("3. Neither")]
    altered = " ".join(w for i, w in enumerate(ISC.split()) if i % 20 != 7)
    backwards = " ".join(reversed(MIT.split()))
    pairs = MIT.split()
    swapped = " ".join(w for i in range(len(pairs) - 2, -1, -2) for w in pairs[i : i + 2])
    fours = " ".join(" ".join(pairs[i : i + 4]) for i in range(len(pairs) - 4, -1, -4))
    far = " filler".join([""] * 40).join([MIT[:60], MIT[60:110]])
    got = labels(spark, [body, conditions, altered, backwards, swapped, fours, far, "x " * 5000 + GPL + " y" * 5000, (MIT + "\n") * 300])
    assert got == {0: "mit", 1: "bsd", 2: "isc", 3: "", 4: "", 5: "", 6: "", 7: "gpl", 8: "mit"}


def test_exact_phrases(spark):
    lines = [
        "Licensed under CC BY-NC 4.0.", "cc by 4", "Creative Commons Attribution-ShareAlike 3.0 Unported", "# SPDX-License-Identifier: MIT",
        "CC BY-NC 9.0", "the MIT License", "license MIT", "MIT", "",
    ]
    assert labels(spark, lines) == {0: "cc-by-nc", 1: "", 2: "cc-by-sa", 3: "mit", 4: "", 5: "mit", 6: "", 7: "", 8: ""}


def test_spans_of_repeated_and_own_notices(spark):
    own = "These recipes may be cooked by anyone who sends a plate of the result to each of their neighbours before the evening"
    docs = spark.createDataFrame([(1, f"Note. {own}! {own}?"), (2, None)], "doc_id int, text string")
    size = len(words(own))
    spans = sorted((r["label"], r["first"], r["last"], r["share"]) for r in license_spans(docs, notices=[("recipes", own)]).collect())
    assert spans == [("recipes", 1, size, 1.0), ("recipes", size + 1, 2 * size, 1.0)]


def test_names_against_a_plain_search(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{ODD}/documents.parquet").collect()}
    got = license_report(spark, ODD).collect()
    assert len(got) == len(texts)
    for r in got:
        own = words(texts[r.doc_id])
        places = [(i, label) for name, label in NAMES.items() for i in range(len(own)) if own[i : i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        base = {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r["labels"].split(",")) and 0 <= r.score <= 1
    assert any("cc-by-nc" in r["labels"] for r in got)
