"""Token ids against the tokenizers library, and back to the text."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import byte_pairs
from streamlens.llm.byte_pairs import VOCABULARY, BytePairs, decoder, with_token_ids


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


# Made-up texts: odd white space, endings, runs, scripts, an added token inside a text.
TEXTS = [
    "", " ", "a", "The cat's  hat, isn't\tit?\r\n\r\n  we'll see 'tis 123 4567", "aaaaaaaaaaaaaaa aaaa aa a", "abababababab" * 9,
    "word<|endoftext|> next<|endoftext|><|endoftext|>", "<|endoftext", "漢字かな交じり文 é é ﬁ 🙂🙂 ​ 　x y\x85z", "\x00\x1c\x1d\x1e\x1f\x7f x \x1c y",
    "x" * 5000, " " * 5000 + "end", "\n" * 300, "0123456789" * 50, "=" * 1000 + "-" * 999,
]


def test_ids_equal_the_library(content, monkeypatch):
    library, own = Tokenizer.from_str(content), BytePairs(content)
    rng = random.Random(2)
    pool = "aab  eé\n\t'srt1. <|>漢ßЖ"
    texts = TEXTS + ["".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(3000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == expected
    monkeypatch.setattr(byte_pairs, "_KNOWN_CHARS", 0)  # nothing is remembered
    assert [own.encode([t])[0].tolist() for t in texts[:200]] == expected[:200]
    assert [own.decode(ids) for ids in own.encode(texts)] == texts
    half = own.encode(["🙂"])[0][:1]
    assert own.decode(half) == library.decode(half.tolist(), skip_special_tokens=False)


def test_every_character_is_split_alike(content):
    library, own = Tokenizer.from_str(content), BytePairs(content)
    chars = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}1 {c}{c} b" for c in chars]
    expected = library.encode_batch(texts, add_special_tokens=False)
    different = [hex(ord(c)) for c, ids, e in zip(chars, own.encode(texts), expected) if ids.tolist() != e.ids]
    assert different == []


def test_columns(spark, content, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 1 << 10)
    monkeypatch.setattr(byte_pairs, "PIECE_CHARS", 1 << 8)
    long = "some words, and others  \n " * 1000
    rows = [(1, "two words", "x"), (2, None, None), (3, "", ""), (4, long, ""), (5, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(1)
    decode = decoder(spark, content)
    got = {r.doc_id: r for r in with_token_ids(docs, content).withColumn("back", decode("ids")).collect()}
    library = Tokenizer.from_str(content)
    for i, text, _ in rows:
        assert got[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].back == (text or "")
    assert with_token_ids(docs.limit(0), content).count() == 0
    assert docs.select(decode(F.lit(None).cast("array<int>")).alias("t")).distinct().collect()[0].t is None


def test_long_texts_are_cut_where_words_end(content, monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab' s\n\t1é", k=80)) for _ in range(300)]
    own = BytePairs(content)
    whole = [ids.tolist() for ids in own.encode(texts)]
    monkeypatch.setattr(byte_pairs, "PIECE_CHARS", 7)
    assert max(len(list(own.pieces(t))) for t in texts) > 5
    assert [ids.tolist() for ids in own.encode(texts)] == whole
