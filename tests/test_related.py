"""Related tags and following words against their SQL and a plain count."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from streamlens.operators.related import most_related
from streamlens.plans import tags, words
from table_checks import assert_same_rows, duck, tables_dir

ODD = tables_dir("odd")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_related_tags(spark, scratch, scale):
    expected = duck(tables_dir(scale), tags.RELATED_TAGS_SQL)
    assert len(expected) > 100
    assert_same_rows(tags.related_tags(spark, tables_dir(scale), f"{scratch}/out"), expected)


def test_next_words(spark, scratch):
    assert_same_rows(words.next_words(spark, ODD, f"{scratch}/out"), duck(ODD, words.NEXT_WORDS_SQL))


@pytest.mark.parametrize("short", [0, 3, 6])
def test_most_related_against_a_plain_count(spark, short):
    rng = random.Random(3)
    names = [f"m{i:02}" for i in range(30)]
    sets = [sorted({rng.choice(names[: rng.choice([4, 12, 30])]) for _ in range(rng.choice([1, 2, 3, 4, 15]))}) for _ in range(250)] + [[], ["alone"]]
    holds = {m: {i for i, s in enumerate(sets) if m in s} for m in [*names, "alone"]}
    best = {}
    for a, b in permutations(holds, 2):
        if both := len(holds[a] & holds[b]):
            best.setdefault(a, []).append((-both / len(holds[a] | holds[b]), b, both))
    expected = {(a, rank, b, both, -s) for a, found in best.items() for rank, (s, b, both) in enumerate(sorted(found)[:5], 1)}
    df = spark.createDataFrame([(s,) for s in sets] + [(None,)], "tags array<string>")
    got = most_related(df, "tags", "tag", short=short)
    assert {tuple(r) for r in got.collect()} == expected
    assert most_related(df.limit(0), "tags", "tag").count() == 0


def test_pairs_are_shuffled_once_and_as_numbers(spark):
    # Made-up sets for the test: short and long ones, repeated ones, an empty and a missing one.
    sets = [["a", "b"], ["a", "b"], ["b", "c", "d"], list("abcdefgh"), list("efgh"), [], None]
    got = most_related(spark.createDataFrame([(s,) for s in sets], "tags array<string>"), "tags", "tag", k=1, short=3)
    plan = got._jdf.queryExecution().optimizedPlan()
    sums = [line for line in plan.toString().splitlines() if "Aggregate [a#" in line]
    assert len(sums) == 1 and "sum(together" in sums[0]
    assert re.search(r"Aggregate \[a#\d+L, b#\d+L\]", sums[0])
    assert {(r.tag, r.related, r.together) for r in got.collect()} == {
        ("a", "b", 3), ("b", "a", 3), ("c", "d", 2), ("d", "c", 2), ("e", "f", 2), ("f", "e", 2), ("g", "e", 2), ("h", "e", 2)
    }
