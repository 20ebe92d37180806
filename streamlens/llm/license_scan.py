"""Finding licence names and notices in texts by voting on alignment diagonals.

Every run of ``GRAM`` words of a text is hashed and joined to the places where known phrases
and notices have the same run. Matches of one template that lie on one diagonal (text place
minus template place) support one alignment. Votes are counted per diagonal, and neighbouring
diagonals are merged so that inserted or missing words do not split a notice. Each span is then
verified: its matches must stand in the template's order, close together, and cover most of it.
All of it is DataFrame work.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .license_texts import NAMES, NOTICES, exact_phrases

#: Words of a run by which notices are found; names are shorter and found by ``NAME_GRAM``.
GRAM = 4
NAME_GRAM = 2
#: Neighbouring diagonals of one notice lie at most this far apart.
DRIFT = 3
#: Matching runs of one span start at most this many words apart.
GAP = 12
#: A span needs this many matching words, and they must make up this share of it.
NOTICE_WORDS = 16
NOTICE_SHARE = 0.6
#: Licences share some wording, so this many of a span's runs must be of one licence only.
OWN_RUNS = 4


def words_of(text: Column) -> Column:
    """A text's words: runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """The run of up to ``GRAM`` words from each word but the last; those at the end are shorter."""
    run = lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(GRAM)])
    return F.when(F.size(words) >= NAME_GRAM, F.transform(F.sequence(F.lit(0), F.size(words) - NAME_GRAM), run))


def _templates(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per full word run of each exact phrase and notice, about two thousand with the
    given texts. The template numbers below ``len(NAMES)`` are left to the names."""
    texts = [(label, text, True) for label, text in exact_phrases()] + [(label, text, False) for label, text in notices]
    rows = json.dumps([{"template": k, "label": label, "text": text, "exact": exact} for k, (label, text, exact) in enumerate(texts, len(NAMES))])
    table = spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<template int, label string, text string, exact boolean>>")))
    table = table.withColumn("words", words_of(F.col("text"))).withColumn("size", F.size("words"))
    table = table.select("template", "label", "exact", "size", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
    table = table.filter(F.col("place") <= F.col("size") - GRAM)
    labels = table.groupBy("run").agg((F.count_distinct("label") == 1).alias("own"))
    return table.join(labels, "run").withColumn("hash", F.xxhash64("run"))


def _name_places() -> tuple[list[str], Column]:
    """The word pairs that names consist of, and their places as an array of votes."""
    votes, pairs = [], []
    for k, (name, label) in enumerate(NAMES.items()):
        words = name.split()
        for i in range(len(words) - NAME_GRAM + 1):
            pairs.append(" ".join(words[i : i + NAME_GRAM]))
            fields = {"pair": pairs[-1], "template": k, "label": label, "exact": True, "size": len(words), "place": i, "own": True}
            votes.append(F.struct(*[F.lit(v).alias(c) for c, v in fields.items()]))
    return pairs, F.array(*votes)


def license_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text", notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Places in ``docs`` where a licence is named or a licence notice, or part of one, stands.

    ``notices`` are pairs of a label and a text, such as whole licences of one's own. Returns
    one row per place: the id, ``label``, ``is_name`` (one of ``NAMES``), the ``first`` and
    ``last`` word of the place (from 0), and ``share``, the share of its words that match.
    Names and other exact phrases need all their runs on one diagonal. A stretch of a notice
    needs ``NOTICE_WORDS`` matching words that make up ``NOTICE_SHARE`` of it, in order, with no
    gap of ``GAP`` words, and not all found in other licences too. Texts that are null, empty or without words have no places; rows that share an
    id are taken as one document holding both texts' matches.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text)).alias("words"))
    runs = words.select("id", F.posexplode(_runs(F.col("words"))).alias("at", "text_run")).withColumn("text_hash", F.xxhash64("text_run"))
    pairs, name_places = _name_places()
    pair = F.substring_index("text_run", " ", NAME_GRAM)
    same = (F.col("text_hash") == F.col("hash")) & (F.col("text_run") == F.col("run"))
    found = runs.join(F.broadcast(_templates(docs.sparkSession, notices)), same, "left").filter(F.col("template").isNotNull() | pair.isin(pairs))
    fields = ["template", "label", "exact", "size", "place", "own"]
    named = F.transform(F.filter(name_places, lambda v: v["pair"] == pair), lambda v: F.struct(*[v[c].alias(c) for c in fields]))
    noticed = F.filter(F.array(F.struct(*fields)), lambda v: v["template"].isNotNull())
    votes = found.select("id", "at", F.inline(F.concat(named, noticed)))

    # Votes are counted per diagonal first. A diagonal holds each place of its template once.
    kind = ["id", "template", "label", "exact", "size"]
    diagonals = votes.groupBy(*kind, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set(F.struct("place", "own")).alias("places"))
    beside = Window.partitionBy("id", "template").orderBy("diagonal")
    near = ~F.col("exact") & (F.col("diagonal") - F.lag("diagonal").over(beside) <= DRIFT)
    merged = diagonals.withColumn("apart", F.when(near, 0).otherwise(1)).withColumn("group", F.sum("apart").over(beside))

    # Within merged diagonals, a match that goes back in the template or comes late starts a new span.
    matches = merged.select(*kind, "group", "diagonal", F.inline("places")).withColumn("at", F.col("diagonal") + F.col("place"))
    inside = Window.partitionBy("id", "template", "group").orderBy("at", "place")
    matches = matches.withColumns({"step": F.col("at") - F.lag("at").over(inside), "moved": F.col("place") - F.lag("place").over(inside)})
    matches = matches.withColumn("follows", F.coalesce(F.col("step").between(1, GAP) & F.col("moved").between(1, GAP), F.lit(False)))
    matches = matches.withColumn("span", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(inside))
    is_name = F.col("template") < len(NAMES)
    gram = F.when(is_name, NAME_GRAM).otherwise(GRAM)
    new_words = F.when(F.col("follows"), F.least("step", "moved", gram)).otherwise(gram)
    reach = lambda c: F.max(c) - F.min(c)
    spans = matches.groupBy(*kind, "group", "span").agg(
        F.count_if("own").alias("own"), F.sum(new_words).alias("matching"), F.greatest(reach("at"), reach("place")).alias("reach"),
        F.count(F.lit(1)).alias("runs"), F.min("at").alias("first"), F.max("at").alias("final"),
    ).withColumn("share", F.col("matching") / (F.col("reach") + gram))
    stretch = (F.col("own") >= OWN_RUNS) & (F.col("matching") >= NOTICE_WORDS) & (F.col("share") >= NOTICE_SHARE)
    spans = spans.filter(F.when(F.col("exact"), F.col("runs") == F.col("size") - gram + 1).otherwise(stretch))
    return spans.select(F.col("id").alias(id_col), "label", is_name.alias("is_name"), "first", (F.col("final") + gram - 1).alias("last"), "share")


def with_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, how often licences are named (``n_base``),
    the first words of the first and last such place, the labels of names alone and of all
    places together (sorted, comma-joined), and ``score``, the best share found."""
    spans = license_spans(docs, id_col, text)
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy(id_col).agg(
        F.count_if("is_name").alias("n_base"), F.min(F.when(F.col("is_name"), F.col("first"))).alias("first_word"), F.max(F.when(F.col("is_name"), F.col("first"))).alias("last_word"),
        listed(F.collect_set(F.when(F.col("is_name"), F.col("label")))).alias("base_labels"), listed(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    sizes = docs.select(id_col, F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    return sizes.join(found, id_col, "left")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or noticed in every document."""
    found = with_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
