"""Sampling a corpus to target shares of sources, languages and topics.

Documents carry tokens. Iterative proportional fitting (raking) finds a factor for every
source, language and topic, such that the weighted tokens meet all three sets of target
shares at once while staying as close as possible to the corpus as it is. A document is then
kept with a probability in proportion to the product of its factors.
"""

from __future__ import annotations

import warnings
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from .storage import saved
from .words import word_blocks

TOPICS = 8
#: Default targets are the corpus's own shares raised to this power: below one, large
#: sources, languages and topics give way to small ones.
FLATTEN = 0.5

_TERMS = 1 << 10
_COUNT = np.dtype([("bin", "<u2"), ("n", "<u4")])
_PASSES = 15
#: Values of directions are added up as multiples of one part in this many.
_UNIT = 1 << 20
_ROUNDS = 25
_EXACT = 1e-4


def _terms(data: bytes | None) -> tuple[int, bytes]:
    """How many words a text has, and how often words fall into each of ``_TERMS`` bins, as
    ``_COUNT`` records of the bins in use."""
    n, counts = 0, np.zeros(_TERMS, dtype=np.int64)
    for words in word_blocks(data, spaced=True):
        bins = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _TERMS
        counts += np.bincount(bins, minlength=_TERMS)
        n += len(words)
    used = np.flatnonzero(counts)
    records = np.empty(len(used), _COUNT)
    records["bin"], records["n"] = used, counts[used]
    return n, records.tobytes()


def _pieces(terms: list[bytes]) -> list[list[bytes]]:
    """``terms`` in pieces small enough to work on in little memory."""
    return [terms[i : i + 500] for i in range(0, len(terms), 500)]


def _directions(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' damped counts, scaled to length one: text, bin and value of each entry."""
    records = np.frombuffer(b"".join(terms), _COUNT)
    owner = np.repeat(np.arange(len(terms)), [len(t) // _COUNT.itemsize for t in terms])
    damped = np.log1p(records["n"].astype(np.float64))
    norms = np.sqrt(np.bincount(owner, damped * damped, len(terms)))
    return owner, records["bin"].astype(np.int64), damped / norms[owner]


@dataclass
class Topics:
    """Centres of groups of documents that use similar words."""

    centres: np.ndarray

    def of(self, owner: np.ndarray, bins: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
        """The topic of each of ``texts`` texts, given their ``_directions``."""
        if not len(self.centres):
            return np.zeros(texts, np.int64)
        return np.stack([np.bincount(owner, values * c[bins], texts) for c in self.centres]).argmax(0)


def _first_centres(terms: DataFrame, topics: int) -> np.ndarray:
    """Directions of ``topics`` different texts, picked by hash."""
    hashed = terms.select(F.xxhash64("_terms").alias("pick")).distinct().orderBy("pick").limit(topics)
    rows = terms.withColumn("pick", F.xxhash64("_terms")).join(F.broadcast(hashed), "pick").dropDuplicates(["pick"]).orderBy("pick").collect()
    centres = np.zeros((len(rows), _TERMS))
    owner, bins, values = _directions([bytes(r["_terms"]) for r in rows])
    centres[owner, bins] = values
    return centres


def learn_topics(terms: DataFrame, topics: int = TOPICS) -> Topics:
    """Group all texts by the words they use (spherical k-means), given their ``_terms``.

    Every pass reads all texts. Tasks assign topics and add up one vector per topic; only the
    sums of these come back. They are sums of integers, so their order does not matter. Fewer
    different texts give fewer topics.
    """
    terms = terms.select("_terms").filter(F.length("_terms") > 0)
    centres = _first_centres(terms, topics)
    for _ in range(_PASSES if len(centres) > 1 else 0):
        now = Topics(centres)

        def add_up(batches, now=now):
            sums = np.zeros(len(now.centres) * _TERMS)
            for batch in batches:
                for piece in _pieces(batch.column(0).to_pylist()):
                    owner, bins, values = _directions(piece)
                    topic = now.of(owner, bins, values, len(piece))
                    sums += np.bincount(topic[owner] * _TERMS + bins, np.rint(values * _UNIT), len(sums))
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at].astype(np.int64))], ["at", "part"])

        sums = np.zeros(centres.size)
        for row in terms.mapInArrow(add_up, "at long, part long").groupBy("at").agg(F.sum("part").alias("whole")).collect():
            sums[row["at"]] = row.whole
        sums = sums.reshape(centres.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(norms > 0, sums / np.maximum(norms, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return Topics(centres)


def with_terms(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``tokens``, a text's number of words, and ``_terms``, its counts by bin."""
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf("tokens long, terms binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_terms(t) for t in texts], columns=["tokens", "terms"])

    return docs.withColumn("_m", count(F.col(text).cast("binary"))).withColumns({"tokens": F.col("_m.tokens"), "_terms": F.col("_m.terms")}).drop("_m")


def topic_of(spark: SparkSession, topics: Topics) -> Column:
    """The topic of a text, given its ``_terms``.

    Spark is told not to evaluate it more than once per row, as it otherwise does for filters
    on joined columns.
    """
    shared = spark.sparkContext.broadcast(topics)

    @F.pandas_udf("int")
    def topic(column: pd.Series) -> pd.Series:
        found = [shared.value.of(*_directions(piece), len(piece)) for piece in _pieces(column.to_list())]
        return pd.Series(np.concatenate(found) if found else [], dtype="int32")

    return topic.asNondeterministic()("_terms")


def _table(spark: SparkSession, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A few rows as a table, made without Python workers."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])))


def _targets(cells: DataFrame, column: str, given: dict | None) -> DataFrame:
    """``column`` and the share of all tokens it should get."""
    totals = cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    if given is not None:
        table = cells.sparkSession.createDataFrame(list(given.items()) or [(None, 0.0)], f"{column} {cells.schema[column].dataType.simpleString()}, wanted double")
        totals = totals.join(table, column).select(column, "wanted")
    else:
        totals = totals.select(column, F.pow("tokens", F.lit(FLATTEN)).alias("wanted"))
    whole = totals.agg(F.sum("wanted")).first()[0] or 1.0
    return totals.select(column, (F.col("wanted") / whole).alias("target"))


def rake(cells: DataFrame, targets: dict[str, dict] | None = None) -> DataFrame:
    """Weights that give every source, language and topic its target share of tokens.

    ``cells`` has ``source``, ``lang``, ``topic`` and ``tokens``; ``targets`` may give shares for
    some of the three columns (values it leaves out get nothing), the others are flattened
    shares of the corpus. Returns ``cells`` with ``weight``. There may be any number of
    sources: their factors are found by Spark, while the far fewer pairs of language and
    topic are fitted between its passes. Where targets contradict each other (a language that
    only an unwanted source has), the last pass decides.
    """
    targets = targets or {}
    cells = saved(cells.join(_targets(cells, "source", targets.get("source")), "source", "left").fillna(0.0, ["target"]), "cells")
    wanted = {c: dict(_targets(cells, c, targets.get(c)).collect()) for c in ("lang", "topic")}
    pairs = [(r.lang, r.topic) for r in cells.select("lang", "topic").distinct().collect()]
    factor = {c: {v: 1.0 if wanted[c].get(v) else 0.0 for v in {p[i] for p in pairs}} for i, c in enumerate(("lang", "topic"))}
    for _ in range(_ROUNDS):
        table = _table(cells.sparkSession, ("lang", "topic", "f"), [(a, b, factor["lang"][a] * factor["topic"][b]) for a, b in pairs] or [("", 0, 0.0)])
        weighted = cells.join(F.broadcast(table), ["lang", "topic"])
        sources = weighted.groupBy("source").agg(F.sum(F.col("tokens") * F.col("f")).alias("mass"))
        weighted = weighted.join(sources, "source").withColumn("weight", F.when(F.col("mass") > 0, F.col("target") * F.col("f") / F.col("mass")).otherwise(0.0))
        sums = {(r.lang, r.topic): r.share for r in weighted.groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("weight")).alias("share")).collect()}
        off = 0.0
        for _ in range(50):  # languages and topics in turn, for these sources
            worst = 0.0
            for i, c in enumerate(("lang", "topic")):
                for value in factor[c]:
                    have = sum(s for p, s in sums.items() if p[i] == value)
                    if have > 0:
                        ratio = wanted[c].get(value, 0.0) / have
                        factor[c][value] *= ratio
                        sums = {p: s * ratio if p[i] == value else s for p, s in sums.items()}
                        worst = max(worst, abs(ratio - 1))
            off = max(off, worst)
            if worst < _EXACT:
                break
        if off < _EXACT:
            break
    else:
        warnings.warn(f"weights still moved by {off:.1e} after {_ROUNDS} rounds; some targets may contradict each other", stacklevel=2)
    return weighted.select("source", "lang", "topic", "tokens", "weight")


def with_sampling(
    docs: DataFrame, targets: dict[str, dict] | None = None, id_col: str = "doc_id", text: str = "text", size: float | None = None, keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``tokens``, ``topic``, ``weight``, ``rate``, ``probability``, ``sampled``
    and ``copies``.

    ``rate`` is how often a document can be expected in the sample, in proportion to its
    weight, so the sample can be expected to meet the targets. It is scaled to give ``size``
    times the corpus's tokens; by default it gives as many as is possible without repeating
    documents. ``copies`` is how often to take this document: the whole part of its rate, and
    one more by chance for the rest. Groups too small for their share are thus repeated and
    never thinned out, and large ones are sampled with ``probability``.

    Chance depends on a hash of id and text alone. A null source or language counts as an empty
    one; documents without words weigh as much as others of their kind. Columns of ``docs``
    with these names are replaced. Without ``keep_text`` the text is left out.
    """
    own = ["tokens", "topic", "weight", "rate", "probability", "sampled", "copies"]
    kept = [c for c in docs.columns if c not in own and (keep_text or c != text)]
    spark = docs.sparkSession
    chance = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.col(text)), F.lit(1 << 53)) / float(1 << 53)
    kinds = {f"_{c}": F.coalesce(F.col(c), F.lit("")) for c in ("source", "lang")}
    counted = saved(with_terms(docs.drop(*own).withColumns({**kinds, "_chance": chance}), text).select(*kept, *kinds, "_chance", "tokens", "_terms"), "terms")
    topic = topic_of(spark, learn_topics(counted))
    cells = counted.select("_source", "_lang", "tokens", topic.alias("topic"))
    cells = saved(cells.groupBy(F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic").agg(F.sum("tokens").alias("tokens")), "cells")
    weights = saved(rake(cells, targets), "weights")
    largest, tokens = weights.filter("tokens > 0").agg(F.max("weight"), F.sum("tokens")).first()
    scale = size * (tokens or 0) if size is not None else 1.0 / (largest or 1.0)
    weights = weights.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "topic", "weight", (F.col("weight") * scale).alias("rate"))
    out = counted.withColumn("topic", topic).join(weights, ["_source", "_lang", "topic"], "left")
    out = out.withColumn("copies", (F.floor("rate") + (F.col("_chance") < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
    return out.withColumns({"probability": F.least(F.lit(1.0), "rate"), "sampled": F.col("copies") > 0}).select(*kept, *own)


def mixing_plan(spark: SparkSession, tables_dir: str, size: float = 1.0) -> DataFrame:
    """How often to take every document when large sources, languages and topics give way to
    small ones, in a sample of ``size`` times the corpus's tokens."""
    out = with_sampling(read_table(spark, tables_dir, "documents"), size=size, keep_text=False)
    return out.select("doc_id", "source", "lang", "topic", "tokens", "weight", "rate", "probability", "sampled", "copies")
