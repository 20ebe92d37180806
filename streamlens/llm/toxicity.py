"""A toxicity classifier over bags of subwords.

Every character n-gram of a text has a small embedding; the embeddings are averaged and
go through a linear softmax. Embeddings and softmax are trained jointly. As words that
look alike share n-grams, a misspelt or inflected insult scores near the known one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
MAX_EXAMPLES = 5000

_GAPS = re.compile(r"[\x00-/:-`{-\x7f]+")
_BLOCK_CHARS = 1 << 20


def subword_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's character n-grams, in pieces of bounded size.

    Words are lower-cased runs of letters and digits (every character beyond ASCII counts
    as one); an n-gram may start or end with the gap beside a word but never span a gap.
    """
    for start in range(0, len(text or ""), _BLOCK_CHARS):
        piece = " " + _GAPS.sub(" ", text[start : start + _BLOCK_CHARS].lower()).strip() + " "
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        gap = np.concatenate(([0], np.cumsum(chars == 32)))
        grams = chars
        for size in range(2, min(GRAM_SIZES[-1], len(chars)) + 1):
            n = len(chars) - size + 1
            grams = (grams[:n] ^ (chars[size - 1 :] << np.uint64(21))) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(32)
            if size in GRAM_SIZES:
                inside = gap[size - 1 : size - 1 + n] == gap[1 : 1 + n]
                yield (grams[inside] % np.uint64(BUCKETS)).astype(np.int64)


def _features(text: str | None) -> np.ndarray:
    """The distinct buckets of a text, so that a word repeated endlessly counts once."""
    seen = np.zeros(BUCKETS, dtype=bool)
    for block in subword_blocks(text):
        seen[block] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class SubwordModel:
    """A trained classifier: ``weights`` is each bucket's embedding times the difference of
    the two softmax columns, so a text's log odds are an average of weights plus ``bias``.

    The average is taken over the root of the number of n-grams: a few telling words then
    stand out in a long text, too.
    """

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words gets the bias alone."""
        used = _features(text)
        odds = self.weights[used].sum(dtype=np.float64) / max(len(used), 1) ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(odds, -60, 60))))


def fit_subwords(bags: list[np.ndarray], labels: np.ndarray, dims: int = 4, steps: int = 800, batch: int = 64) -> SubwordModel:
    """Train embeddings and softmax together by about ``steps`` steps of gradient descent
    on bags of buckets.

    Embeddings start at zero, so n-grams never trained on say nothing.
    """
    rng = np.random.default_rng(7)
    gain = 5.0
    emb = np.zeros((dims, BUCKETS), dtype=np.float32)
    out = np.vstack([rng.normal(0, 0.3, (dims, 2)), np.zeros(2)])
    epochs = -(-steps * batch // len(labels)) if len(labels) else 0
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, -(-len(order) // batch)):
            sizes = np.array([len(bags[i]) for i in rows])
            ids, owner = np.concatenate([bags[i] for i in rows]), np.repeat(np.arange(len(rows)), sizes)
            scale = gain / np.sqrt(np.maximum(sizes, 1))
            hidden = np.stack([np.bincount(owner, e[ids], len(rows)) * scale for e in emb] + [np.ones(len(rows))], 1)
            logits = hidden @ out
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p /= len(rows)
            back = (p @ out[:-1].T) * scale[:, None]
            for d in range(dims):
                emb[d] -= (rate * np.bincount(ids, back[owner, d], BUCKETS)).astype(np.float32)
            out -= 0.1 * rate * hidden.T @ p
    return SubwordModel((gain * (out[:-1, 1] - out[:-1, 0]) @ emb).astype(np.float32), float(out[-1, 1] - out[-1, 0]))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic", max_examples: int = MAX_EXAMPLES
) -> SubwordModel:
    """Fit the classifier on at most ``max_examples`` labelled texts, half of each label
    where there are enough, picked by a hash of their id.

    Rows with a null id or label are left out. Texts are turned into bounded bags where they
    lie; one task trains on the bags, and only the weights come back. Without any usable
    example every score is 0.5.
    """
    ship_to_executors(docs.sparkSession)
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    picked = None
    for value in (0, 1):
        half = known.filter(F.col("label") == value).orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(max_examples // 2)
        picked = half if picked is None else picked.unionAll(half)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 64):
                part = rows.iloc[at : at + 64]
                buckets = [_features(t).tobytes() for t in part.text]
                yield pd.DataFrame({"task": 0, "id": part.id.astype(str), "label": part.label, "buckets": buckets})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "label", "buckets"])
        empty = 1 + len(rows) // 50  # a text that says nothing is not toxic
        bags = [np.frombuffer(b, np.int32) for b in rows.buckets] + [np.zeros(0, np.int32)] * empty
        model = fit_subwords(bags, np.append(rows.label.to_numpy(), np.zeros(empty, int)))
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    made = texts.mapInPandas(bags, "task int, id string, label int, buckets binary")
    fitted = made.groupBy("task").applyInPandas(fit, "weights binary, bias double").collect()
    if not fitted:
        return SubwordModel(np.zeros(BUCKETS, np.float32), 0.0)
    return SubwordModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias)


def text_scorer(spark: SparkSession, model: SubwordModel) -> Callable:
    """A column function giving each text's probability of being toxic."""
    ship_to_executors(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the held-out fifth
    of the labels (those whose id has a CRC-32 divisible by five)."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), text_scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
