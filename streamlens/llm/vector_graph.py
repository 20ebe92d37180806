"""Approximate nearest neighbours by largest inner product, over pruned proximity graphs.

Vectors are dealt into shards. In each shard a directed graph is grown: a greedy search from
a central vector proposes neighbours for each new one, and robust pruning keeps a neighbour
only if none kept before lies much closer to it, so that edges point in different directions.
Queries then run a beam search over every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_to_executors
from ..sources.tables import read_table
from ..streaming.paths import fresh_dir
from .capture_index import _filesystem
from .storage import saved

SHARD_VECTORS = 16_384
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
#: A candidate is dropped when a kept neighbour is this many times closer to it (squared).
RELAXED = 1.2

_BATCH = 512
#: Candidates compared with each other when edges are pruned.
_WIDEST = 128


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points found for each query, nearest first, with squared distances.

    All queries step together: each expands its nearest ``expand`` unexpanded points, and
    keeps the best ``beam`` seen, until none is left to expand. Missing places hold -1.
    """
    rows, n = np.arange(len(queries))[:, None], len(points)
    ids = np.full((len(queries), beam), -1)
    dist = np.full((len(queries), beam), np.inf, dtype=np.float32)
    ids[:, 0], dist[:, 0] = entry, ((queries - points[entry]) ** 2).sum(1)
    open_ = ids >= 0
    seen = np.zeros((len(queries), n + 1), dtype=np.int32)
    seen[:, [entry, n]] = -1
    norms, live = (points**2).sum(1), np.arange(len(queries))
    while len(live):
        at = np.argsort(np.where(open_[live], dist[live], np.inf), axis=1)[:, :expand]
        chosen = np.where(open_[live[:, None], at], ids[live[:, None], at], -1)
        open_[live[:, None], at] = False
        near = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(live), -1)
        near[near < 0] = n
        # Of points proposed twice at once, the last writer stays.
        mark = np.arange(1, near.shape[1] + 1)[None, :]
        fresh = seen[live[:, None], near] == 0
        seen[live[:, None], np.where(fresh, near, n)] = mark
        fresh &= seen[live[:, None], near] == mark
        seen[:, n] = -1
        r, c = np.nonzero(fresh)
        found = near[r, c]
        d = np.full(near.shape, np.inf, dtype=np.float32)
        d[r, c] = norms[found] - 2 * np.einsum("ij,ij->i", points[found], queries[live[r]]) + (queries[live[r]] ** 2).sum(1)
        all_d, all_i = np.concatenate((dist[live], d), 1), np.concatenate((ids[live], np.where(fresh, near, -1)), 1)
        all_o = np.concatenate((open_[live], fresh), 1)
        best = np.argpartition(all_d, beam - 1, axis=1)[:, :beam]
        k = np.arange(len(live))[:, None]
        dist[live], ids[live], open_[live] = all_d[k, best], all_i[k, best], all_o[k, best]
        live = live[open_[live].any(1)]
    order = np.argsort(dist, axis=1)
    return ids[rows, order], dist[rows, order]


def robust_prune(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray, dist: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each centre from its candidates (-1: none)."""
    order = np.argsort(dist, axis=1)
    k = np.arange(len(centres))[:, None]
    candidates, dist = candidates[k, order], dist[k, order]
    vectors = points[candidates]
    norms = np.einsum("bij,bij->bi", vectors, vectors)
    between = norms[:, :, None] + norms[:, None, :] - 2 * (vectors @ vectors.transpose(0, 2, 1))
    alive = (candidates >= 0) & (candidates != centres[:, None])
    out = np.full((len(centres), DEGREE), -1)
    for slot in range(DEGREE):
        first = alive.argmax(1)
        some = alive[k[:, 0], first]
        if not some.any():
            break
        out[:, slot] = np.where(some, candidates[k[:, 0], first], -1)
        alive &= ~((RELAXED * between[k[:, 0], first] <= dist) & some[:, None])
        alive[k[:, 0], first] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every point (-1: none) and the point where searches enter."""
    n = len(points)
    edges = np.full((n, DEGREE), -1)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(11).permutation(n)
    order = np.concatenate(([entry], order[order != entry]))
    done = 1
    while done < n:
        batch = order[done : done + min(done, _BATCH)]
        near, dist = beam_search(points, edges, entry, points[batch], BUILD_BEAM)
        edges[batch] = robust_prune(points, batch, near, dist)
        done += len(batch)
        # Point back from each new neighbour; where that overfills it, prune again.
        source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        to, first, count = np.unique(target[(by := np.argsort(target, kind="stable"))], return_index=True, return_counts=True)
        wide = np.full((len(to), DEGREE + int(count.max(initial=0))), -1)
        wide[:, :DEGREE] = edges[to]
        wide[np.repeat(np.arange(len(to)), count), DEGREE + np.arange(len(by)) - np.repeat(first, count)] = source[by]
        wide = -np.sort(-wide, axis=1)  # empty places last
        full = wide[:, DEGREE:].max(axis=1, initial=-1) >= 0
        edges[to[~full]] = wide[~full, :DEGREE]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // 256) or 1):
            some = wide[part][:, : int((wide[part] >= 0).sum(1).max(initial=0))]
            gap = np.where(some >= 0, ((points[some] - points[to[part]][:, None]) ** 2).sum(2), np.inf)
            if some.shape[1] > _WIDEST:  # a hub: only its nearest can be kept anyway
                near = np.argpartition(gap, _WIDEST, axis=1)[:, :_WIDEST]
                some, gap = np.take_along_axis(some, near, 1), np.take_along_axis(gap, near, 1)
            if len(part):
                edges[to[part]] = robust_prune(points, to[part], some, gap)
    return edges, entry


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, computed in double
    precision; equal scores go to the smaller id. A query never finds the row of its own id.
    Vectors that are null or zero, or hold a null or non-finite number, take no part, as do
    rows without an id. Equal vectors are one point of the graph, which remembers as many of
    their smallest ids as one answer can hold, so copies cost nothing and crowd nobody out.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(x.between(-3.4e38, 3.4e38), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(usable & F.col("id").isNotNull())
    copies = clean(vectors).withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("copy") <= k + 1)
    points = saved(copies.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "points")
    shards = -(-points.count() // SHARD_VECTORS)
    folder = fresh_dir(spark, "graphs")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        exact = np.stack(rows.vector.to_list())
        # With one more number that makes all norms equal, nearest means largest product.
        norms = (exact**2).sum(1)
        points = np.column_stack((exact, np.sqrt(np.maximum(norms.max() - norms, 0)))).astype(np.float32)
        edges, entry = build_graph(points)
        ids = np.full((len(rows), k + 1), -1)
        for i, some in enumerate(rows.ids):
            ids[i, : len(some)] = some[: k + 1]
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        name, data = f"{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(data, exact=exact, points=points, edges=edges.astype(np.int32), entry=entry, ids=ids)
        with store.open_output_stream(f"{root}/{name}", compression=None) as f:
            f.write(data.getvalue())
        return pd.DataFrame({"graph": [name]})

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1)))).repartition(2 * max(shards, 1), "shard")
    graphs = saved(dealt.groupBy("shard").applyInPandas(build, "graph string"), "graphs")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _filesystem(folder)
        name, g = None, {}
        for rows in batches:
            for graph, part in rows.groupby("graph", sort=False):
                if graph != name:
                    with store.open_input_file(f"{root}/{graph}") as f:
                        name, g = graph, dict(np.load(io.BytesIO(f.read())))
                for at in range(0, len(part), _BATCH):
                    some = part.iloc[at : at + _BATCH]
                    asked, own = np.stack(some.vector.to_list()), some.id.to_numpy()
                    flat = np.column_stack((asked, np.zeros(len(asked)))).astype(np.float32)
                    scale = np.sqrt((g["exact"] ** 2).sum(1).max() / (asked**2).sum(1)).astype(np.float32)
                    found, _ = beam_search(g["points"], g["edges"], int(g["entry"]), flat * scale[:, None], SEARCH_BEAM)
                    r, c = np.nonzero(found >= 0)
                    hit = found[r, c]
                    score = np.einsum("ij,ij->i", g["exact"][hit], asked[r])
                    ids = g["ids"][hit]
                    out = pd.DataFrame({"query_id": np.repeat(own[r], k + 1), "id": ids.ravel(), "score": np.repeat(score, k + 1)})
                    out = out[(out.id >= 0) & (out.id != out.query_id)].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                    yield out.groupby("query_id").head(k)

    names = [r.graph for r in graphs.collect()]
    everywhere = F.explode(F.filter(F.split(F.lit(",".join(names)), ","), lambda g: g != "")).alias("graph")
    asked = clean(queries).select("id", "vector", everywhere).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(8)))
    asked = asked.repartition(8 * max(shards, 1), "graph", "part").sortWithinPartitions("graph").drop("part")
    found = asked.mapInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
