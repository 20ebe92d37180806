"""Whitened vectors against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from streamlens.llm.whitening import on_grid, whitened_embeddings, with_whitened


def _directly(vectors, weights):
    x = np.array(vectors, dtype=np.float64)
    mean = np.average(x, axis=0, weights=weights)
    values, directions = np.linalg.eigh(((x - mean) * np.array(weights)[:, None]).T @ (x - mean) / sum(weights))
    return mean, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors(spark, weigh_copies):
    rng = np.random.default_rng(3)
    distinct = [[int(v) for v in row] for row in rng.normal(scale=[900, 50, 200, 7, 90], size=(40, 5)) + 10**6]
    rows = [(i, distinct[i % 40 if i < 60 else 0], "x") for i in range(200)]
    df = spark.createDataFrame([*rows, (None, None, "x"), (900, [1, 2], None)], "vec_id long, x array<bigint>, w string")
    out, model = with_whitened(df, "x", out="w", components=3, weigh_copies=weigh_copies)
    got = {r.vec_id: r.w for r in out.collect()}
    times = [sum(r[1] == v for r in rows) for v in distinct] if weigh_copies else [1] * 40
    mean, values, directions = _directly(distinct, times)
    assert (model.weight, model.identity_error < 1e-9) == (sum(times), True)
    assert model.variances == pytest.approx(values[:3]) and model.variance == pytest.approx(values.sum())
    assert len(got) == 202 and got[None] is None and got[900] is None
    signs = np.sign((model.directions * directions[:, :3]).sum(0))
    for i, x, _ in rows:
        assert got[i] == pytest.approx((np.array(x) - mean) @ directions[:, :3] / np.sqrt(values[:3]) * signs, abs=1e-6)


def test_vectors_without_spread(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<bigint>")
    assert [r.whitened for r in with_whitened(df, "x")[0].collect()] == [[], []]
    flat = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id long, x array<bigint>")
    assert {len(r.whitened) for r in with_whitened(flat, "x")[0].collect()} == {1}
    out, model = with_whitened(df.limit(0), "x")
    assert (out.count(), model.weight) == (0, 0)


def test_report_of_odd_embeddings(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = {i: rng.normal(size=20).tolist() for i in range(50)}
    good |= {50 + i: good[7] for i in range(30)}
    bad = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = [*good.items(), *[(100 + i, v) for i, v in enumerate(bad)]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path))
    assert dict(got.dtypes) == {
        "vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double",
    }
    got = got.collect()
    x = {i: [int(np.floor(64 * float(np.float32(c)))) + 10**6 for c in v] for i, v in good.items()}
    fit = list({tuple(v) for v in x.values()})
    sums = [sum(c) for c in zip(*fit)]
    assert {(r.vec_id, r.component) for r in got} == {(i, k) for i in good for k in range(1, 17)}
    for r in got:
        assert (r.n, r.deviation) == (len(fit), sum((len(fit) * a - s) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.identity_error < 1e-9
    df.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path / "none")).count() == 0
    assert df.select(on_grid("embedding").alias("x")).filter("x IS NULL").count() == 4
