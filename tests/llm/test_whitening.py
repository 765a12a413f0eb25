"""Whitening against numpy, on vectors made up for the tests."""

import numpy as np
import pytest

from quotemill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, index int, x string"


def test_components_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(1)
    made = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(made)] + [(5, made[5].tolist(), 1, ""), (None, made[6].tolist(), 1, "")]
    bad = [None, [float("nan")] * 12, [None] * 12, [], [1.0], [float("inf")] + [0.0] * 11, [1e30] * 12]
    odd = [(1000 + i, v, 1, "") for i, v in enumerate(bad)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(got) == 8 * len(rows) and {r.vec_id for r in got} == {r[0] for r in rows}

    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    cov = centred.T @ centred / n
    values, axes = np.linalg.eigh(cov)
    order = np.argsort(-values)[:8]
    white = centred @ axes[:, order] / np.sqrt(values[order])
    signs = {}
    for r in got:
        if r.vec_id is None:
            continue
        i, k = r.vec_id, r.component - 1
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
        assert r.explained == pytest.approx(values[order[k]] / np.trace(cov)) and r.identity_error < 1e-8
        sign = signs.setdefault(k, np.sign(r.whitened * white[i, k]))
        assert r.whitened == pytest.approx(sign * white[i, k], abs=1e-7)


def test_nothing_to_whiten(spark):
    empty = whitening.whiten(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and "whitened" in empty.columns
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "") for i in range(3)], SCHEMA)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 1, "") for i in range(9)], SCHEMA))
    assert {r.component for r in line.collect()} == {1}
