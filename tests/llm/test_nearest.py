"""Neighbours along Hilbert curves against all inner products."""

from __future__ import annotations

import numpy as np

from spanaudit.llm import nearest


def test_curve_visits_every_cell_in_unit_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(nearest.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_and_odd_vectors(spark):
    x = np.random.default_rng(2).normal(size=(1500, 16)) * np.linspace(0.5, 2, 1500)[:, None]
    x[100:200] = x[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, dict] = {}
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(got) == set(range(0, 1500, 20))
    found = 0
    for q, near in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        assert len(near) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in near.items())
        found += len(set(best.tolist()) & set(near))
    assert found / (20 * len(got)) >= 0.9
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_vectors_are_all_compared(spark):
    for number in (6, 21):
        x = np.random.default_rng(number).normal(size=(number, 16))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest_neighbours(table, table).collect()}
        for q in range(number):
            best = [i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:20]
            assert [got.get((q, n + 1)) for n in range(len(best))] == best
