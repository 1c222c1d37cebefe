"""Percentiles found range by range equal those of the sorted values."""

from __future__ import annotations

import numpy as np
import pytest

from spanaudit.operators.percentiles import exact_percentiles

SHARES = {"least": 0.0, "low": 0.1, "half": 0.5, "high": 0.99, "most": 1.0}


@pytest.mark.parametrize("width", [1, 7, 1000, 1 << 16])
def test_percentiles_equal_those_of_sorted_values(spark, width):
    random = np.random.default_rng(1)
    groups = {
        "hot": random.integers(-5000, 5000, 3000).tolist(),
        "ties": [5] * 400 + [6] * 401,
        "pair": [-3, 10],
        "one": [42],
        None: random.integers(0, 50, 99).tolist(),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("pair", None), ("nothing", None)]
    got = {r.system: r for r in exact_percentiles(spark.createDataFrame(rows, "system string, ms double"), "system", "ms", SHARES, width).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert [got[g][name] for name in SHARES] == pytest.approx([np.percentile(values, 100 * p) for p in SHARES.values()])


def test_no_rows_no_percentiles(spark):
    assert exact_percentiles(spark.createDataFrame([], "system string, ms double"), "system", "ms", SHARES).count() == 0
