"""Exact medians by range selection equal numpy's, whatever the number of ranges."""

import random

import numpy as np
import pytest

from bankpulse.operators.robust import exact_median


@pytest.mark.parametrize("n_ranges", [2, 4, 64])
def test_exact_median_matches_numpy(spark, n_ranges):
    rng = random.Random(n_ranges)
    rows = []
    for key in range(30):
        size = rng.choice([1, 2, 3, 10, 57])
        rows += [(key, float(rng.choice([rng.randint(-5, 5), rng.uniform(-100, 100)]))) for _ in range(size)]
    rows += [(99, float(rng.randint(0, 40))) for _ in range(3000)]  # one hot key with many repeats
    rows += [(7, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: (r.median, r.n) for r in exact_median(df, "k", "v", n_ranges, max_values_per_range=3).collect()}
    want = {}
    for k, v in rows:
        if v is not None:
            want.setdefault(k, []).append(v)
    assert set(got) == set(want)
    for k, vals in want.items():
        assert got[k][1] == len(vals)
        assert abs(got[k][0] - float(np.median(vals))) <= 1e-9 * max(1.0, abs(np.median(vals)))
