"""Exact quantiles against NumPy, with ties, missing values, missed brackets and groups of their own for NULL keys."""

from __future__ import annotations

import random

import numpy as np
import pytest

from oenolab.operators import ranking
from oenolab.operators.ranking import selected_quantiles

PROBS = {"least": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "most": 1.0}


@pytest.mark.parametrize(("reach", "window_rows"), [(0.0, 10**6), (0.0002, 10**6), (0.4, 0)])
def test_quantiles_whatever_the_brackets_hold(spark, monkeypatch, reach, window_rows):
    """A reach of 0 makes most brackets miss their position, and they are then widened."""
    monkeypatch.setattr(ranking, "WINDOW_ROW_LIMIT", window_rows)
    draw = random.Random(5)
    groups = {
        "spread": [draw.gauss(0, 1) for _ in range(5001)],
        "ties": [float(draw.randrange(3)) for _ in range(1000)],
        None: [2.0, 1.0, 7.5, 7.5],
        "one": [4.0],
        "none": [],
    }
    rows = [(k, x) for k, values in groups.items() for x in [*values, None]]
    found = selected_quantiles(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", PROBS, reach=reach)
    got = {r.k: (r.n, *(r[p] for p in PROBS)) for r in found.collect()}
    assert got.keys() == groups.keys() and got["none"] == (0,) + (None,) * len(PROBS)
    for k, values in groups.items():
        if values:
            assert got[k] == pytest.approx((len(values), *np.quantile(values, list(PROBS.values()))), abs=1e-12)


def test_quantiles_of_a_whole_table(spark):
    found = selected_quantiles(spark.range(10), [], "id", {"median": 0.5}).collect()
    assert [tuple(x) for x in found] == [(10, 4.5)]
