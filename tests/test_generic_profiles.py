"""The profiling operators take any table and column names: run them on order
lines grouped by their return flag and compare with DuckDB."""

from __future__ import annotations

import os

import pytest

from table_checks import as_bag, duck_over
from oenolab.operators import profile

COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
FLAG = "l_returnflag"


@pytest.fixture(scope="module")
def lines(spark, tables):
    return spark.read.parquet(os.path.join(tables, "lineitem.parquet"))


@pytest.fixture(scope="module")
def duck(tables):
    return duck_over(tables)


def _long(group: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {group}'{c}' AS feature, {c} AS value FROM lineitem" for c in COLUMNS
    )


def test_describe_on_other_columns(lines, duck):
    got = profile.describe_features(lines, COLUMNS).collect()
    want = duck.execute(f"""
        SELECT feature, count(value), avg(value), stddev_samp(value), min(value),
               quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75), max(value)
        FROM ({_long()}) GROUP BY feature""").fetchall()
    assert as_bag(got) == as_bag(want)


def test_box_stats_grouped_by_another_label(lines, duck):
    got = profile.box_stats_by_class(lines, COLUMNS, label=FLAG).collect()
    want = duck.execute(f"""
        WITH long AS ({_long(FLAG + " AS quality, ")}),
        q AS (SELECT feature, quality, count(value) AS n, quantile_cont(value, 0.25) AS q1,
                     quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
              FROM long GROUP BY ALL),
        f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
        SELECT f.feature, f.quality, n, q1, median, q3,
               least(min(value) FILTER (WHERE value >= lf), q1), greatest(max(value) FILTER (WHERE value <= hf), q3),
               count(*) FILTER (WHERE value < lf OR value > hf)
        FROM long JOIN f USING (feature, quality) GROUP BY f.feature, f.quality, n, q1, median, q3""").fetchall()
    assert as_bag(got) == as_bag(want)


def test_histogram_counts_sum_to_rows(lines):
    rows = profile.feature_histograms(lines, COLUMNS).collect()
    n = lines.count()
    for column in COLUMNS:
        counts = [r["n"] for r in rows if r["feature"] == column]
        assert sum(counts) == n and 1 <= len(counts) <= 50


def test_correlations_on_other_columns(lines, duck):
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in profile.feature_correlations(lines, COLUMNS).collect()}
    for (a, b), r in got.items():
        want = duck.execute(f"SELECT corr({a}, {b}) FROM lineitem").fetchone()[0]
        assert r == pytest.approx(want, abs=1e-9)
