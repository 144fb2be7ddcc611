"""Samples, splits and folds: sizes, disjointness and repeatability across layouts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_checks import as_bag
from oenolab.operators import cleaning, sampling
from oenolab.plans import sampling as sampling_jobs
from oenolab.sources.tables import WINE_SAMPLES, read_table


@pytest.fixture(scope="module")
def samples(spark, odd_tables):
    """The sample table with NULL grades, repeated rows and re-tested ids."""
    return read_table(spark, odd_tables, WINE_SAMPLES)


def _bag(df):
    return Counter(as_bag(df.collect()))


def test_exact_split_size_and_layout_independence(samples):
    repaired = cleaning.repair_invalid_labels(samples)
    n = repaired.count()
    split = sampling.exact_split(repaired, 0.2, 30)
    rows = split.collect()
    assert len(rows) == n
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * n)
    reshuffled = sampling.exact_split(repaired.repartition(7, "lot_code"), 0.2, 30)
    assert _bag(reshuffled) == Counter(as_bag(rows))
    other_seed = sampling.exact_split(repaired, 0.2, 31)
    assert _bag(other_seed) != Counter(as_bag(rows))


def test_exact_split_of_tiny_inputs(spark):
    # Made-up one-column tables of 0, 1 and 6 rows, two of them identical.
    for values in ([], [1], [1, 1, 2, 3, 4, 5]):
        df = spark.createDataFrame([(v,) for v in values], "v int")
        rows = sampling.exact_split(df, 0.2, 30).collect()
        assert len(rows) == len(values)
        assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * len(values))


def test_only_rows_around_a_cut_are_ranked(spark, monkeypatch):
    """With few slices, cuts fall inside them; the parts must not depend on how many slices there are."""
    rows = spark.createDataFrame([(i % 700, "Poor" if i % 3 else "Excellent") for i in range(1000)], "v int, quality string")
    split, folds = _bag(sampling.exact_split(rows, 0.2, 30)), _bag(sampling.stratified_folds(rows, 3, 30))
    monkeypatch.setattr(sampling, "SLICES", 2)
    assert _bag(sampling.exact_split(rows, 0.2, 30)) == split
    assert _bag(sampling.stratified_folds(rows, 3, 30)) == folds


def test_stratified_folds_balance_each_grade(samples):
    repaired = cleaning.repair_invalid_labels(samples).where(F.col("quality").isNotNull() & (F.col("quality") != ""))
    folds = sampling.stratified_folds(repaired, 3, 30)
    rows = folds.collect()
    assert len(rows) == repaired.count()
    per_grade = Counter((r["quality"], r["fold"]) for r in rows)
    for grade in {r["quality"] for r in rows}:
        sizes = [per_grade[(grade, k)] for k in range(3)]
        assert max(sizes) - min(sizes) <= 1, (grade, sizes)
    again = sampling.stratified_folds(repaired.repartition(5), 3, 30)
    assert _bag(again) == Counter(as_bag(rows))


def test_folds_keep_rows_without_a_grade(spark):
    rows = [(i, None if i % 4 == 0 else "Poor") for i in range(100)]
    folds = sampling.stratified_folds(spark.createDataFrame(rows, "sample_id int, quality string"), 3, 30).collect()
    assert len(folds) == 100
    assert sorted(Counter(r["fold"] for r in folds if r["quality"] is None).values()) == [8, 8, 9]


def test_random_split_is_disjoint_exhaustive_and_stable(spark, odd_tables):
    split = sampling_jobs.random_split_70_30(spark, odd_tables)
    valid = cleaning.drop_invalid_labels(read_table(spark, odd_tables, WINE_SAMPLES))
    rows = split.collect()
    assert len(rows) == valid.count()
    sides = {}
    for r in rows:
        sides.setdefault(r["sample_id"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values()), "a sample id on both sides"
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.6 < share < 0.8
    again = sampling.random_split(valid.repartition(3), 0.7, sampling_jobs.SPLIT_SEED)
    assert _bag(again) == Counter(as_bag(rows))


def test_bernoulli_sample_keeps_about_half(spark, tables):
    half = sampling_jobs.bernoulli_sample_half(spark, tables)
    valid = cleaning.drop_invalid_labels(read_table(spark, tables, WINE_SAMPLES))
    n, k = valid.count(), half.count()
    assert abs(k - n / 2) < 4 * math.sqrt(n)
    assert half.exceptAll(valid).count() == 0


def test_random_folds_cover_both_folds(spark, tables):
    folds = sampling_jobs.random_folds(spark, tables)
    counts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1}


def test_split_class_balance_shares_sum_to_one(spark, tables):
    rows = sampling_jobs.split_class_balance(spark, tables).collect()
    for side in ("train", "test"):
        assert sum(r["share"] for r in rows if r["split"] == side) == pytest.approx(1.0)
