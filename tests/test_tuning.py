"""Tuning jobs, their reports, and the comparison with boosted trees."""

from __future__ import annotations

import math

import pytest
from oenolab.plans import training
from oenolab.schema import EXCELLENT, POOR

GRID = [(0, 3, 3), (1, 5, 2)]


@pytest.fixture(scope="module")
def small_grids(spark):
    """The same jobs over two small forests each, so that all three run in one session."""
    patch = pytest.MonkeyPatch()
    patch.setattr(training, "_grid", lambda spark, tables_dir, name: GRID)
    yield
    patch.undo()


def test_all_jobs_report_in_one_session(spark, tables, small_grids):
    cells = {job: getattr(training, job)(spark, tables).collect() for job in training.TUNING_JOBS}
    rows = training.tuning_test_reports(spark, tables).collect()
    got = {(x.tuning_job, x.class_label, x.metric): x.value for x in rows}
    assert len(got) == len(rows)
    for job, found in cells.items():
        best = [x for x in found if x.is_best]
        assert len(found) == 2 and len(best) == 1
        assert (got[job, "all", "num_trees"], got[job, "all", "max_depth"]) == (best[0].num_trees, best[0].max_depth)
    n = training.stratified_search_data(spark, tables).count()
    for job in ("tune_forest_stratified_accuracy", "tune_forest_notebook_grid"):
        value = lambda label, metric, job=job: got[job, label, metric]
        assert value("all", "test_rows") == math.ceil(n / 5) == value(EXCELLENT, "support") + value(POOR, "support")
        assert value("all", "hard_label_auroc") == pytest.approx(value("macro avg", "recall"))
        assert value("all", "accuracy") == pytest.approx(value("weighted avg", "recall"))
        assert 0 < value("all", "average_precision") <= 1
    assert got["tune_forest_cv_auroc", "all", "area_under_roc"] > 0.6
