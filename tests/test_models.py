"""Training, scoring, decoding and persistence of the random-forest model."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from oenolab.plans import scoring, training
from oenolab.schema import FEATURES
from oenolab.sources.tables import SCORE_REQUESTS, UNLABELLED_SAMPLES, WINE_SAMPLES, read_table


@pytest.fixture(scope="module")
def trained(spark, tables):
    """The single-fit job on the smallest tables, saved to a fresh folder."""
    path = os.path.join(tempfile.mkdtemp(prefix="oenolab-model-"), "forest")
    return training.train_forest_job(spark, tables, path)


def test_training_report(trained, spark, tables):
    report = trained.report.collect()[0]
    eligible = training.landed_records(spark, tables).count()
    assert (report["num_trees"], report["max_depth"]) == (10, 15)
    assert report["train_rows"] + report["test_rows"] == eligible
    assert 0.6 < report["train_rows"] / eligible < 0.8
    assert report["area_under_roc"] > 0.75
    assert 0.0 <= report["area_under_pr"] <= 1.0
    assert report["positive_label"] == trained.labels[1]


def test_batch_scoring_keeps_every_row(trained, spark, tables):
    samples = read_table(spark, tables, UNLABELLED_SAMPLES)
    out = os.path.join(tempfile.mkdtemp(prefix="oenolab-scored-"), "scored")
    scored = scoring.score_samples(trained.model_path, samples, out)
    rows = scored.collect()
    assert len(rows) == samples.count()
    for r in rows:
        complete = all(r[f] is not None and r[f] == r[f] for f in FEATURES)
        if not complete:
            assert r["probability"] is None and r["prediction"] is None and r["predicted_label"] is None
            continue
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["prediction"] == (0.0 if r["probability"][0] >= r["probability"][1] else 1.0)
        assert r["predicted_label"] == trained.labels[int(r["prediction"])]
    # Writing again to the same folder replaces the rows.
    assert scoring.score_samples(trained.model_path, samples, out).count() == len(rows)


def test_labelled_scoring_ignores_unseen_grades(trained, spark, tables):
    samples = read_table(spark, tables, WINE_SAMPLES)
    out = os.path.join(tempfile.mkdtemp(prefix="oenolab-scored-"), "labelled")
    scored = scoring.score_labelled_table(trained.model_path, samples, out)
    assert scored.count() == samples.count()
    assert scored.where(F.col("quality") == "1").count() == samples.where(F.col("quality") == "1").count()


def test_request_answers(trained, spark, tables):
    raw = read_table(spark, tables, SCORE_REQUESTS)
    answers = scoring.answer_requests(trained.model_path, raw).collect()
    assert len(answers) == raw.select("request_id").distinct().count()
    assert len({r["request_id"] for r in answers}) == len(answers)
    for r in answers:
        assert (r["result"] is None) == (r["error"] is not None)
        assert r["result"] in (None, "Good", "Bad")


def test_save_load_round_trip(spark, tables):
    rows = scoring.save_load_model_roundtrip(spark, tables).collect()
    assert rows
    for r in rows:
        assert r["prediction_saved"] == r["prediction_loaded"]
        assert r["probability_saved"] == r["probability_loaded"]


def test_score_drift_by_winery(trained, spark, tables):
    unlabelled = read_table(spark, tables, UNLABELLED_SAMPLES)
    labelled = read_table(spark, tables, WINE_SAMPLES)
    rows = scoring.score_drift(trained.model_path, unlabelled, labelled).collect()
    assert len({r["winery_id"] for r in rows}) == len(rows)
    complete = unlabelled.dropDuplicates(["sample_id"]).where(
        " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)
    )
    assert sum(r["n_scored"] for r in rows) == complete.count()
    graded_ids = labelled.where(F.col("quality").isin("Excellent", "Poor")).select("sample_id").distinct().count()
    assert sum(r["n_labelled"] for r in rows) <= graded_ids
    for r in rows:
        for share in ("scored_excellent_share", "labelled_excellent_share"):
            assert r[share] is None or 0.0 <= r[share] <= 1.0
        if r["scored_excellent_share"] is not None and r["labelled_excellent_share"] is not None:
            assert r["share_difference"] == pytest.approx(r["scored_excellent_share"] - r["labelled_excellent_share"])
