"""Odd request payloads, binned curves of heavy scores, and class reports by hand. All rows are made up for these tests."""

from __future__ import annotations

import random

import pytest

from oenolab.operators import drift, evaluation as ev
from oenolab.sources.requests import parse_request_payloads

GOOD = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"


@pytest.mark.parametrize(
    ("payload", "valid"),
    [
        (f'{{"feature": "{GOOD}"}}', True),
        (f'{{"a": 1, "a": 2, "feature": "{GOOD};Poor", "b": {{"c": 1, "c": 2}}}}', True),
        (f' {{"feature": "{GOOD}"}}\n', True),
        (f'{{"feature": "{GOOD}"}} more', False),
        (f'{{"feature": "{GOOD}"}}]', False),
        (f'{{"feature": "{GOOD}"}}, {{"feature": "{GOOD}"}}', False),
        (f'[{{"feature": "{GOOD}"}}]', False),
        (f'{{"Feature": "{GOOD}"}}', False),
        (f'{{"feature": ["{GOOD}"]}}', False),
        ('{"feature": null}', False),
        ('{"feature": 7}', False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_request_payloads(spark, payload, valid):
    row = parse_request_payloads(spark.createDataFrame([(1, payload)], "request_id bigint, payload string")).first()
    assert (row.error is None) == valid == (row.fixedacidity == 7.4) and (valid or row.error)


def test_each_feature_text_is_split_once(spark):
    odd = GOOD.replace(";34;", "; +3.4e1 ;")
    rows = spark.createDataFrame([(1, f'{{"feature": "{odd}"}}')], "request_id bigint, payload string")
    found = parse_request_payloads(rows)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    row = found.first()
    assert row.totalsulfurdioxide == 34 and row.alcohol == 9.4


def test_binned_area_stays_close_with_heavy_scores(spark):
    draw, rows = random.Random(2), []
    for i in range(3000):  # light scores around two heavy neighbours, one of each class
        rows.append((1, i / 3000, draw.random() < i / 3000))
    rows += [(1, 0.5001, True)] * 4000 + [(1, 0.5002, False)] * 4000
    rows += [(2, i % 50 / 50, draw.random() < i % 50 / 50) for i in range(500)] + [(3, 0.5, True)]
    scored = spark.createDataFrame(rows, "run int, score double, is_positive boolean")
    exact = {x.run: x.area_under_roc for x in ev.area_under_roc(scored, ["run"]).collect()}
    binned = {x.run: x.area_under_roc for x in ev.binned_area_under_roc(scored, ["run"]).collect()}
    assert abs(exact[1] - binned[1]) < 0.01 and binned[2] == pytest.approx(exact[2], abs=1e-12) and binned[3] is None


def test_class_report_by_hand(spark):
    """3 of 4 Poor and 1 of 2 Excellent rows are right, so precision, recall and both means all differ."""
    cells = [(7, "Poor", "Poor", 3), (7, "Poor", "Excellent", 1), (7, "Excellent", "Excellent", 1), (7, "Excellent", "Poor", 1)]
    report = ev.classification_report(spark.createDataFrame(cells, "run int, actual_label string, predicted_label string, n bigint"), ["run"])
    found = {x.class_label: (x.precision, x.recall, x.f1, x.support, x.accuracy) for x in report.collect()}
    want = {
        "Poor": (3 / 4, 3 / 4, 3 / 4, 4),
        "Excellent": (1 / 2, 1 / 2, 1 / 2, 2),
        "macro avg": (5 / 8, 5 / 8, 5 / 8, 6),
        "weighted avg": (2 / 3, 2 / 3, 2 / 3, 6),
    }
    assert found == {k: pytest.approx((*v, 4 / 6)) for k, v in want.items()}


def test_drift_with_ties_and_one_sided_features(spark):
    schema = "a double, b double, c double"
    left = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (2.0, float("nan"), None), (3.0, None, None)], schema)
    right = spark.createDataFrame([(2.0, 9.0, 1.0), (2.0, 7.0, 4.0)], schema)
    found = {x.feature: tuple(x)[1:] for x in drift.feature_drift(left, right, ["a", "b", "c"]).collect()}
    assert found == {"a": (4, 2, 2.0, 2.0, 0.25), "b": (2, 2, 5.0, 8.0, 1.0), "c": (0, 2, None, 2.5, None)}
