"""Small hand-checked cases for profiling, metrics, line parsing and requests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oenolab.operators import evaluation as ev
from oenolab.operators import profile
from oenolab.schema import FEATURES
from oenolab.sources import delimited, requests

VALUES = [9.0, 9.5, 9.5, 10.0, 10.0, 10.5, 11.0, 15.0]


@pytest.fixture(scope="module")
def values(spark):
    # Eight made-up measurements of one feature, all graded Excellent.
    return spark.createDataFrame([(v, "Excellent") for v in VALUES], "x double, quality string")


def test_describe_matches_pandas_definition(values):
    row = profile.describe_features(values, ["x"]).collect()[0]
    assert row["n"] == 8
    assert row["mean"] == pytest.approx(10.5625)
    assert row["std"] == pytest.approx(np.std(VALUES, ddof=1))
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((9.5, 10.0, 10.625))
    assert (row["min"], row["max"]) == (9.0, 15.0)


def test_histogram_bins_and_counts(values):
    rows = profile.feature_histograms(values, ["x"]).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [3, 3, 1, 0, 0, 1]
    assert rows[0]["low"] == pytest.approx(9.0)
    assert rows[-1]["high"] == pytest.approx(15.0)


def test_box_stats_whiskers_and_outliers(values):
    row = profile.box_stats_by_class(values, ["x"]).collect()[0]
    assert (row["whisker_low"], row["whisker_high"]) == (9.0, 11.0)
    assert row["n_outliers"] == 1
    fences = profile.box_fences(values, ["x"])[0].collect()[0]
    assert (fences["low_fence"], fences["high_fence"]) == pytest.approx((7.8125, 12.3125))


def test_density_at_ten(values):
    rows = profile.class_densities(values, ["x"], n_points=13).collect()
    at_ten = [r for r in rows if abs(r["x"] - 10.0) < 1e-9]
    assert len(at_ten) == 1
    assert at_ten[0]["density"] == pytest.approx(0.247872, abs=1e-6)
    assert at_ten[0]["class_share"] == 1.0


def test_constant_empty_single_null_and_nan(spark):
    # Made-up columns: constant, single value, all NULL, and NaN mixed in.
    df = spark.createDataFrame(
        [(5.0, 1.0, None, float("nan")), (5.0, None, None, 2.0), (5.0, None, None, 4.0)],
        "c double, s double, e double, m double",
    )
    stats = {r["feature"]: r for r in profile.describe_features(df, ["c", "s", "e", "m"]).collect()}
    assert stats["c"]["std"] == 0.0 and stats["c"]["median"] == 5.0
    assert stats["s"]["n"] == 1 and stats["s"]["std"] is None and stats["s"]["q3"] == 1.0
    assert stats["e"]["n"] == 0 and stats["e"]["mean"] is None
    assert stats["m"]["n"] == 2 and stats["m"]["mean"] == 3.0
    hist = profile.feature_histograms(df, ["c", "s", "e", "m"]).collect()
    by_feature = {}
    for r in hist:
        by_feature.setdefault(r["feature"], []).append(r["n"])
    assert by_feature["c"] == [3] and by_feature["s"] == [1] and "e" not in by_feature
    assert sum(by_feature["m"]) == 2
    corr = profile.feature_correlations(df, ["c", "m"]).collect()[0]
    assert corr["n"] == 2 and corr["r"] is None


# Made-up label and score of eight scored rows.
SCORED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.4), (1, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        [(0, bool(y), s, 1.0 if s > 0.5 else 0.0) for y, s in SCORED],
        "run int, is_positive boolean, score double, prediction double",
    )


def test_areas_on_scores(scored):
    areas = ev.curve_areas(ev.curve_points(scored, ["run"]), ["run"]).collect()[0]
    assert areas["area_under_roc"] == pytest.approx(0.78125)
    assert areas["area_under_pr"] == pytest.approx(0.79375)
    assert areas["average_precision"] == pytest.approx(0.770833, abs=1e-6)


def test_metrics_on_hard_predictions(scored):
    hard = ev.hard_label_auroc(scored, ["run"], F.col("prediction") == 1).collect()[0]
    assert hard["hard_label_auroc"] == pytest.approx(0.75)
    ap = ev.average_precision(scored, ["run"], "prediction").collect()[0]
    assert ap["average_precision"] == pytest.approx(0.6875)


def test_classification_report(spark, scored):
    rows = scored.select(
        "run",
        F.when(F.col("is_positive"), "P").otherwise("N").alias("quality"),
        F.when(F.col("prediction") == 1, "P").otherwise("N").alias("predicted_label"),
    )
    labels = spark.createDataFrame([(0, ["N", "P"])], "run int, labels array<string>")
    report = ev.classification_report(ev.confusion_matrix(rows, ["run"], labels), ["run"]).collect()
    assert {r["class_label"] for r in report} == {"N", "P", "macro avg", "weighted avg"}
    for r in report:
        assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == pytest.approx((0.75, 0.75, 0.75, 0.75))


def brute_force_auroc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auroc_equals_pairwise_count_with_ties_and_many_groups(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for run in range(6):
        n = int(rng.integers(1, 300))
        labels = rng.random(n) < 0.4
        scores = np.round(rng.random(n) * (labels + 1.5), 1)  # coarse, so ties are common
        rows += [(run, bool(y), float(s)) for y, s in zip(labels, scores)]
        expected[run] = brute_force_auroc(labels, scores)
    df = spark.createDataFrame(rows, "run int, is_positive boolean, score double")
    got = {r["run"]: r["area_under_roc"] for r in ev.area_under_roc(df, ["run"]).collect()}
    for run, want in expected.items():
        if want is None:
            assert got[run] is None
        else:
            assert got[run] == pytest.approx(want)
    binned = {r["run"]: r["area_under_roc"] for r in ev.binned_area_under_roc(df, ["run"], max_points=4).collect()}
    assert all(0.0 <= v <= 1.0 for v in binned.values() if v is not None)


def test_all_tied_and_single_class(spark):
    tied = spark.createDataFrame([(0, True, 0.5), (0, False, 0.5), (1, True, 0.7)], "run int, is_positive boolean, score double")
    got = {r["run"]: r for r in ev.curve_areas(ev.curve_points(tied, ["run"]), ["run"]).collect()}
    assert got[0]["area_under_roc"] == pytest.approx(0.5)
    assert got[1]["area_under_roc"] is None
    assert got[1]["area_under_pr"] == pytest.approx(1.0)


LINES = [
    # Made-up landed lines: good, CR-terminated, header, empty, short, extra field, bad numbers.
    (1, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;Poor"),
    (2, "7.3;0.65;0.0;1.2;0.065;15.0;21.0;0.9946;3.39;0.47;10.0;Excellent\r"),
    (3, ";".join(FEATURES) + ";quality"),
    (4, ""),
    (5, "4.5"),
    (6, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;Poor;extra"),
    (7, "x;0,7;nan;inf; 1.9 ;0.076;11;34;0.9978;3.51;0.56;1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [(i, "f.csv", i, text) for i, text in LINES], "line_id bigint, source_file string, line_no int, line string"
    )


def test_parse_lines_is_permissive(lines):
    got = {r["line_id"]: r for r in delimited.parse_lines(lines).collect()}
    assert sorted(got) == [1, 2, 5, 6, 7]
    assert got[2]["quality"] == "Excellent" and got[2]["alcohol"] == 10.0
    assert got[5]["fixedacidity"] == 4.5 and got[5]["quality"] is None
    assert got[6]["quality"] == "Poor"
    seven = got[7]
    assert [seven[f] for f in FEATURES[:6]] == [None, None, None, None, 1.9, 0.076]
    assert seven["quality"] == "1"


def test_malformed_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in delimited.flag_malformed_lines(lines).collect()}
    assert got == {3: "header", 4: "empty", 5: "field_count", 6: "field_count", 7: "bad_number"}


EXAMPLE = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4"


@pytest.mark.parametrize(
    "payload, ok",
    [
        ('{"feature": "%s"}' % EXAMPLE, True),
        ('{"feature": "%s;Poor"}' % EXAMPLE, True),
        ('{"feature": "%s", "extra": 1}' % EXAMPLE, True),
        ('{"feature": "7.4;0.7"}', False),
        ('{"feature": ""}', False),
        ('{"feature": null}', False),
        ('{"Feature": "%s"}' % EXAMPLE, False),
        ('{"feature": "%s"}' % EXAMPLE.replace("0.7", "abc"), False),
        ('{"feature": "%s"}' % EXAMPLE.replace("0.7", "nan"), False),
        ('{"feature": "%s"}' % EXAMPLE.replace("0.7", "inf"), False),
        ('{"feature": "7.4;0.7;0;1.9', False),
        ('{"feature": "%s"} xyz' % EXAMPLE, False),
        ('{"feature": "%s"}{"a' % EXAMPLE, False),
        ('{"feature": "%s"}, {"a": 1}' % EXAMPLE, False),
        ('{"feature": "%s"}] xyz' % EXAMPLE, False),
        ('{"feature": "%s"}} xyz' % EXAMPLE, False),
        (None, False),
    ],
)
def test_request_payloads(spark, payload, ok):
    # Made-up request payloads.
    df = spark.createDataFrame([(1, payload)], "request_id bigint, payload string")
    row = requests.parse_request_payloads(df).collect()[0]
    if ok:
        assert row["error"] is None
        assert [row[f] for f in FEATURES] == [float(x) for x in EXAMPLE.split(";")]
    else:
        assert row["error"]
        assert all(row[f] is None for f in FEATURES)


def test_no_nan_reaches_outputs(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (3.0,)], "x double")
    row = profile.describe_features(df, ["x"]).collect()[0]
    assert not math.isnan(row["mean"]) and row["mean"] == 2.0


def test_delimited_reader_is_permissive(spark, tmp_path):
    # Made-up delimited lines: a whole number, a decimal where an integer could be, a bad field,
    # an empty grade and a short line.
    (tmp_path / "part.csv").write_text("1.5;11;A\n2.5;15.0;B\n3.5;5.5;1\nx;7;\n4.5\n")
    rows = delimited.read_delimited(spark, str(tmp_path), "a double, b double, c string").collect()
    got = sorted(((r["a"] is None, r["a"] or 0), r["b"], r["c"]) for r in rows)
    assert got == sorted([
        ((False, 1.5), 11.0, "A"), ((False, 2.5), 15.0, "B"), ((False, 3.5), 5.5, "1"),
        ((True, 0), 7.0, None), ((False, 4.5), None, None),
    ])
    inferred = delimited.read_delimited_inferred(spark, str(tmp_path), ["a", "b", "c"])
    assert inferred.columns == ["a", "b", "c"]
    assert dict(inferred.dtypes)["b"] == "double"


def test_constant_groups_are_exact(spark):
    # Made-up grades: one with a constant value that sums inexactly, one with a spread.
    df = spark.createDataFrame(
        [(0.1, "Excellent")] * 3 + [(1.0, "Poor"), (2.0, "Poor"), (4.0, "Poor")], "x double, quality string"
    )
    stats = {r["quality"]: r for r in profile.describe_features_by_class(df, ["x"]).collect()}
    assert stats["Excellent"]["mean"] == 0.1 and stats["Excellent"]["std"] == 0.0
    curves = {r["quality"] for r in profile.class_densities(df, ["x"]).collect()}
    assert curves == {"Poor"}
