"""Every job whose result SQL can state is compared with that SQL run on DuckDB.

Each pair is run on the smallest scale and on the table copy with NULLs,
repeated rows and repeated keys.  Doubles are compared to 6 places.
"""

from __future__ import annotations

import pytest

from table_checks import as_bag, duck_over
from oenolab.plans import cleaning, counts, explore, features, holdout, lines, profiling, requests, sampling, setup

PAIRS = {
    "drop_invalid_labels": (cleaning.drop_invalid_labels, cleaning.VALID_SAMPLES_SQL),
    "filter_class": (cleaning.filter_class, cleaning.EXCELLENT_SAMPLES_SQL),
    "repair_invalid_labels": (cleaning.repair_invalid_labels, cleaning.REPAIRED_SAMPLES_SQL),
    "latest_sample_per_id": (cleaning.latest_sample_per_id, cleaning.LATEST_SAMPLE_PER_ID_SQL),
    "late_loads_by_winery": (counts.late_loads_by_winery, counts.LATE_LOADS_BY_WINERY_SQL),
    "retest_grade_changes": (counts.retest_grade_changes, counts.RETEST_GRADE_CHANGES_SQL),
    "lot_code_spellings": (cleaning.lot_code_spellings, cleaning.LOT_CODE_SPELLINGS_SQL),
    "row_count": (counts.row_count, counts.ROW_COUNT_SQL),
    "label_counts": (counts.label_counts, counts.LABEL_COUNTS_SQL),
    "class_summary": (counts.class_summary, counts.CLASS_SUMMARY_SQL),
    "distinct_labels": (counts.distinct_labels, counts.DISTINCT_LABELS_SQL),
    "class_summary_by_winery": (counts.class_summary_by_winery, counts.CLASS_SUMMARY_BY_WINERY_SQL),
    "area_under_roc_by_run": (holdout.area_under_roc_by_run, holdout.AREA_UNDER_ROC_SQL),
    "area_under_pr_by_run": (holdout.area_under_pr_by_run, holdout.AREA_UNDER_PR_SQL),
    "hard_label_auroc_by_run": (holdout.hard_label_auroc_by_run, holdout.HARD_LABEL_AUROC_SQL),
    "confusion_matrix_by_run": (holdout.confusion_matrix_by_run, holdout.CONFUSION_MATRIX_SQL),
    "roc_curve_by_run": (holdout.roc_curve_by_run, holdout.ROC_CURVE_SQL),
    "pr_curve_by_run": (holdout.pr_curve_by_run, holdout.PR_CURVE_SQL),
    "decode_holdout_predictions": (holdout.decode_holdout_predictions, holdout.DECODE_HOLDOUT_SQL),
    "best_run_per_recipe": (holdout.best_run_per_recipe, holdout.BEST_RUN_PER_RECIPE_SQL),
    "auroc_confidence_by_run": (holdout.auroc_confidence_by_run, holdout.AUROC_CONFIDENCE_SQL),
    "calibration_by_run": (holdout.calibration_by_run, holdout.CALIBRATION_SQL),
    "request_delay_quantiles_by_client": (requests.request_delay_quantiles_by_client, requests.REQUEST_DELAY_QUANTILES_SQL),
    "describe_features": (profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    "describe_features_by_class": (profiling.describe_features_by_class, profiling.DESCRIBE_FEATURES_BY_CLASS_SQL),
    "feature_histograms": (profiling.feature_histograms, profiling.FEATURE_HISTOGRAMS_SQL),
    "box_stats_by_class": (profiling.box_stats_by_class, profiling.BOX_STATS_BY_CLASS_SQL),
    "outlier_samples": (profiling.outlier_samples, profiling.OUTLIER_SAMPLES_SQL),
    "pair_bin_counts": (profiling.pair_bin_counts, profiling.PAIR_BIN_COUNTS_SQL),
    "class_densities": (profiling.class_densities, profiling.CLASS_DENSITIES_SQL),
    "feature_correlations": (profiling.feature_correlations, profiling.FEATURE_CORRELATIONS_SQL),
    "feature_drift": (profiling.feature_drift, profiling.FEATURE_DRIFT_SQL),
    "redundant_feature_pairs": (profiling.redundant_feature_pairs, profiling.REDUNDANT_FEATURE_PAIRS_SQL),
    "bernoulli_sample_half": (sampling.bernoulli_sample_half, sampling.BERNOULLI_SAMPLE_HALF_SQL),
    "random_split_70_30": (sampling.random_split_70_30, sampling.RANDOM_SPLIT_70_30_SQL),
    "random_folds": (sampling.random_folds, sampling.RANDOM_FOLDS_SQL),
    "split_class_balance": (sampling.split_class_balance, sampling.SPLIT_CLASS_BALANCE_SQL),
    "index_labels_by_frequency": (features.index_labels_by_frequency, features.INDEX_LABELS_BY_FREQUENCY_SQL),
    "index_labels_alphabetically": (features.index_labels_alphabetically, features.INDEX_LABELS_ALPHABETICALLY_SQL),
    "assemble_feature_vectors": (features.assemble_feature_vectors, features.ASSEMBLE_FEATURE_VECTORS_SQL),
    "fit_one_split_stump": (features.fit_one_split_stump, features.FIT_ONE_SPLIT_STUMP_SQL),
    "parse_tasting_lines": (lines.parse_tasting_lines, lines.PARSE_TASTING_LINES_SQL),
    "flag_malformed_lines": (lines.flag_malformed_lines, lines.FLAG_MALFORMED_LINES_SQL),
    "line_quality_by_file": (lines.line_quality_by_file, lines.LINE_QUALITY_BY_FILE_SQL),
    "parse_request_features": (requests.parse_request_features, requests.PARSE_REQUEST_FEATURES_SQL),
    "request_errors_by_client": (requests.request_errors_by_client, requests.REQUEST_ERRORS_BY_CLIENT_SQL),
    "request_delay_by_client": (requests.request_delay_by_client, requests.REQUEST_DELAY_BY_CLIENT_SQL),
    "publish_unlabelled_table": (setup.publish_unlabelled_table, setup.PUBLISHED_UNLABELLED_SQL),
    "explore_wine_quality": (explore.explore_wine_quality, explore.EXPLORE_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def duck(tables):
    return duck_over(tables)


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_over(odd_tables)


def _check(spark, folder, con, name):
    job, sql = PAIRS[name]
    got = job(spark, folder)
    want = con.execute(sql).fetchall()
    rows = got.collect()
    assert len(rows) == len(want), f"{name}: {len(rows)} rows, SQL gives {len(want)}"
    assert as_bag(rows) == as_bag(want), name


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, tables, duck, name):
    _check(spark, tables, duck, name)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_odd_rows(spark, odd_tables, odd_duck, name):
    _check(spark, odd_tables, odd_duck, name)
