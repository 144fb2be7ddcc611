"""Training and tuning jobs for the wine-grade random forest.

``train_forest`` is the single fit: clean landed lines, split about 70/30,
fit 10 trees of depth 15 with Gini impurity, report hold-out AUROC and AUPR
and save the model.  The tuning jobs search tree count and depth: one by
2-fold cross-validated AUROC on the sample table, one by 3-fold
grade-stratified accuracy after repairing grade 1 and an exact 80/20 split.
Each refits the best cell on all training rows and keeps a report table.
``train_boosted_trees`` fits boosted trees on the rows of the single fit and
saves whichever model serves the test rows better.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.grades import is_missing_grade
from oenolab.functions.numbers import all_present
from oenolab.operators import cleaning, evaluation as ev, forest, sampling
from oenolab.operators.stump import eligible_rows
from oenolab.schema import FEATURES, LABEL
from oenolab.session import path_exists, shared_dir
from oenolab.sources.delimited import parse_complete_records
from oenolab.sources.tables import SEARCH_GRIDS, TASTING_LINES, WINE_SAMPLES, read_table, table_path

TRAIN_FRACTION = 0.7
SPLIT_SEED = 7
FOLD_SEED = 11
EXACT_SPLIT_SEED = 30
SEARCH_PARALLELISM = 3
#: Fits that run side by side keep the cores busy with fewer partitions each, and so merge fewer counts per tree node.
MIN_SEARCH_PARTITIONS = 4

_RUN = "_run"


@dataclass
class TrainingResult:
    """A fitted model, where it was saved, and its hold-out report (one row)."""

    model: PipelineModel
    model_path: str
    labels: list[str]
    report: DataFrame


@dataclass
class SearchResult:
    """Per-cell search metrics, the refitted best model and its test report (``REPORT``)."""

    cells: DataFrame
    best_model: PipelineModel
    model_path: str | None
    report: DataFrame


#: One number of a test report. ``class_label`` is 'all' for numbers of the whole test part.
REPORT = "class_label string, metric string, value double"


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed lines graded Excellent or Poor with all features present."""
    return parse_complete_records(read_table(spark, tables_dir, TASTING_LINES))


def _scored_for_metrics(scored: DataFrame, positive_label: str) -> DataFrame:
    return scored.select(
        F.lit(0).alias(_RUN),
        F.coalesce(F.col(LABEL) == F.lit(positive_label), F.lit(False)).alias("is_positive"),
        F.get("probability", 1).alias("score"),
        F.col("prediction"),
    )


def holdout_areas(scored: DataFrame, positive_label: str) -> tuple[float | None, float | None]:
    """Exact AUROC and trapezoid AUPR of scored rows, positive class at index 1.

    The scored rows are reduced once to their label and score and kept
    while the curve is built, so the model scores each row once.
    """
    rows = _scored_for_metrics(scored, positive_label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        got = ev.curve_areas(ev.curve_points(rows, [_RUN]), [_RUN]).first()
    finally:
        rows.unpersist()
    return (got["area_under_roc"], got["area_under_pr"]) if got else (None, None)


def fit_forest_with_holdout(
    records: DataFrame,
    key: str,
    model_path: str,
    num_trees: int = forest.DEFAULT_TREES,
    max_depth: int = forest.DEFAULT_DEPTH,
    impurity: str = forest.DEFAULT_IMPURITY,
    seed: int = forest.DEFAULT_SEED,
    split_seed: int = SPLIT_SEED,
) -> TrainingResult:
    """Split records about 70/30 by ``key``, fit, save and evaluate on the test part."""
    spark = records.sparkSession
    shared_dir(spark)  # the forest checkpoints its node-id cache there
    split = sampling.random_split(records, TRAIN_FRACTION, split_seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        pipeline, _ = forest.forest_pipeline(num_trees, max_depth, impurity, seed)
        model = pipeline.fit(forest.spread_for_training(train))
        forest.save_model(model, model_path)
        labels = forest.model_labels(model)
        positive = labels[1] if len(labels) > 1 else None
        auroc, aupr = holdout_areas(forest.score(model, test), positive) if positive else (None, None)
        sizes = split.agg(F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te")).first()
    finally:
        split.unpersist()
    report = spark.createDataFrame(
        [(num_trees, max_depth, positive, sizes["tr"], sizes["te"], auroc, aupr)],
        "num_trees int, max_depth int, positive_label string, train_rows bigint, test_rows bigint, "
        "area_under_roc double, area_under_pr double",
    )
    return TrainingResult(model, model_path, labels, report)


def table_stamp(spark: SparkSession, path: str) -> str:
    """A short name for a table's present content: its path, size and modification time, hashed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    stamp = f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return hashlib.md5(stamp.encode()).hexdigest()[:16]


def default_model_path(spark: SparkSession, tables_dir: str, kind: str = "forest") -> str:
    """Where the single-fit model of a table folder is kept, below the shared folder. A changed table gets a new model."""
    return f"{shared_dir(spark).rstrip('/')}/models/{kind}-{table_stamp(spark, table_path(tables_dir, TASTING_LINES))}"


def train_forest_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> TrainingResult:
    """The single-fit training job over the landed lines; saves with overwrite."""
    path = model_path or default_model_path(spark, tables_dir)
    return fit_forest_with_holdout(landed_records(spark, tables_dir), "line_id", path)


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save the default forest; return its one-row report."""
    return train_forest_job(spark, tables_dir).report


def saved_forest(spark: SparkSession, tables_dir: str) -> str:
    """Path of the model the training job saves for this table folder, training it if absent."""
    path = default_model_path(spark, tables_dir)
    if not forest.is_saved(spark, path):
        train_forest_job(spark, tables_dir, path)
    return path


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the saved single-fit forest of this table folder."""
    model = forest.load_model(saved_forest(spark, tables_dir))
    return forest.feature_importances(model, spark)


def _grid(spark: SparkSession, tables_dir: str, grid_name: str) -> list[tuple[int, int, int]]:
    """The nine (cell_no, num_trees, max_depth) cells of a named grid, in cell order."""
    rows = (
        read_table(spark, tables_dir, SEARCH_GRIDS)
        .where(F.col("grid_name") == grid_name)
        .select("cell_no", "num_trees", "max_depth")
        .distinct()
        .orderBy("cell_no")
        .collect()
    )
    return [(r["cell_no"], r["num_trees"], r["max_depth"]) for r in rows]


def _cells(spark: SparkSession, grid: list[tuple[int, int, int]], metrics: list[float], metric_name: str) -> DataFrame:
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -grid[i][0]))
    rows = [(c, t, d, float(m), i == best) for i, ((c, t, d), m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, f"cell_no int, num_trees int, max_depth int, {metric_name} double, is_best boolean")


def mean_fold_metrics(train: DataFrame, grid: Sequence[tuple], evaluator, label_order: str, n_folds: int, seed: int) -> list[float]:
    """The evaluator's mean over the folds for each (cell_no, num_trees, max_depth) of ``grid``.

    ``train`` has the column ``fold``. Each fold is scored by a forest fitted on the other folds, grade indices
    included. Cells that differ only in depth share one fit, of the deepest, whose trees are cut for the others.
    ``SEARCH_PARALLELISM`` fits run at once, each in a thread with job properties of its own.
    """
    spark = train.sparkSession
    shared_dir(spark)  # the forest checkpoints its node-id cache there

    depths: dict[int, set[int]] = {}
    for _, trees, depth in grid:
        depths.setdefault(trees, set()).add(depth)

    def fit_and_test(trees: int, fold: int) -> dict[int, float]:
        pipeline, _ = forest.forest_pipeline(trees, max(depths[trees]), label_order=label_order, seed=seed)
        fitted = pipeline.fit(train.where(F.col("fold") != fold))
        test = train.where(F.col("fold") == fold)
        return {depth: evaluator.evaluate(x.transform(test)) for depth, x in forest.cut_to_depths(fitted, depths[trees]).items()}

    with ThreadPoolExecutor(SEARCH_PARALLELISM) as pool:
        running = {
            trees: [pool.submit(inheritable_thread_target(spark)(fit_and_test), trees, fold) for fold in range(n_folds)]
            for trees in sorted(depths, reverse=True)
        }
        return [sum(x.result()[depth] for x in running[trees]) / n_folds for _, trees, depth in grid]


def _best_cell(grid: Sequence[tuple], metrics: list[float]) -> tuple:
    """The cell with the highest metric, the first of equals."""
    return max(zip(metrics, grid, strict=True), key=lambda x: (x[0], -x[1][0]))[1]


def _refitted(train: DataFrame, cell: tuple, label_order: str) -> PipelineModel:
    """A forest of the winning cell on all training rows. It is fitted alone, so its rows are dealt into more partitions."""
    pipeline, _ = forest.forest_pipeline(cell[1], cell[2], label_order=label_order, seed=forest.DEFAULT_SEED)
    rows = forest.spread_for_training(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _report(spark: SparkSession, cell: tuple, test_rows: int, metrics: dict[str, float | None], classes: Sequence = ()) -> DataFrame:
    """The winning cell, the test metrics, and the per-class numbers of a classification report as one table."""
    whole = {"num_trees": cell[1], "max_depth": cell[2], "test_rows": test_rows} | metrics
    rows = [("all", name, None if value is None else float(value)) for name, value in whole.items()]
    rows += [(x["class_label"], name, float(x[name])) for x in classes for name in ("precision", "recall", "f1", "support")]
    return spark.createDataFrame(rows, REPORT)


def tune_forest_cv_auroc_job(spark: SparkSession, tables_dir: str, grid_name: str = "spark_example", model_path: str | None = None) -> SearchResult:
    """Grid search by mean AUROC over two random folds of the 70% training part."""
    data = eligible_rows(read_table(spark, tables_dir, WINE_SAMPLES))
    split = sampling.random_split(data, TRAIN_FRACTION, SPLIT_SEED)
    train = sampling.random_folds(split.where(F.col("split") == "train").drop("split"), 2, FOLD_SEED)
    train = forest.spread_for_training(train, least=MIN_SEARCH_PARTITIONS).persist(StorageLevel.MEMORY_AND_DISK)
    grid = _grid(spark, tables_dir, grid_name)
    evaluator = BinaryClassificationEvaluator(
        labelCol=forest.LABEL_INDEX, rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
    )
    try:
        metrics = mean_fold_metrics(train, grid, evaluator, "frequencyDesc", 2, forest.DEFAULT_SEED)
        cell = _best_cell(grid, metrics)
        best = _refitted(train, cell, "frequencyDesc")
    finally:
        train.unpersist()
    path = model_path or f"{shared_dir(spark).rstrip('/')}/models/tuned-cv-auroc"
    forest.save_model(best, path)
    test = split.where(F.col("split") == "test").drop("split")
    auroc, aupr = holdout_areas(forest.score(best, test), forest.model_labels(best)[1])
    report = _report(spark, cell, test.count(), {"area_under_roc": auroc, "area_under_pr": aupr})
    return SearchResult(_cells(spark, grid, metrics, "mean_auroc"), best, path, report)


def tune_forest_cv_auroc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 2-fold AUROC per grid cell, with the best cell marked."""
    return _run_tuning(spark, tables_dir, "tune_forest_cv_auroc").cells


def stratified_search_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples after repairing grade 1, with a present grade and all features present."""
    repaired = cleaning.repair_invalid_labels(read_table(spark, tables_dir, WINE_SAMPLES))
    return repaired.where(~is_missing_grade(F.col(LABEL)) & all_present(FEATURES))


def stratified_test_report(model: PipelineModel, test: DataFrame, cell: tuple) -> DataFrame:
    """The classification report of a model's predicted grades, with their AUROC and average precision."""
    spark, labels = test.sparkSession, forest.model_labels(model)
    scored = forest.score(model, test).select(
        F.lit(0).alias(_RUN),
        F.col(LABEL).alias("quality"),
        "predicted_label",
        F.coalesce(F.col(LABEL) == F.lit(labels[1]), F.lit(False)).alias("is_positive"),
        F.when(F.col("prediction") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("hard_score"),
    )
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_sets = spark.createDataFrame([(0, labels)], f"{_RUN} int, labels array<string>")
        classes = ev.classification_report(ev.confusion_matrix(scored, [_RUN], label_sets), [_RUN]).collect()
        hard = ev.hard_label_auroc(scored, [_RUN], F.col("hard_score") == 1).first()
        precision = ev.average_precision(scored, [_RUN], "hard_score").first()
        metrics = {
            "accuracy": classes[0]["accuracy"] if classes else None,
            "hard_label_auroc": hard["hard_label_auroc"] if hard else None,
            "average_precision": precision["average_precision"] if precision else None,
        }
        return _report(spark, cell, scored.count(), metrics, classes)
    finally:
        scored.unpersist()


def tune_forest_stratified_job(spark: SparkSession, tables_dir: str, grid_name: str = "sklearn_example") -> SearchResult:
    """Grid search by mean accuracy over three grade-stratified folds of an exact 80/20 split."""
    data = stratified_search_data(spark, tables_dir).select(*FEATURES, LABEL)
    split = sampling.exact_split(data, 0.2, EXACT_SPLIT_SEED).persist(StorageLevel.MEMORY_AND_DISK)
    train = sampling.stratified_folds(split.where(F.col("split") == "train").drop("split"), 3, EXACT_SPLIT_SEED)
    train = forest.spread_for_training(train, least=MIN_SEARCH_PARTITIONS).persist(StorageLevel.MEMORY_AND_DISK)
    grid = _grid(spark, tables_dir, grid_name)
    evaluator = MulticlassClassificationEvaluator(labelCol=forest.LABEL_INDEX, metricName="accuracy")
    try:
        metrics = mean_fold_metrics(train, grid, evaluator, "alphabetAsc", 3, forest.DEFAULT_SEED)
        cell = _best_cell(grid, metrics)
        best = _refitted(train, cell, "alphabetAsc")
        report = stratified_test_report(best, split.where(F.col("split") == "test").drop("split"), cell)
    finally:
        train.unpersist()
        split.unpersist()
    return SearchResult(_cells(spark, grid, metrics, "mean_accuracy"), best, None, report)


def tune_forest_stratified_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold stratified accuracy per cell of the example grid."""
    return _run_tuning(spark, tables_dir, "tune_forest_stratified_accuracy").cells


def tune_forest_notebook_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stratified-accuracy search over the notebook's fixed grid."""
    return _run_tuning(spark, tables_dir, "tune_forest_notebook_grid").cells


TUNING_JOBS = {
    "tune_forest_cv_auroc": tune_forest_cv_auroc_job,
    "tune_forest_stratified_accuracy": lambda spark, tables_dir: tune_forest_stratified_job(spark, tables_dir, "sklearn_example"),
    "tune_forest_notebook_grid": lambda spark, tables_dir: tune_forest_stratified_job(spark, tables_dir, "notebook_fixed"),
}


def _report_path(spark: SparkSession, tables_dir: str, job: str) -> str:
    stamps = "-".join(table_stamp(spark, table_path(tables_dir, x)) for x in (WINE_SAMPLES, SEARCH_GRIDS))
    return f"{shared_dir(spark).rstrip('/')}/tuning-reports/{job}-{stamps}"


def _run_tuning(spark: SparkSession, tables_dir: str, job: str) -> SearchResult:
    """Runs a tuning job and keeps its report as a table below the shared folder."""
    result = TUNING_JOBS[job](spark, tables_dir)
    result.report.coalesce(1).write.mode("overwrite").parquet(_report_path(spark, tables_dir, job))
    return result


def tuning_test_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each tuning job reports: the winning trees and depth, and the refitted forest's test metrics.

    Reports that the jobs have kept for the present tables are read; missing ones are made by running their job.
    """
    reports = []
    for job in TUNING_JOBS:
        path = _report_path(spark, tables_dir, job)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            _run_tuning(spark, tables_dir, job)
        reports.append(spark.read.schema(REPORT).parquet(path).select(F.lit(job).alias("tuning_job"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def fit_better_model(records: DataFrame, key: str, model_path: str) -> DataFrame:
    """Fits the forest and boosted trees on the same training rows, saves the one with the higher AUROC, and reports both.

    The parts are those of :func:`fit_forest_with_holdout`. The forest is saved when both are equal, and when the test
    part lacks a grade, which leaves the areas NULL.
    """
    spark = records.sparkSession
    shared_dir(spark)
    split = sampling.random_split(records, TRAIN_FRACTION, SPLIT_SEED, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = forest.spread_for_training(split.where(F.col("split") == "train").drop("split"))
        test = split.where(F.col("split") == "test").drop("split")
        sizes = train.count(), test.count()
        pipelines = {"forest": forest.forest_pipeline()[0], "boosted_trees": forest.boosted_pipeline()}
        models = {name: x.fit(train) for name, x in pipelines.items()}
        positive = forest.model_labels(models["forest"])[1]
        areas = {name: holdout_areas(forest.score(x, test), positive) for name, x in models.items()}
    finally:
        split.unpersist()
    better = max(models, key=lambda x: (areas[x][0] or 0.0, x == "forest"))
    forest.save_model(models[better], model_path)
    rows = [(name, positive, *sizes, *areas[name], name == better) for name in models]
    return spark.createDataFrame(
        rows,
        "model string, positive_label string, train_rows bigint, test_rows bigint, "
        "area_under_roc double, area_under_pr double, is_saved boolean",
    )


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare boosted trees with the forest on the landed lines, and save the better model."""
    return fit_better_model(landed_records(spark, tables_dir), "line_id", default_model_path(spark, tables_dir, "better"))
