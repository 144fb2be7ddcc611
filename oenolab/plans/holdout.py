"""Evaluation jobs over the scored hold-out rows of past training runs.

Per run, the positive class is the run's label at index 1, a row counts when
its true grade is one of the run's two labels, and its score is the
probability at index 1.  Runs missing from the run table are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.operators import evaluation as ev
from oenolab.operators.joins import join_small
from oenolab.sources.tables import MODEL_RUNS, SCORED_HOLDOUT, read_table

KEYS = ["run_id"]

# Counted rows with their score and positive flag, as a DuckDB CTE.
COUNTED_ROWS_CTE = """
WITH counted AS (
  SELECT h.run_id, h.sample_id, h.quality, h.prediction, h.probability[2] AS score,
         r.labels, r.labels[2] AS positive_label,
         (h.quality = r.labels[2]) AS is_positive,
         r.labels[CAST(h.prediction AS INTEGER) + 1] AS predicted_label
  FROM scored_holdout h JOIN model_runs r USING (run_id)
  WHERE list_contains(r.labels, h.quality)
),
pts AS (
  SELECT run_id, score, count(*) FILTER (WHERE is_positive) AS pos, count(*) FILTER (WHERE NOT is_positive) AS neg
  FROM counted GROUP BY run_id, score
),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY run_id) AS total_pos, sum(neg) OVER (PARTITION BY run_id) AS total_neg
  FROM pts WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
"""

# Exact trapezoid AUROC per run.
AREA_UNDER_ROC_SQL = COUNTED_ROWS_CTE + """
SELECT run_id, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         least(1.0, greatest(0.0, sum((neg / total_neg) * (2 * cum_pos - pos) / (2 * total_pos)))) END AS area_under_roc
FROM cum GROUP BY run_id
"""

# Trapezoid AUPR per run, starting at recall 0 with the first precision.
AREA_UNDER_PR_SQL = COUNTED_ROWS_CTE + """
SELECT run_id, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 THEN least(1.0, greatest(0.0, sum(
         (pos / total_pos) * (cum_pos / (cum_pos + cum_neg)
           + CASE WHEN cum_pos - pos + cum_neg - neg > 0
                  THEN (cum_pos - pos) / (cum_pos - pos + cum_neg - neg)
                  ELSE cum_pos / (cum_pos + cum_neg) END) / 2))) END AS area_under_pr
FROM cum GROUP BY run_id
"""

# AUROC of hard predictions: mean of TPR and TNR.
HARD_LABEL_AUROC_SQL = COUNTED_ROWS_CTE + """
SELECT run_id,
  CASE WHEN count(*) FILTER (WHERE is_positive) > 0 AND count(*) FILTER (WHERE NOT is_positive) > 0 THEN
    (count(*) FILTER (WHERE is_positive AND prediction = 1) / count(*) FILTER (WHERE is_positive)
     + count(*) FILTER (WHERE NOT is_positive AND prediction <> 1) / count(*) FILTER (WHERE NOT is_positive)) / 2
  END AS hard_label_auroc
FROM counted GROUP BY run_id
"""

# Four confusion cells per run.
CONFUSION_MATRIX_SQL = COUNTED_ROWS_CTE + """
, cells AS (
  SELECT DISTINCT c.run_id, a.actual_label, p.predicted_label
  FROM counted c, unnest(c.labels) AS a(actual_label), unnest(c.labels) AS p(predicted_label)
)
SELECT cells.run_id, cells.actual_label, cells.predicted_label,
       CAST(count(counted.run_id) AS BIGINT) AS n
FROM cells LEFT JOIN counted
  ON counted.run_id = cells.run_id AND counted.quality = cells.actual_label
 AND counted.predicted_label = cells.predicted_label
GROUP BY ALL
"""

# ROC curve points.
ROC_CURVE_SQL = COUNTED_ROWS_CTE + """
SELECT run_id, score AS threshold, cum_neg / total_neg AS fpr, cum_pos / total_pos AS tpr,
       CAST(pos + neg AS BIGINT) AS n_at
FROM cum WHERE total_pos > 0 AND total_neg > 0
"""

# Precision-recall curve points.
PR_CURVE_SQL = COUNTED_ROWS_CTE + """
SELECT run_id, score AS threshold, cum_pos / total_pos AS recall, cum_pos / (cum_pos + cum_neg) AS precision
FROM cum WHERE total_pos > 0
"""

# Display answers of stored predictions.
DECODE_HOLDOUT_SQL = """
SELECT h.run_id, h.sample_id, r.labels[CAST(h.prediction AS INTEGER) + 1] AS predicted_label,
       CASE r.labels[CAST(h.prediction AS INTEGER) + 1] WHEN 'Excellent' THEN 'Good' WHEN 'Poor' THEN 'Bad' END AS result
FROM scored_holdout h JOIN model_runs r USING (run_id)
"""

# AUROC with its error, from the value of every positive and negative row.
AUROC_CONFIDENCE_SQL = COUNTED_ROWS_CTE + """
, valued AS (
  SELECT run_id, pos, neg, total_pos AS p, total_neg AS q,
         (total_neg - cum_neg + neg / 2) / nullif(total_neg, 0) AS x, (cum_pos - pos / 2) / nullif(total_pos, 0) AS y
  FROM cum
),
each_row AS (
  SELECT run_id, p, q, x, NULL AS y FROM valued, range(CAST(pos AS BIGINT))
  UNION ALL SELECT run_id, p, q, NULL, y FROM valued, range(CAST(neg AS BIGINT))
),
a AS (
  SELECT run_id, CAST(any_value(p) AS BIGINT) AS n_positive, CAST(any_value(q) AS BIGINT) AS n_negative,
         avg(x) AS area, sqrt(var_samp(x) / any_value(p) + var_samp(y) / any_value(q)) AS se
  FROM each_row GROUP BY run_id
)
SELECT run_id, n_positive, n_negative, area AS area_under_roc, se AS standard_error,
       CASE WHEN se IS NOT NULL THEN greatest(0.0, area - 1.96 * se) END AS ci_low,
       CASE WHEN se IS NOT NULL THEN least(1.0, area + 1.96 * se) END AS ci_high
FROM a
"""

# Mean score and share of positives per run and tenth of the score range.
CALIBRATION_SQL = COUNTED_ROWS_CTE + """
, m AS (SELECT run_id, is_positive, CAST(round(score * 1000000) AS BIGINT) AS millionths FROM counted)
SELECT run_id, CAST(least(millionths // 100000, 9) AS INTEGER) AS band, count(*) AS n,
       avg(millionths) / 1000000 AS mean_score, count(*) FILTER (WHERE is_positive) / count(*) AS positive_share
FROM m GROUP BY ALL
"""

# Best run per recipe by exact AUROC, lowest run_id among equals.
BEST_RUN_PER_RECIPE_SQL = "WITH auroc AS (" + AREA_UNDER_ROC_SQL + """)
SELECT recipe, arg_max(run_id, (area_under_roc, -run_id)) AS run_id,
       arg_max(num_trees, (area_under_roc, -run_id)) AS num_trees,
       arg_max(max_depth, (area_under_roc, -run_id)) AS max_depth,
       max(area_under_roc) AS area_under_roc, count(*) AS n_runs
FROM auroc JOIN model_runs USING (run_id)
WHERE area_under_roc IS NOT NULL
GROUP BY recipe
"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, SCORED_HOLDOUT), read_table(spark, tables_dir, MODEL_RUNS)


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdout, runs = _inputs(spark, tables_dir)
    return ev.counted_rows(holdout, runs)


def area_under_roc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUROC of each run's hold-out scores."""
    return ev.area_under_roc(_counted(spark, tables_dir), KEYS)


def auroc_confidence_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's AUROC with its standard error and 95% interval, to tell better runs from lucky ones."""
    return ev.area_under_roc_interval(_counted(spark, tables_dir), KEYS)


def calibration_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's mean score and share of positives per tenth of the score range, to tell whether scores can be read as chances."""
    return ev.calibration(_counted(spark, tables_dir), KEYS)


def area_under_pr_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid AUPR of each run's hold-out scores."""
    return ev.area_under_pr(_counted(spark, tables_dir), KEYS)


def hard_label_auroc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUROC of each run's 0/1 predictions."""
    return ev.hard_label_auroc(_counted(spark, tables_dir), KEYS, F.col("prediction") == 1)


def average_precision_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision on scores and on hard predictions."""
    rows = _counted(spark, tables_dir).withColumn(
        "hard_score", F.when(F.col("prediction") == 1, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    on_scores = ev.average_precision(rows, KEYS, "score", name="ap_scores")
    on_predictions = ev.average_precision(rows, KEYS, "hard_score", name="ap_predictions")
    return on_scores.join(on_predictions, KEYS)


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run by actual and predicted grade, empty cells included."""
    holdout, runs = _inputs(spark, tables_dir)
    return ev.confusion_matrix(ev.counted_rows(holdout, runs), KEYS, runs)


def classification_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1, support, means and accuracy per run."""
    return ev.classification_report(confusion_matrix_by_run(spark, tables_dir), KEYS)


def roc_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's ROC points."""
    return ev.roc_curve(_counted(spark, tables_dir), KEYS)


def pr_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's precision-recall points."""
    return ev.pr_curve(_counted(spark, tables_dir), KEYS)


def binned_area_under_roc_by_run(spark: SparkSession, tables_dir: str, max_points: int = ev.DEFAULT_CURVE_POINTS) -> DataFrame:
    """AUROC per run on a curve of at most ``max_points`` points."""
    return ev.binned_area_under_roc(_counted(spark, tables_dir), KEYS, max_points)


def decode_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prediction indexes decoded through each run's label order."""
    holdout, runs = _inputs(spark, tables_dir)
    return ev.decode_predictions(holdout, runs)


def holdout_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: parameters and every hold-out metric."""
    holdout, runs = _inputs(spark, tables_dir)
    rows = ev.counted_rows(holdout, runs)
    areas = ev.curve_areas(ev.curve_points(rows, KEYS), KEYS)
    hard = ev.hard_label_auroc(rows, KEYS, F.col("prediction") == 1)
    acc = rows.groupBy("run_id").agg(
        (F.count_if(F.col("predicted_label") == F.col("quality")) / F.count(F.lit(1))).alias("accuracy")
    )
    params = runs.select("run_id", "recipe", "num_trees", "max_depth", F.get("labels", 1).alias("positive_label"))
    metrics = areas.withColumnRenamed("average_precision", "ap_scores").join(hard, KEYS).join(acc, KEYS)
    return join_small(metrics, params, KEYS).select(
        "run_id", "recipe", "num_trees", "max_depth", "positive_label", "n",
        "area_under_roc", "area_under_pr", "hard_label_auroc", "ap_scores", "accuracy",
    )


def best_run_per_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipe, the run with the highest AUROC (lowest run id among equals)."""
    holdout, runs = _inputs(spark, tables_dir)
    auroc = ev.area_under_roc(ev.counted_rows(holdout, runs), KEYS).where(F.col("area_under_roc").isNotNull())
    ranked = join_small(auroc, runs.select("run_id", "recipe", "num_trees", "max_depth"), KEYS)
    best = F.max_by(
        F.struct("run_id", "num_trees", "max_depth", "area_under_roc"),
        F.struct(F.col("area_under_roc"), -F.col("run_id")),
    )
    return ranked.groupBy("recipe").agg(best.alias("b"), F.count(F.lit(1)).alias("n_runs")).select(
        "recipe", "b.run_id", "b.num_trees", "b.max_depth", "b.area_under_roc", "n_runs"
    )
