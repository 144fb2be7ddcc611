"""Scoring jobs: batch tables, the labelled table, request tables, model round trip.

Each job loads the saved forest once and scores a whole table in one plan:
scan, assemble, predict, decode and write, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.grades import display_answer, is_binary_grade
from oenolab.operators import cleaning, forest
from oenolab.plans import training
from oenolab.plans.requests import requests_with_deliveries
from oenolab.schema import EXCELLENT, FEATURES, LABEL
from oenolab.session import fresh_dir
from oenolab.sources import requests
from oenolab.sources.tables import (
    SCORE_REQUESTS,
    UNLABELLED_SAMPLES,
    WINE_SAMPLES,
    features_as_double,
    read_table,
    write_parquet,
)

SCORE_COLUMNS = ("probability", "prediction", "predicted_label")


def score_samples(model_path: str, samples: DataFrame, output_path: str) -> DataFrame:
    """Load the model, score every sample row and write them as Parquet (overwrite)."""
    model = forest.load_model(model_path)
    scored = forest.score(model, features_as_double(samples.select("sample_id", *FEATURES)))
    write_parquet(scored, output_path)
    return samples.sparkSession.read.parquet(output_path)


def batch_score_samples(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every unlabelled sample with class probabilities, predicted index and grade."""
    model_path = training.saved_forest(spark, tables_dir)
    out = output_path or fresh_dir(spark, "scored_unlabelled")
    return score_samples(model_path, read_table(spark, tables_dir, UNLABELLED_SAMPLES), out)


def score_labelled_table(model_path: str, samples: DataFrame, output_path: str) -> DataFrame:
    """Score labelled rows with their true grade kept beside the prediction."""
    model = forest.load_model(model_path)
    rows = samples.select("sample_id", LABEL, *[F.col(f).cast("double").alias(f) for f in FEATURES])
    scored = forest.score(model, rows).select("sample_id", LABEL, *SCORE_COLUMNS)
    write_parquet(scored, output_path)
    return samples.sparkSession.read.parquet(output_path)


def score_labelled_samples(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every labelled sample scored, any grade present, the true grade kept."""
    model_path = training.saved_forest(spark, tables_dir)
    out = output_path or fresh_dir(spark, "scored_labelled")
    return score_labelled_table(model_path, read_table(spark, tables_dir, WINE_SAMPLES), out)


def answer_requests(model_path: str, raw_requests: DataFrame) -> DataFrame:
    """One answer per request id: Good or Bad, or NULL with the reason it cannot be scored."""
    model = forest.load_model(model_path)
    per_request = requests_with_deliveries(raw_requests)
    parsed = requests.parse_request_payloads(per_request, keep=("request_id", "client_ref"))
    scored = forest.score(model, parsed)
    return scored.select(
        "request_id",
        "client_ref",
        F.when(F.col("error").isNull(), display_answer(F.col("predicted_label"))).alias("result"),
        "error",
    )


def score_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every scoring request, bad requests kept with an error."""
    model_path = training.saved_forest(spark, tables_dir)
    return answer_requests(model_path, read_table(spark, tables_dir, SCORE_REQUESTS))


def save_load_model_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score with the fitted model, save it twice to one path, load it, score again.

    Both scorings run over the same rows in one plan, so each output row
    holds the saved and the loaded model's answers side by side.
    """
    path = model_path or fresh_dir(spark, "roundtrip_model")
    fitted = training.train_forest_job(spark, tables_dir, path).model
    forest.save_model(fitted, path)
    loaded = forest.load_model(path)
    if forest.model_labels(loaded) != forest.model_labels(fitted):
        raise ValueError("the loaded model has another label order than the saved one")
    samples = features_as_double(read_table(spark, tables_dir, UNLABELLED_SAMPLES).select("sample_id", *FEATURES))
    both = forest.score(loaded, forest.score(fitted, samples, prefix="saved_"), prefix="loaded_")
    from oenolab.functions.numbers import all_present

    return both.where(all_present(FEATURES)).select(
        "sample_id",
        F.col("saved_prediction").alias("prediction_saved"),
        F.col("loaded_prediction").alias("prediction_loaded"),
        F.col("saved_probability").alias("probability_saved"),
        F.col("loaded_probability").alias("probability_loaded"),
    )


def score_drift(model_path: str, unlabelled: DataFrame, labelled: DataFrame, key: str = "winery_id") -> DataFrame:
    """Per key: the share of unlabelled samples scored Excellent next to the labelled Excellent share.

    Unlabelled samples count once per sample id (rows equal in it are
    copies) and only when all features are present.  Labelled samples count
    once, by their latest analysis, when that grade is Excellent or Poor.
    Both sides are per-key aggregates that combine map-side, so only two
    small tables are joined.
    """
    model = forest.load_model(model_path)
    samples = features_as_double(unlabelled.dropDuplicates(["sample_id"]).select("sample_id", key, *FEATURES))
    scored = forest.score(model, samples).where(F.col("predicted_label").isNotNull())
    predicted = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("predicted_label") == F.lit(EXCELLENT)).alias("n_scored_excellent"),
    )
    latest = cleaning.latest_per_key(labelled).where(is_binary_grade(F.col(LABEL)))
    graded = latest.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col(LABEL) == F.lit(EXCELLENT)).alias("n_labelled_excellent"),
    )
    both = predicted.join(graded, key, "full_outer")
    n_s, n_l = F.coalesce("n_scored", F.lit(0)), F.coalesce("n_labelled", F.lit(0))
    scored_share = F.when(n_s > 0, F.col("n_scored_excellent") / n_s)
    labelled_share = F.when(n_l > 0, F.col("n_labelled_excellent") / n_l)
    return both.select(
        key,
        n_s.cast("bigint").alias("n_scored"),
        scored_share.alias("scored_excellent_share"),
        n_l.cast("bigint").alias("n_labelled"),
        labelled_share.alias("labelled_excellent_share"),
        (scored_share - labelled_share).alias("share_difference"),
    )


def score_drift_by_winery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winery: the saved forest's Excellent share on unlabelled samples against the labelled share."""
    model_path = training.saved_forest(spark, tables_dir)
    return score_drift(
        model_path,
        read_table(spark, tables_dir, UNLABELLED_SAMPLES),
        read_table(spark, tables_dir, WINE_SAMPLES),
        "winery_id",
    )
