"""Streaming jobs: after a stop and a restart on the same checkpoint, the output
equals the batch result, with nothing lost and nothing repeated."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_checks import as_bag
from oenolab.operators.counting import class_summary_by_key
from oenolab.plans import requests as request_jobs
from oenolab.plans import scoring, training
from oenolab.sources.delimited import parse_lines
from oenolab.sources.tables import SCORE_REQUESTS, TASTING_LINES, UNLABELLED_SAMPLES, WINE_SAMPLES, read_table
from oenolab.streaming import jobs


def _dirs():
    base = tempfile.mkdtemp(prefix="oenolab-stream-")
    return tuple(os.path.join(base, d) for d in ("landing", "table", "checkpoint"))


def _waves(df, column, source, run, extra=None):
    """Land rows up to the median of ``column``, run; land the rest (and ``extra``), run again."""
    cut = df.agg(F.percentile_approx(column, 0.5)).first()[0]
    df.where(F.col(column) <= cut).repartition(3).write.mode("append").parquet(source)
    run()
    df.where(F.col(column) > cut).repartition(3).write.mode("append").parquet(source)
    if extra is not None:
        extra.write.mode("append").parquet(source)
    run()


def test_line_ingest_resumes_without_loss_or_repeat(spark, tables):
    lines = read_table(spark, tables, TASTING_LINES)
    src, out, ck = _dirs()
    _waves(lines, "landed_at", src,
           lambda: jobs.start_line_ingest(spark, src, lines.schema, out, ck, max_files_per_trigger=2).awaitTermination())
    got = spark.read.parquet(out)
    assert Counter(as_bag(got.collect())) == Counter(as_bag(parse_lines(lines).collect()))


def test_running_class_counts_include_late_rows(spark, tables):
    samples = read_table(spark, tables, WINE_SAMPLES)
    src, out, ck = _dirs()
    _waves(samples, "loaded_at", src,
           lambda: jobs.start_class_counts(spark, src, samples.schema, out, ck).awaitTermination())
    got = spark.read.parquet(out).select("winery_id", "n_valid", "n_excellent", "n_poor")
    assert as_bag(got.collect()) == as_bag(class_summary_by_key(samples, "winery_id").collect())


@pytest.fixture(scope="module")
def model_path(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="oenolab-model-"), "forest")
    training.train_forest_job(spark, tables, path)
    return path


def test_request_stream_answers_each_request_once(spark, tables, model_path):
    reqs = read_table(spark, tables, SCORE_REQUESTS)
    src, out, ck = _dirs()
    # Deliver a tenth of the requests once more, long after their first delivery.
    again = reqs.where(F.col("request_id") % 10 == 3)
    _waves(reqs, "received_at", src,
           lambda: jobs.start_request_scoring(spark, src, reqs.schema, model_path, out, ck).awaitTermination(),
           extra=again)
    got = spark.read.parquet(out).collect()
    ids = [r["request_id"] for r in got]
    assert len(ids) == len(set(ids))
    assert as_bag(got) == as_bag(scoring.answer_requests(model_path, reqs).collect())


def test_incremental_scoring_equals_batch(spark, tables, model_path):
    samples = read_table(spark, tables, UNLABELLED_SAMPLES)
    src, out, ck = _dirs()
    _waves(samples, "sample_id", src,
           lambda: jobs.start_sample_scoring(spark, src, samples.schema, model_path, out, ck).awaitTermination())
    batch = scoring.score_samples(model_path, samples, os.path.join(tempfile.mkdtemp(prefix="oenolab-"), "b"))
    assert Counter(as_bag(spark.read.parquet(out).collect())) == Counter(as_bag(batch.collect()))


def test_request_volume_per_hour(spark, tables):
    reqs = read_table(spark, tables, SCORE_REQUESTS)
    src, out, ck = _dirs()

    def run():
        for q in jobs.start_request_volume(spark, src, reqs.schema, out, ck):
            q.awaitTermination()

    _waves(reqs, "received_at", src, run)
    got = jobs.read_request_volume(spark, out)
    per_request = request_jobs.requests_with_deliveries(reqs)
    assert got.agg(F.sum("n_deliveries")).first()[0] == reqs.count()
    assert got.agg(F.sum("n_requests")).first()[0] == per_request.count()
    late = got.where(F.col("hour_start") != F.date_trunc("hour", F.col("hour_start")))
    assert late.count() == 0
