"""Streaming jobs over arriving files.

Sources are folders of Parquet files read with a fixed schema; files that
land late are picked up whenever they appear.  Row-level jobs append to a
Parquet sink, whose commit log makes output exactly-once.  Aggregating jobs
keep their state in the state store (RocksDB when the session names it) and
rewrite a small snapshot table per micro-batch, which is idempotent when a
batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from oenolab.functions.grades import display_answer
from oenolab.operators import forest
from oenolab.operators.counting import class_summary_by_key
from oenolab.schema import FEATURES
from oenolab.sources import requests
from oenolab.sources.delimited import parse_lines


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def append_parquet(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a row-level stream to a Parquet table, exactly once."""
    return _start(stream.writeStream.format("parquet").outputMode("append").option("path", table_dir), checkpoint_dir, available_now)


def snapshot(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table_dir`` equal to the current full result of an aggregating stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    return _start(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint_dir, available_now)


def start_line_ingest(spark, source_dir, schema, table_dir, checkpoint_dir, max_files_per_trigger=None, available_now=True) -> StreamingQuery:
    """Parse arriving landed lines into the typed labelled table."""
    lines = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    return append_parquet(parse_lines(lines), table_dir, checkpoint_dir, available_now)


def start_sample_scoring(spark, source_dir, schema, model_path, table_dir, checkpoint_dir, max_files_per_trigger=None, available_now=True) -> StreamingQuery:
    """Score arriving unlabelled samples with a saved forest and append them.

    The model is loaded once when the query starts; its stages are
    stateless transformers, so each micro-batch is scored without a shuffle.
    """
    model = forest.load_model(model_path)
    samples = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    rows = samples.select("sample_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return append_parquet(forest.score(model, rows), table_dir, checkpoint_dir, available_now)


def start_request_scoring(spark, source_dir, schema, model_path, table_dir, checkpoint_dir, max_files_per_trigger=None, available_now=True) -> StreamingQuery:
    """Answer each arriving request once; later deliveries of an id are dropped.

    Seen request ids live in the state store for as long as the query runs,
    because a repeat may arrive at any distance from the first delivery.
    """
    model = forest.load_model(model_path)
    arrivals = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    first = arrivals.dropDuplicates(["request_id"])
    parsed = requests.parse_request_payloads(first, keep=("request_id", "client_ref"))
    answers = forest.score(model, parsed).select(
        "request_id",
        "client_ref",
        F.when(F.col("error").isNull(), display_answer(F.col("predicted_label"))).alias("result"),
        "error",
    )
    return append_parquet(answers, table_dir, checkpoint_dir, available_now)


def start_class_counts(spark, source_dir, schema, table_dir, checkpoint_dir, max_files_per_trigger=None, available_now=True) -> StreamingQuery:
    """Running valid, Excellent and Poor counts per winery as rows load.

    Counts are keyed by winery only, so rows that load late still count and
    the state holds one row per winery.
    """
    rows = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    return snapshot(class_summary_by_key(rows, "winery_id"), table_dir, checkpoint_dir, available_now)


def start_request_volume(spark, source_dir, schema, table_dir, checkpoint_dir, max_files_per_trigger=None, available_now=True) -> tuple[StreamingQuery, StreamingQuery]:
    """Per sending hour: deliveries, distinct requests and invalid requests.

    Two queries over the same arrivals: one counts every delivery, the other
    keeps the first delivery of each request id and counts requests and
    invalid ones.  Hours are by ``sent_at``, so late arrivals land in their
    sending hour.  Hours are UTC in any session.  Read the result with :func:`read_request_volume`.
    """
    arrivals = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    seconds = F.unix_seconds("sent_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start")
    deliveries = arrivals.groupBy(hour).agg(F.count(F.lit(1)).alias("n_deliveries"))
    _, error = requests.request_error(F.col("payload"))
    distinct = (
        arrivals.dropDuplicates(["request_id"])
        .groupBy(hour)
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(error.isNotNull()).alias("n_invalid"))
    )
    q1 = snapshot(deliveries, f"{table_dir}/deliveries", f"{checkpoint_dir}/deliveries", available_now)
    q2 = snapshot(distinct, f"{table_dir}/requests", f"{checkpoint_dir}/requests", available_now)
    return q1, q2


def read_request_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Combine the two snapshots of :func:`start_request_volume` into one table."""
    deliveries = spark.read.parquet(f"{table_dir}/deliveries")
    distinct = spark.read.parquet(f"{table_dir}/requests")
    return distinct.join(deliveries, "hour_start").select("hour_start", "n_requests", "n_deliveries", "n_invalid")
