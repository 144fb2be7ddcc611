"""Set-up jobs: register the landed lines as a labelled table, publish the unlabelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.schema import FEATURES
from oenolab.session import fresh_dir
from oenolab.sources import catalog
from oenolab.sources.delimited import parse_lines
from oenolab.sources.tables import WINE_SAMPLES, table_path, write_parquet

LABELLED_TEXT_TABLE = "wine_lines_ext"
LABELLED_TABLE = "wine_samples_ext"
UNLABELLED_TABLE = "wine_unlabelled_ext"

# The published table: sample id and the eleven features of every labelled row.
PUBLISHED_UNLABELLED_SQL = "SELECT sample_id, " + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES) + " FROM wine_samples"


def register_labelled_text_table(spark: SparkSession, landing_dir: str, name: str = LABELLED_TEXT_TABLE) -> DataFrame:
    """Register landed ';' lines, each led by its line number, and publish their records as ``name``.

    The files become the external table ``<name>_text``. ``name`` is a view of the session over that table with
    the declared columns. It reads each line with the parser of landed lines, so it holds the same records:
    headers and empty lines give none, and a field that is no plain number is NULL.
    """
    lines = catalog.register_text_table(spark, f"{name}_text", landing_dir)
    number = F.substring_index("value", ";", 1)
    landed = lines.select(number.try_cast("bigint").alias("line_id"), F.col("value").substr(F.length(number) + 2, F.length("value")).alias("line"))
    parse_lines(landed, keep=("line_id",)).createOrReplaceTempView(name)
    return spark.table(name)


def publish_unlabelled_table(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    name: str = UNLABELLED_TABLE,
    source_name: str = LABELLED_TABLE,
) -> DataFrame:
    """Project the labelled samples to id and features, write Parquet, register it.

    The labelled samples are read through their catalog registration.  The
    write replaces the folder's content, so the table holds one copy of the
    rows however often the job runs.
    """
    labelled = catalog.register_parquet_table(spark, source_name, table_path(tables_dir, WINE_SAMPLES))
    projected = labelled.select("sample_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    out = output_dir or fresh_dir(spark, "unlabelled")
    write_parquet(projected, out)
    return catalog.register_parquet_table(spark, name, out)
