"""Reading the lab's Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.schema import FEATURES

WINE_SAMPLES = "wine_samples"
TASTING_LINES = "tasting_lines"
UNLABELLED_SAMPLES = "unlabelled_samples"
SCORE_REQUESTS = "score_requests"
SCORED_HOLDOUT = "scored_holdout"
MODEL_RUNS = "model_runs"
SEARCH_GRIDS = "search_grids"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def features_as_double(df: DataFrame) -> DataFrame:
    """Cast every present feature column to double (the catalog types some as bigint)."""
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in FEATURES else F.col(c) for c in df.columns]
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
