"""What the operators of this package share: tables by folder, and texts without NULL."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.session import fresh_dir
from oenolab.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``doc_id`` and ``text`` of every document."""
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage and read back, lineage cut."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
