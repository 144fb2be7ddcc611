"""Label encodings: by frequency (as the forest pipeline) and alphabetically."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolab.functions.grades import is_missing_grade, is_valid_grade, repaired_grade
from oenolab.operators.joins import join_small
from oenolab.schema import FEATURES, LABEL


def grade_frequencies(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per valid grade."""
    return df.where(is_valid_grade(F.col(label))).groupBy(F.col(label).alias("quality")).agg(
        F.count(F.lit(1)).alias("n")
    )


def index_by_frequency(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per valid grade: ``n`` and ``label_index`` (commonest 0.0; ties by text).

    The same order as ``StringIndexer(stringOrderType='frequencyDesc')``.
    The ranking window runs on the per-grade counts: one row per distinct
    grade text, a handful, after the table has been aggregated.
    """
    freq = grade_frequencies(df, label)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("quality")))
    return freq.select("quality", "n", (rank - 1).cast("double").alias("label_index"))


def index_alphabetically(df: DataFrame, label: str = LABEL, id_col: str = "sample_id") -> DataFrame:
    """Per row: id, repaired grade and its 0-based code among sorted grades; missing is -1."""
    repaired = df.select(id_col, repaired_grade(F.col(label)).alias("quality"))
    present = repaired.where(~is_missing_grade(F.col("quality")))
    # One row per distinct grade text before the ranking window.
    grades = present.select("quality").distinct()
    codes = grades.select("quality", (F.row_number().over(Window.orderBy("quality")) - 1).cast("int").alias("_code"))
    return join_small(repaired, codes, ["quality"], "left").select(
        id_col, "quality", F.coalesce(F.col("_code"), F.lit(-1)).alias("label_code")
    )


def assemble_features(df: DataFrame, features=FEATURES, label: str = LABEL, id_col: str = "sample_id") -> DataFrame:
    """Per valid row: the ordered feature array, NULL unless all are present, and ``complete``."""
    from oenolab.functions.numbers import all_present

    valid = df.where(is_valid_grade(F.col(label)))
    complete = all_present(features)
    return valid.select(
        id_col,
        F.when(complete, F.array(*[F.col(f).cast("double") for f in features])).alias("features"),
        complete.alias("complete"),
    )
