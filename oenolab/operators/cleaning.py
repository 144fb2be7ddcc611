"""Grade cleaning: drop invalid grades, keep one class, repair grade 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolab.functions.grades import is_valid_grade, repaired_grade
from oenolab.schema import EXCELLENT, LABEL


def drop_invalid_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose grade is present, not empty and not ``'1'``; columns unchanged."""
    return df.where(is_valid_grade(F.col(label)))


def filter_class(df: DataFrame, grade: str = EXCELLENT, label: str = LABEL) -> DataFrame:
    """Keep rows whose grade equals ``grade`` exactly (case and spaces matter)."""
    return df.where(F.col(label) == F.lit(grade))


def repair_invalid_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rewrite grade ``'1'`` to ``'Excellent'``; every row and column kept."""
    return df.withColumn(label, repaired_grade(F.col(label)))


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def drop_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The feature-only table: every column but the grade."""
    return df.drop(label)


def latest_per_key(df: DataFrame, key: str = "sample_id", order: tuple[str, ...] = ("analysed_at", "loaded_at")) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``, then by its other columns.

    Re-tested samples keep their latest analysis and re-loaded copies
    collapse into one row.  The choice is the maximum of a struct, an
    aggregate that combines map-side and does not depend on row order.
    """
    others = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + tuple(others)]).select(*df.columns)


def normalised_code(code):
    """A label code without surrounding spaces, in upper case; NULL stays NULL."""
    return F.upper(F.trim(code))


def code_spellings(df: DataFrame, column: str = "lot_code") -> DataFrame:
    """Per normalised code: rows and the distinct raw spellings that map to it.

    Rows are first counted per (normalised, raw) pair with a map-side
    partial aggregate, so a code used by many rows reaches the shuffle as a
    few counts; the second aggregate sees one row per spelling.
    """
    raw = "_raw_code"
    per_spelling = df.groupBy(normalised_code(F.col(column)).alias(column), F.col(column).alias(raw)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_spelling.groupBy(column).agg(
        F.sum("_n").alias("n_rows"),
        F.count(raw).alias("n_spellings"),
    )
