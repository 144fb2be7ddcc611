"""Row and grade counts, in one scan each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.grades import is_valid_grade
from oenolab.schema import EXCELLENT, LABEL, POOR


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


# Count per raw grade in SQL over a session view; NULL and '' are groups of their own.
LABEL_COUNTS_SQL = "SELECT {label} AS quality, count(*) AS n FROM {view} GROUP BY {label}"


def label_counts(spark: SparkSession, df: DataFrame, view: str = "wine", label: str = LABEL) -> DataFrame:
    """Rows per raw grade value, through SQL over the session view ``view``."""
    df.createOrReplaceTempView(view)
    return spark.sql(LABEL_COUNTS_SQL.format(label=label, view=view))


def _class_counts(label: str):
    g = F.col(label)
    valid = is_valid_grade(g)
    return [
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & (g == F.lit(EXCELLENT))).alias("n_excellent"),
        F.count_if(valid & (g == F.lit(POOR))).alias("n_poor"),
    ]


def class_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: valid rows, and the valid Excellent and Poor rows, each its own count."""
    return df.agg(*_class_counts(label))


def class_summary_by_key(df: DataFrame, key: str = "winery_id", label: str = LABEL) -> DataFrame:
    """Per key, the counts of :func:`class_summary`; keys with only invalid rows get zeros.

    A partial aggregate per task keeps a key that holds a large share of the
    rows from reaching one reducer as raw rows.
    """
    return df.groupBy(key).agg(*_class_counts(label))


def distinct_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Each distinct raw grade once, NULL and '' included."""
    return df.select(F.col(label).alias("quality")).distinct()


def class_counts_from_records(records: DataFrame, label: str = LABEL) -> DataFrame:
    """Records, valid records (grade neither NULL nor '1') and Excellent/Poor counts.

    Landed records carry an empty grade as NULL already.
    """
    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        *_class_counts(label),
    )


DAY_MICROS = 86_400_000_000


def late_loads_by_key(
    df: DataFrame,
    key: str = "winery_id",
    late_days: float = 10.0,
    measured: str = "analysed_at",
    loaded: str = "loaded_at",
) -> DataFrame:
    """Per key: rows, rows loaded more than ``late_days`` after measurement, their share, the longest delay.

    Delays are in days.  A partial aggregate per task keeps a key holding a
    large share of the rows from reaching one reducer as raw rows.
    """
    delay = (F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(measured))) / F.lit(DAY_MICROS)
    counts = df.select(key, delay.alias("_delay")).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > F.lit(late_days)).alias("n_late"),
        F.max("_delay").alias("max_delay_days"),
    )
    return counts.select(key, "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_days")


def retest_changes_by_key(
    df: DataFrame,
    key: str = "winery_id",
    sample: str = "sample_id",
    measured: str = "analysed_at",
    loaded: str = "loaded_at",
    label: str = LABEL,
) -> DataFrame:
    """Per key: samples, re-tested samples and re-tested samples whose grade changed.

    A sample is re-tested when it was analysed at more than one time; its
    grade changed when the first analysis and the latest one carry
    different grades (a missing grade counts as a grade of its own).  The
    first and latest analyses are the minimum and maximum of a struct led by
    the analysis time, so the per-sample step is an ordinary aggregate that
    combines map-side; a sample belongs to the key of its latest row.
    """
    parts = [F.col(measured), F.col(loaded), F.col(label), F.col(key)]
    per_sample = df.groupBy(sample).agg(F.min(F.struct(*parts)).alias("_first"), F.max(F.struct(*parts)).alias("_last"))
    retested = F.col(f"_first.{measured}") != F.col(f"_last.{measured}")
    changed = retested & ~F.col(f"_first.{label}").eqNullSafe(F.col(f"_last.{label}"))
    counts = per_sample.select(
        F.col(f"_last.{key}").alias(key), retested.alias("_retested"), changed.alias("_changed")
    ).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if("_retested").alias("n_retested"),
        F.count_if("_changed").alias("n_grade_changed"),
    )
    share = F.when(F.col("n_retested") > 0, F.col("n_grade_changed") / F.col("n_retested"))
    return counts.select(key, "n_samples", "n_retested", "n_grade_changed", share.alias("change_share"))
