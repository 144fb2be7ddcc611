"""Counting and preview jobs over the labelled sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.operators import counting, preview
from oenolab.sources.tables import WINE_SAMPLES, read_table

# Rows of the table.
ROW_COUNT_SQL = "SELECT count(*) AS n FROM wine_samples"
# Rows per raw grade.
LABEL_COUNTS_SQL = "SELECT quality, count(*) AS n FROM wine_samples GROUP BY quality"
# Valid, Excellent and Poor counts.
CLASS_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE quality IS NOT NULL AND quality <> '' AND quality <> '1') AS n_valid,
       count(*) FILTER (WHERE quality = 'Excellent') AS n_excellent,
       count(*) FILTER (WHERE quality = 'Poor') AS n_poor
FROM wine_samples
"""
# Distinct raw grades.
DISTINCT_LABELS_SQL = "SELECT DISTINCT quality FROM wine_samples"
# Class counts per winery.
CLASS_SUMMARY_BY_WINERY_SQL = """
SELECT winery_id,
       count(*) FILTER (WHERE quality IS NOT NULL AND quality <> '' AND quality <> '1') AS n_valid,
       count(*) FILTER (WHERE quality = 'Excellent') AS n_excellent,
       count(*) FILTER (WHERE quality = 'Poor') AS n_poor
FROM wine_samples GROUP BY winery_id
"""

# Rows loaded more than ten days after analysis, per winery.
LATE_LOADS_BY_WINERY_SQL = """
WITH d AS (SELECT winery_id, (epoch_us(loaded_at) - epoch_us(analysed_at)) / 86400000000.0 AS delay FROM wine_samples)
SELECT winery_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 10) AS n_late,
       count(*) FILTER (WHERE delay > 10) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY winery_id
"""

# Re-tested samples and grade changes between first and latest analysis, per winery.
RETEST_GRADE_CHANGES_SQL = """
WITH o AS (
  SELECT *,
    row_number() OVER (PARTITION BY sample_id ORDER BY analysed_at ASC NULLS FIRST, loaded_at ASC NULLS FIRST,
                       quality ASC NULLS FIRST, winery_id ASC NULLS FIRST) AS first_no,
    row_number() OVER (PARTITION BY sample_id ORDER BY analysed_at DESC NULLS LAST, loaded_at DESC NULLS LAST,
                       quality DESC NULLS LAST, winery_id DESC NULLS LAST) AS last_no
  FROM wine_samples),
s AS (
  SELECT sample_id,
         max(analysed_at) FILTER (WHERE first_no = 1) AS first_at, max(analysed_at) FILTER (WHERE last_no = 1) AS last_at,
         max(quality) FILTER (WHERE first_no = 1) AS first_q, max(quality) FILTER (WHERE last_no = 1) AS last_q,
         max(winery_id) FILTER (WHERE last_no = 1) AS winery_id
  FROM o GROUP BY sample_id)
SELECT winery_id, count(*) AS n_samples, count(*) FILTER (WHERE first_at <> last_at) AS n_retested,
       count(*) FILTER (WHERE first_at <> last_at AND first_q IS DISTINCT FROM last_q) AS n_grade_changed,
       CASE WHEN count(*) FILTER (WHERE first_at <> last_at) > 0 THEN
         count(*) FILTER (WHERE first_at <> last_at AND first_q IS DISTINCT FROM last_q)
         / count(*) FILTER (WHERE first_at <> last_at) END AS change_share
FROM s GROUP BY winery_id
"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WINE_SAMPLES)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of labelled sample rows, every row counted."""
    return counting.row_count(_samples(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw grade, through SQL over the session view ``wine``."""
    return counting.label_counts(spark, _samples(spark, tables_dir))


def class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, Excellent and Poor sample counts in one scan."""
    return counting.class_summary(_samples(spark, tables_dir))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct raw grades."""
    return counting.distinct_labels(_samples(spark, tables_dir))


def class_summary_by_winery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, Excellent and Poor counts per sending winery."""
    return counting.class_summary_by_key(_samples(spark, tables_dir), "winery_id")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first samples by sample id, analysis time and load time."""
    return preview.preview(_samples(spark, tables_dir), n)


def preview_transposed(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The preview rows transposed: one row per column."""
    return preview.preview_transposed(_samples(spark, tables_dir), n)


def late_loads_by_winery(spark: SparkSession, tables_dir: str, late_days: float = 10.0) -> DataFrame:
    """Per winery: rows, rows loaded more than ``late_days`` after analysis, share and longest delay."""
    return counting.late_loads_by_key(_samples(spark, tables_dir), "winery_id", late_days)


def retest_grade_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per winery: samples, re-tested samples and those whose grade changed on re-test."""
    return counting.retest_changes_by_key(_samples(spark, tables_dir), "winery_id")
