"""Cleaning jobs over the labelled sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.operators import cleaning
from oenolab.schema import EXCELLENT
from oenolab.sources.tables import WINE_SAMPLES, read_table

# Valid rows: grade present, not empty, not '1'.
VALID_SAMPLES_SQL = "SELECT * FROM wine_samples WHERE quality IS NOT NULL AND quality <> '' AND quality <> '1'"
# Rows of one grade, exact match.
EXCELLENT_SAMPLES_SQL = "SELECT * FROM wine_samples WHERE quality = 'Excellent'"
# Grade '1' rewritten to 'Excellent'.
REPAIRED_SAMPLES_SQL = (
    "SELECT * REPLACE (CASE WHEN quality = '1' THEN 'Excellent' ELSE quality END AS quality) FROM wine_samples"
)

# The latest row per sample id, ties broken by load time and then every other column.
LATEST_SAMPLE_PER_ID_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sample_id
    ORDER BY analysed_at DESC NULLS LAST, loaded_at DESC NULLS LAST, winery_id DESC NULLS LAST,
             lot_code DESC NULLS LAST, fixedacidity DESC NULLS LAST, volatileacidity DESC NULLS LAST,
             citricacid DESC NULLS LAST, residualsugar DESC NULLS LAST, chlorides DESC NULLS LAST,
             freesulfurdioxide DESC NULLS LAST, totalsulfurdioxide DESC NULLS LAST, density DESC NULLS LAST,
             ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST
  ) AS _rank FROM wine_samples)
WHERE _rank = 1
"""

# Rows and distinct raw spellings per trimmed, upper-cased lot code.
LOT_CODE_SPELLINGS_SQL = """
SELECT upper(trim(lot_code)) AS lot_code, count(*) AS n_rows, count(DISTINCT lot_code) AS n_spellings
FROM wine_samples GROUP BY upper(trim(lot_code))
"""


def drop_invalid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with a usable grade; rows with NULL, empty or '1' grades removed."""
    return cleaning.drop_invalid_labels(read_table(spark, tables_dir, WINE_SAMPLES))


def filter_class(spark: SparkSession, tables_dir: str, grade: str = EXCELLENT) -> DataFrame:
    """Samples of one grade, matched exactly."""
    return cleaning.filter_class(read_table(spark, tables_dir, WINE_SAMPLES), grade)


def repair_invalid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All samples, grade '1' rewritten to 'Excellent'."""
    return cleaning.repair_invalid_labels(read_table(spark, tables_dir, WINE_SAMPLES))


def latest_sample_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample once: a re-tested sample's latest analysis, re-loaded copies collapsed."""
    return cleaning.latest_per_key(read_table(spark, tables_dir, WINE_SAMPLES))


def lot_code_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised lot code: its rows and how many raw spellings map to it."""
    return cleaning.code_spellings(read_table(spark, tables_dir, WINE_SAMPLES), "lot_code")
