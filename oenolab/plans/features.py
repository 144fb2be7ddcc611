"""Label encoding, feature assembly and one-split tree jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.operators import labels, stump
from oenolab.schema import FEATURES
from oenolab.sources.tables import WINE_SAMPLES, read_table

_VALID = "quality IS NOT NULL AND quality <> '' AND quality <> '1'"
_PRESENT = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)

# Frequency index of valid grades, ties by text.
INDEX_LABELS_BY_FREQUENCY_SQL = f"""
SELECT quality, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, quality) - 1 AS DOUBLE) AS label_index
FROM wine_samples WHERE {_VALID} GROUP BY quality
"""

# Alphabetical codes of repaired grades, missing as -1.
INDEX_LABELS_ALPHABETICALLY_SQL = """
WITH r AS (SELECT sample_id, CASE WHEN quality = '1' THEN 'Excellent' ELSE quality END AS quality FROM wine_samples),
c AS (SELECT quality, CAST(row_number() OVER (ORDER BY quality) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT quality FROM r WHERE quality IS NOT NULL AND quality <> ''))
SELECT sample_id, r.quality, coalesce(c.code, -1) AS label_code FROM r LEFT JOIN c USING (quality)
"""

# Ordered feature arrays of valid rows, NULL unless complete.
ASSEMBLE_FEATURE_VECTORS_SQL = f"""
SELECT sample_id, CASE WHEN coalesce({_PRESENT}, FALSE) THEN [{", ".join(FEATURES)}] END AS features,
       coalesce({_PRESENT}, FALSE) AS complete
FROM wine_samples WHERE {_VALID}
"""

_UNION = "\nUNION ALL\n".join(
    f"SELECT {i} AS fno, '{f}' AS feature, {f} AS x, quality FROM clean" for i, f in enumerate(FEATURES)
)

# Best single split by weighted Gini impurity; ties by feature order, then threshold.
FIT_ONE_SPLIT_STUMP_SQL = f"""
WITH clean AS (SELECT * FROM wine_samples WHERE quality IN ('Excellent', 'Poor') AND {_PRESENT}),
melted AS ({_UNION}),
counts AS (SELECT fno, feature, x, count(*) AS n, count(*) FILTER (WHERE quality = 'Excellent') AS p
           FROM melted GROUP BY fno, feature, x),
cuts AS (
  SELECT fno, feature, (x + lead(x) OVER w) / 2 AS threshold,
         sum(n) OVER w AS nl, sum(n) OVER (PARTITION BY feature) - sum(n) OVER w AS nr,
         sum(p) OVER w AS pl, sum(p) OVER (PARTITION BY feature) - sum(p) OVER w AS pr
  FROM counts WINDOW w AS (PARTITION BY feature ORDER BY x ROWS UNBOUNDED PRECEDING))
SELECT feature, threshold, CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right,
       pl / nl AS p_left, pr / nr AS p_right
FROM cuts WHERE nr > 0
ORDER BY pl * (nl - pl) / nl + pr * (nr - pr) / nr, fno, threshold
LIMIT 1
"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WINE_SAMPLES)


def index_labels_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid grade's row count and frequency index (commonest 0)."""
    return labels.index_by_frequency(_samples(spark, tables_dir))


def index_labels_alphabetically(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's repaired grade coded alphabetically, missing as -1."""
    return labels.index_alphabetically(_samples(spark, tables_dir))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sample's ordered feature array and whether it is complete."""
    return labels.assemble_features(_samples(spark, tables_dir))


def fit_one_split_stump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single split with the lowest weighted Gini impurity."""
    return stump.one_split_stump(stump.eligible_rows(_samples(spark, tables_dir)))
