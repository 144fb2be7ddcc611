"""Profiling jobs: the numbers behind the exploration plots, per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.operators import drift, profile
from oenolab.schema import FEATURES, PAIR_FEATURES
from oenolab.sources.tables import UNLABELLED_SAMPLES, WINE_SAMPLES, read_table

_VALID = "quality IS NOT NULL AND quality <> '' AND quality <> '1'"


def _long_sql(features: tuple[str, ...], where: str = "TRUE", ids: str = "") -> str:
    """Long form (feature, value) with NaN as NULL, as one UNION ALL per feature."""
    parts = [
        f"SELECT {ids}'{f}' AS feature, CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS value "
        f"FROM wine_samples WHERE {where}"
        for f in features
    ]
    return "\nUNION ALL\n".join(parts)


def _features_values(features: tuple[str, ...]) -> str:
    return ", ".join(f"('{f}')" for f in features)


# Summary statistics per feature, linear quartiles.
DESCRIBE_FEATURES_SQL = f"""
WITH long AS ({_long_sql(FEATURES)}),
feats AS (SELECT * FROM (VALUES {_features_values(FEATURES)}) t(feature))
SELECT feats.feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM feats LEFT JOIN long USING (feature) GROUP BY feats.feature
"""

# Summary statistics per feature and valid grade.
DESCRIBE_FEATURES_BY_CLASS_SQL = f"""
WITH long AS ({_long_sql(FEATURES, _VALID, "quality, ")})
SELECT feature, quality, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long GROUP BY feature, quality
"""

# Equal-width histograms with a Freedman-Diaconis bin number capped at 50.
FEATURE_HISTOGRAMS_SQL = f"""
WITH long AS (SELECT * FROM ({_long_sql(FEATURES)}) WHERE value IS NOT NULL),
st AS (SELECT feature, count(*) AS n, min(value) AS lo, max(value) AS hi,
              quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature),
par AS (SELECT *, CAST(CASE WHEN hi = lo THEN 1
                  WHEN 2.0 * (q3 - q1) / pow(n, 1.0 / 3.0) > 0 THEN least(50, ceil((hi - lo) / (2.0 * (q3 - q1) / pow(n, 1.0 / 3.0))))
                  ELSE least(50, greatest(1, floor(sqrt(n)))) END AS INTEGER) AS k FROM st),
b AS (SELECT feature, CAST(CASE WHEN k = 1 THEN 0 ELSE least(floor((value - lo) * k / (hi - lo)), k - 1) END AS INTEGER) AS bin
      FROM long JOIN par USING (feature)),
c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY feature, bin),
allb AS (SELECT feature, lo, hi, k, CAST(unnest(range(k)) AS INTEGER) AS bin FROM par)
SELECT allb.feature, allb.bin, lo + bin * ((hi - lo) / k) AS low, lo + (bin + 1) * ((hi - lo) / k) AS high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM allb LEFT JOIN c USING (feature, bin)
"""

_FENCES_CTE = f"""
WITH long AS (SELECT * FROM ({_long_sql(FEATURES, _VALID, "sample_id, quality, ")}) WHERE value IS NOT NULL),
q AS (SELECT feature, quality, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature, quality),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
"""

# Box-plot numbers per feature and valid grade.
BOX_STATS_BY_CLASS_SQL = _FENCES_CTE + """
SELECT f.feature, f.quality, f.n, f.q1, f.median, f.q3,
       least(min(value) FILTER (WHERE value >= lf), f.q1) AS whisker_low,
       greatest(max(value) FILTER (WHERE value <= hf), f.q3) AS whisker_high,
       count(*) FILTER (WHERE value < lf OR value > hf) AS n_outliers
FROM f JOIN long USING (feature, quality)
GROUP BY f.feature, f.quality, f.n, f.q1, f.median, f.q3
"""

# Values beyond their grade's fences.
OUTLIER_SAMPLES_SQL = _FENCES_CTE + """
SELECT sample_id, quality, feature, value, CASE WHEN value < lf THEN 'low' ELSE 'high' END AS side
FROM long JOIN f USING (feature, quality)
WHERE value < lf OR value > hf
"""


def _pair_sql(features: tuple[str, ...], n_bins: int = profile.PAIR_BINS) -> str:
    clean = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in features)
    ranges = ", ".join(f"min({f}) AS {f}_lo, max({f}) AS {f}_hi" for f in features)
    bins = ", ".join(
        f"CAST(CASE WHEN {f} IS NULL THEN NULL WHEN {f}_hi = {f}_lo THEN 0 ELSE least(floor(({f} - {f}_lo) * {n_bins} / ({f}_hi - {f}_lo)), {n_bins - 1}) END AS INTEGER) AS {f}"
        for f in features
    )
    pairs = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, quality, {a} AS bin_x, {b} AS bin_y FROM binned "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for i, a in enumerate(features)
        for b in features[i + 1:]
    )
    return f"""
WITH v AS (SELECT quality, {clean} FROM wine_samples WHERE {_VALID}),
r AS (SELECT {ranges} FROM v),
binned AS (SELECT quality, {bins} FROM v, r)
SELECT feature_x, feature_y, quality, bin_x, bin_y, count(*) AS n FROM ({pairs}) GROUP BY ALL
"""


# Two-dimensional bin counts of the acidity and sugar pairs per grade.
PAIR_BIN_COUNTS_SQL = _pair_sql(PAIR_FEATURES)

# Gaussian kernel densities on a 100-point grid per feature and grade.
CLASS_DENSITIES_SQL = f"""
WITH long AS (SELECT * FROM ({_long_sql(PAIR_FEATURES, _VALID, "quality, ")}) WHERE value IS NOT NULL),
g AS (SELECT feature, quality, count(*) AS c, stddev_samp(value) AS s FROM long GROUP BY feature, quality),
fs AS (SELECT feature, count(*) AS c_all, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
p AS (SELECT g.feature, g.quality, c, s * pow(c, -0.2) AS h, c / c_all AS class_share, lo, (hi - lo) / 99 AS step
      FROM g JOIN fs USING (feature) WHERE c >= 2 AND s > 0),
grid AS (SELECT p.*, CAST(unnest(range(100)) AS INTEGER) AS point_no FROM p)
SELECT grid.feature, grid.quality, point_no, lo + point_no * step AS x,
       sum(exp(-pow((lo + point_no * step - value) / h, 2) / 2)) / (c * h * sqrt(2 * pi())) AS density,
       class_share
FROM grid JOIN long USING (feature, quality)
GROUP BY grid.feature, grid.quality, point_no, lo, step, c, h, class_share
"""


def _corr_sql(features: tuple[str, ...], where: str = "TRUE") -> str:
    clean = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in features)
    parts = []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {both}) AS n, "
                f"covar_samp({a}, {b}) AS cov, stddev_samp({a}) FILTER (WHERE {both}) AS sx, "
                f"stddev_samp({b}) FILTER (WHERE {both}) AS sy FROM v"
            )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS (SELECT {clean} FROM wine_samples),
p AS ({union})
SELECT feature_a, feature_b, n,
       CASE WHEN n >= 2 AND sx * sy > 0 THEN least(1.0, greatest(-1.0, cov / (sx * sy))) END AS r
FROM p WHERE {where}
"""


# Pearson correlation of every feature pair.
FEATURE_CORRELATIONS_SQL = _corr_sql(FEATURES)

# Pairs with |r| >= 0.7.
REDUNDANT_FEATURE_PAIRS_SQL = f"SELECT * FROM ({FEATURE_CORRELATIONS_SQL}) WHERE r IS NOT NULL AND abs(r) >= 0.7"


def _drift_sql() -> str:
    sides = {"wine_samples": "quality IN ('Excellent', 'Poor')", "unlabelled_samples": "TRUE"}
    long = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, '{table}' AS side, CAST({f} AS DOUBLE) AS value FROM {table} "
        f"WHERE {where} AND {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))"
        for f in FEATURES
        for table, where in sides.items()
    )
    a, b = (f"count(*) FILTER (WHERE side = '{x}')" for x in sides)
    return f"""
WITH long AS ({long}),
feats AS (SELECT * FROM (VALUES {_features_values(FEATURES)}) t(feature)),
s AS (SELECT feature, {a} AS n_labelled, {b} AS n_unlabelled,
             quantile_cont(value, 0.5) FILTER (WHERE side = 'wine_samples') AS median_labelled,
             quantile_cont(value, 0.5) FILTER (WHERE side = 'unlabelled_samples') AS median_unlabelled
      FROM long GROUP BY feature),
counted AS (SELECT feature, value, {a} AS a, {b} AS b FROM long GROUP BY feature, value),
cum AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM counted WINDOW w AS (PARTITION BY feature ORDER BY value)),
gap AS (SELECT feature, max(abs(a / nullif(n_labelled, 0) - b / nullif(n_unlabelled, 0))) AS max_gap FROM cum JOIN s USING (feature) GROUP BY feature)
SELECT feature, coalesce(n_labelled, 0), coalesce(n_unlabelled, 0), median_labelled, median_unlabelled, max_gap
FROM feats LEFT JOIN s USING (feature) LEFT JOIN gap USING (feature)
"""


# Counts, medians and the largest gap between both distributions of each feature.
FEATURE_DRIFT_SQL = _drift_sql()


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WINE_SAMPLES)


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every feature."""
    return profile.describe_features(_samples(spark, tables_dir))


def describe_features_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature statistics within each valid grade."""
    return profile.describe_features_by_class(_samples(spark, tables_dir))


def describe_features_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature statistics with sketch-based quartiles for very large tables."""
    return profile.describe_features_approx(_samples(spark, tables_dir))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of every feature, bin number chosen from the spread."""
    return profile.feature_histograms(_samples(spark, tables_dir))


def box_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers per feature and grade."""
    return profile.box_stats_by_class(_samples(spark, tables_dir))


def outlier_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample values beyond their grade's box-plot fences."""
    return profile.outlier_samples(_samples(spark, tables_dir))


def pair_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint bin counts of the acidity and sugar feature pairs per grade."""
    return profile.pair_bin_counts(_samples(spark, tables_dir))


def class_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel densities of the acidity and sugar features per grade."""
    return profile.class_densities(_samples(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features."""
    return profile.feature_correlations(_samples(spark, tables_dir))


def redundant_feature_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Feature pairs correlated strongly enough to call one redundant."""
    return profile.redundant_feature_pairs(_samples(spark, tables_dir), threshold)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the samples to be scored differ from the labelled ones, per feature."""
    labelled = _samples(spark, tables_dir).where("quality IN ('Excellent', 'Poor')")
    return drift.feature_drift(labelled, read_table(spark, tables_dir, UNLABELLED_SAMPLES))
