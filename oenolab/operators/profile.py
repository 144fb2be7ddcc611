"""Feature profiles: summary statistics, histograms, box plots, pair and
density distributions, correlations.

Plots grow with the table, so every profile here returns the numbers behind
a plot instead, computed by distributed aggregates.  NaN counts as missing
throughout.  Exact quantiles come from :mod:`oenolab.operators.ranking`,
which never gathers a whole feature or grade into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolab.functions.grades import is_valid_grade
from oenolab.functions.numbers import clip, nan_to_null
from oenolab.operators.joins import join_small
from oenolab.operators.ranking import exact_quantiles
from oenolab.session import checkpointed
from oenolab.schema import FEATURES, LABEL, PAIR_FEATURES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HISTOGRAM_MAX_BINS = 50
PAIR_BINS = 20
DENSITY_POINTS = 100
APPROX_ACCURACY = 10_000


def feature_frame(spark: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    """A small table of feature names with their position (1-based)."""
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "feature_no int, feature string")


def melt_features(df: DataFrame, ids: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Long form ``ids..., feature, value`` with NaN turned into NULL."""
    long = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(ids), list(features), "feature", "value"
    )
    return long.withColumn("value", nan_to_null(F.col("value")))


def value_counts(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct present values with their multiplicity ``cnt`` per group."""
    return long.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))


def _moments_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min and max per group from distinct values and their counts.

    The mean comes from weighted sums; the variance from a second pass of
    squared deviations from that mean, which stays accurate where a single
    pass of sums of squares would cancel.  ``counts`` may hold a NULL value
    row, so a group whose values are all missing is kept with n = 0.
    """
    v, c = F.col("value"), F.col("cnt")
    present = v.isNotNull()
    first = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(present, c)), F.lit(0)).cast("bigint").alias("n"),
        (F.sum(v * c) / F.sum(F.when(present, c))).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    spread = (
        join_small(counts.where(present), first.select(*keys, "mean"), list(keys))
        .groupBy(*keys)
        .agg(F.sum(c * F.pow(v - F.col("mean"), 2)).alias("_m2"))
    )
    # A constant group is exact: its mean is the value and its spread 0.
    constant = F.col("min") == F.col("max")
    mean = F.when(constant, F.col("min")).otherwise(F.col("mean"))
    std = F.when(F.col("n") >= 2, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.col("_m2") / (F.col("n") - 1))))
    return first.join(spread, list(keys), "left").select(*keys, "n", mean.alias("mean"), std.alias("std"), "min", "max")


def describe_long(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per group.

    The source is scanned once: equal values are counted (a NULL value
    included, so empty groups stay) and checkpointed, and both the moments
    and the exact quartiles are computed from that small table.
    """
    counts = checkpointed(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt")))
    present = counts.where(F.col("value").isNotNull())
    quartiles = exact_quantiles(present, keys, "value", QUARTILES, counts="cnt").drop("n")
    return _moments_from_counts(counts, keys).join(quartiles, list(keys), "left").select(
        *keys, "n", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def describe_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: n, mean, std, min, q1, median, q3, max."""
    spark = df.sparkSession
    stats = describe_long(melt_features(df, (), features), ["feature"])
    return (
        feature_frame(spark, features)
        .join(stats, "feature", "left")
        .select("feature", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", "q1", "median", "q3", "max")
    )


def describe_features_by_class(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """The statistics of :func:`describe_features` per feature and valid grade."""
    valid = df.where(is_valid_grade(F.col(label))).select(F.col(label).alias("quality"), *features)
    stats = describe_long(melt_features(valid, ["quality"], features), ["feature", "quality"])
    return stats.select("feature", "quality", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def describe_features_approx(df: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`describe_features` with quartiles from ``percentile_approx``.

    Each quartile is an observed value whose rank is within n / accuracy
    of the exact position; the sketch is bounded in size whatever the data.
    """
    spark = df.sparkSession
    long = melt_features(df, (), features)
    v = F.col("value")
    stats = long.groupBy("feature").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(v).alias("max"),
    )
    return (
        feature_frame(spark, features)
        .join(stats, "feature", "left")
        .select(
            "feature",
            F.coalesce("n", F.lit(0)).alias("n"),
            "mean",
            "std",
            "min",
            F.get("_q", 0).alias("q1"),
            F.get("_q", 1).alias("median"),
            F.get("_q", 2).alias("q3"),
            "max",
        )
    )


def histogram_bin_count(n: F.Column, lo: F.Column, hi: F.Column, q1: F.Column, q3: F.Column, max_bins: int = HISTOGRAM_MAX_BINS) -> F.Column:
    """Freedman-Diaconis bin number, capped at ``max_bins``; one bin for a constant."""
    width = F.lit(2.0) * (q3 - q1) / F.pow(n.cast("double"), F.lit(1.0 / 3.0))
    return (
        F.when(hi == lo, F.lit(1))
        .when(width > 0, F.least(F.lit(max_bins), F.ceil((hi - lo) / width)))
        .otherwise(F.least(F.lit(max_bins), F.greatest(F.lit(1), F.floor(F.sqrt(n.cast("double"))))))
    ).cast("int")


def equal_width_bin(x: F.Column, lo: F.Column, hi: F.Column, k: F.Column) -> F.Column:
    """Bin of ``x`` among ``k`` equal bins over [lo, hi]; the maximum is in the last."""
    return F.when(k == 1, F.lit(0)).otherwise(
        F.least(F.floor((x - lo) * k / (hi - lo)), k - 1)
    ).cast("int")


def feature_histograms(df: DataFrame, features: Sequence[str] = FEATURES, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Equal-width bin counts per feature with an automatic bin number.

    Equal values are counted first, so the binning pass works on distinct
    values; empty bins are emitted with a count of 0.
    """
    counts = checkpointed(value_counts(melt_features(df, (), features), ["feature"]))
    quart = exact_quantiles(counts, ["feature"], "value", {"q1": 0.25, "q3": 0.75}, counts="cnt")
    bounds = counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    params = quart.join(bounds, "feature").select(
        "feature", "lo", "hi", histogram_bin_count(F.col("n"), F.col("lo"), F.col("hi"), F.col("q1"), F.col("q3"), max_bins).alias("k")
    )
    binned = (
        join_small(counts, params, ["feature"])
        .select("feature", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), F.col("k")).alias("bin"), "cnt")
        .groupBy("feature", "bin")
        .agg(F.sum("cnt").alias("n"))
    )
    all_bins = params.select("feature", "lo", "hi", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    return all_bins.join(binned, ["feature", "bin"], "left").select(
        "feature",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("low"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("high"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def _valid_long(df: DataFrame, features: Sequence[str], label: str, ids: Sequence[str] = ()) -> DataFrame:
    valid = df.where(is_valid_grade(F.col(label))).select(*ids, F.col(label).alias("quality"), *features)
    return melt_features(valid, [*ids, "quality"], features)


def box_fences(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Quartiles and 1.5 IQR fences per feature and valid grade."""
    counts = checkpointed(value_counts(_valid_long(df, features, label), ["feature", "quality"]))
    quart = exact_quantiles(counts, ["feature", "quality"], "value", QUARTILES, counts="cnt")
    iqr = F.col("q3") - F.col("q1")
    return quart.select(
        "feature",
        "quality",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("high_fence"),
    ), counts


def box_stats_by_class(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Quartiles, whiskers (last observed values within the fences) and outlier counts."""
    fences, counts = box_fences(df, features, label)
    v = F.col("value")
    lf, hf = F.col("low_fence"), F.col("high_fence")
    per_group = (
        join_small(counts, fences.select("feature", "quality", "low_fence", "high_fence"), ["feature", "quality"])
        .groupBy("feature", "quality")
        .agg(
            F.min(F.when(v >= lf, v)).alias("_wl"),
            F.max(F.when(v <= hf, v)).alias("_wh"),
            F.sum(F.when((v < lf) | (v > hf), F.col("cnt")).otherwise(0)).alias("n_outliers"),
        )
    )
    return fences.join(per_group, ["feature", "quality"]).select(
        "feature",
        "quality",
        "n",
        "q1",
        "median",
        "q3",
        F.least("_wl", "q1").alias("whisker_low"),
        F.greatest("_wh", "q3").alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def outlier_samples(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, id_col: str = "sample_id") -> DataFrame:
    """Each valid row's value beyond its grade's box-plot fences, per feature."""
    fences, _ = box_fences(df, features, label)
    long = _valid_long(df, features, label, [id_col]).where(F.col("value").isNotNull())
    v = F.col("value")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return (
        join_small(long, fences.select("feature", "quality", "low_fence", "high_fence"), ["feature", "quality"])
        .select(id_col, "quality", "feature", "value", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def _valid_ranges(valid: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each feature over ``valid``: one aggregate row."""
    row = valid.agg(
        *[F.min(nan_to_null(F.col(f))).alias(f"{f}__lo") for f in features],
        *[F.max(nan_to_null(F.col(f))).alias(f"{f}__hi") for f in features],
    ).first()
    return {f: (row[f"{f}__lo"], row[f"{f}__hi"]) for f in features}


def pair_bin_counts(df: DataFrame, features: Sequence[str] = PAIR_FEATURES, label: str = LABEL, n_bins: int = PAIR_BINS) -> DataFrame:
    """Two-dimensional bin counts of every feature pair per valid grade.

    Each feature is cut into ``n_bins`` equal bins between its min and max
    over valid rows.  Rows expand into the feature pairs and a partial
    aggregate combines them map-side, so the shuffle carries bin counts.
    """
    valid = df.where(is_valid_grade(F.col(label)))
    ranges = _valid_ranges(valid, features)
    binned = []
    for f in features:
        lo, hi = ranges[f]
        x = nan_to_null(F.col(f))
        if lo is None:
            b = F.lit(None).cast("int")
        elif hi == lo:
            b = F.when(x.isNotNull(), F.lit(0))
        else:
            b = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) * F.lit(n_bins) / F.lit(hi - lo)), F.lit(n_bins - 1))).cast("int")
        binned.append(b.alias(f))
    pairs = [
        F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"), F.col(a).alias("bin_x"), F.col(b).alias("bin_y"))
        for i, a in enumerate(features)
        for b in features[i + 1:]
    ]
    return (
        valid.select(F.col(label).alias("quality"), *binned)
        .select("quality", F.explode(F.array(*pairs)).alias("p"))
        .where(F.col("p.bin_x").isNotNull() & F.col("p.bin_y").isNotNull())
        .groupBy("p.feature_x", "p.feature_y", "quality", "p.bin_x", "p.bin_y")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("feature_x", "feature_y", "quality", "bin_x", "bin_y", "n")
    )


def class_densities(df: DataFrame, features: Sequence[str] = PAIR_FEATURES, label: str = LABEL, n_points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per feature and valid grade on a common grid.

    Scott's bandwidth ``h = s c^(-1/5)``; a grade with fewer than two values
    or no spread gets no curve.  Equal values are counted once and
    checkpointed; the bandwidths, ranges and shares come from that table,
    each distinct value adds its weighted kernel to the grid points, and a
    partial aggregate sums the contributions per point.
    """
    long = _valid_long(df, features, label)
    counts = checkpointed(value_counts(long, ["feature", "quality"]))
    v = F.col("value")
    group_stats = _moments_from_counts(counts, ["feature", "quality"]).select(
        "feature", "quality", F.col("n").alias("c"), F.col("std").alias("s")
    )
    feature_stats = counts.groupBy("feature").agg(
        F.sum("cnt").alias("c_all"), F.min(v).alias("lo"), F.max(v).alias("hi")
    )
    params = (
        group_stats.join(feature_stats, "feature")
        .where((F.col("c") >= 2) & (F.col("s") > 0))
        .select(
            "feature",
            "quality",
            "c",
            (F.col("s") * F.pow(F.col("c").cast("double"), F.lit(-0.2))).alias("h"),
            (F.col("c") / F.col("c_all")).alias("class_share"),
            "lo",
            ((F.col("hi") - F.col("lo")) / F.lit(n_points - 1)).alias("step"),
        )
    )
    grid = F.sequence(F.lit(0), F.lit(n_points - 1))
    kernel = F.transform(
        grid,
        lambda j: F.col("cnt") * F.exp(-F.pow((F.col("lo") + j * F.col("step") - v) / F.col("h"), 2) / 2),
    )
    sums = (
        join_small(counts, params.select("feature", "quality", "lo", "step", "h"), ["feature", "quality"])
        .select("feature", "quality", F.posexplode(kernel).alias("point_no", "k"))
        .groupBy("feature", "quality", "point_no")
        .agg(F.sum("k").alias("k"))
    )
    norm = F.col("c") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return sums.join(params, ["feature", "quality"]).select(
        "feature",
        "quality",
        F.col("point_no").cast("int").alias("point_no"),
        (F.col("lo") + F.col("point_no") * F.col("step")).alias("x"),
        (F.col("k") / norm).alias("density"),
        "class_share",
    )


def feature_correlations(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson's r of every unordered feature pair over rows where both are present.

    Each row expands into one ``(pair, x, y)`` row per pair, and a grouped
    aggregate with stable (co)variance buffers runs per pair.  The partial
    aggregate holds one buffer per pair and task, so only those buffers are
    shuffled, and the plan stays inside whole-stage code generation (one
    wide aggregate of every pair's statistics exceeds its field limit).
    r is NULL for fewer than two rows or a constant feature.
    """
    clean = df.select(*[nan_to_null(F.col(f).cast("double")).alias(f) for f in features])
    pairs = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for i, a in enumerate(features)
        for b in features[i + 1:]
    ]
    x, y = F.col("x"), F.col("y")
    stats = (
        clean.select(F.inline(F.array(*pairs)))
        .where(x.isNotNull() & y.isNotNull())
        .groupBy("feature_a", "feature_b")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_samp(x, y).alias("_cov"),
            F.stddev_samp(x).alias("_sx"),
            F.stddev_samp(y).alias("_sy"),
        )
    )
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    names = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    all_pairs = df.sparkSession.createDataFrame(names, "feature_a string, feature_b string")
    return all_pairs.join(stats, ["feature_a", "feature_b"], "left").select(
        "feature_a",
        "feature_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, clip(r, -1.0, 1.0)).alias("r"),
    )


def redundant_feature_pairs(df: DataFrame, threshold: float = 0.7, features: Sequence[str] = FEATURES) -> DataFrame:
    """Feature pairs whose |r| is at least ``threshold``."""
    corr = feature_correlations(df, features)
    return corr.where(F.col("r").isNotNull() & (F.abs("r") >= F.lit(threshold)))
