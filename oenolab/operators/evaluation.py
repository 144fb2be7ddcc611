"""Hold-out evaluation of binary classifiers, per run and fully distributed.

Rows are first reduced to counts of positives and negatives per (run,
distinct score), so tied scores form one curve point and a run with many
repeated scores costs little.  That reduced table is checkpointed, so the
several passes of the ranking read it instead of the scored rows.  Running totals along descending scores come
from :func:`oenolab.operators.ranking.running_totals`, which splits each run
into buckets, so a run holding most of the rows is still spread over tasks.
Areas are sums of per-point terms, computed with plain aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oenolab.functions.grades import display_answer, label_at
from oenolab.functions.numbers import clip
from oenolab.operators.joins import join_small
from oenolab.operators.ranking import running_totals
from oenolab.session import checkpointed

# Points kept on a reduced ROC curve, the customary default of binned evaluators.
DEFAULT_CURVE_POINTS = 1000

# Standard errors to either side of a mean that hold 95% of a normal distribution.
NORMAL_95 = 1.96


def holdout_with_runs(holdout: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each scored row to its run's label order; rows of unknown runs drop out.

    Adds ``labels``, ``negative_label`` (index 0), ``positive_label`` (index
    1), ``is_positive``, ``counted`` (quality is one of the two labels),
    ``score`` (probability of index 1) and ``predicted_label``.
    """
    run_labels = runs.select("run_id", "labels")
    joined = join_small(holdout, run_labels, ["run_id"])
    return joined.select(
        "*",
        F.get("labels", 0).alias("negative_label"),
        F.get("labels", 1).alias("positive_label"),
        F.coalesce(F.col("quality") == F.get("labels", 1), F.lit(False)).alias("is_positive"),
        F.coalesce(F.array_contains("labels", F.col("quality")), F.lit(False)).alias("counted"),
        F.get("probability", 1).alias("score"),
        label_at(F.col("labels"), F.col("prediction")).alias("predicted_label"),
    )


def counted_rows(holdout: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows whose quality is one of their run's two labels."""
    return holdout_with_runs(holdout, runs).where("counted")


def score_counts(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    pos = F.col(positive)
    return scored.groupBy(*keys, score).agg(
        F.count_if(pos).alias("pos"),
        F.count_if(~pos).alias("neg"),
    )


def curve_points(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """One point per group and distinct score, descending.

    Columns: keys, ``score``, ``pos``, ``neg`` (rows at that score),
    ``cum_pos``, ``cum_neg`` (rows at or above it) and the group totals
    ``total_pos``, ``total_neg``.
    """
    counts = checkpointed(score_counts(scored, keys, score, positive))
    cum = running_totals(counts, keys, score, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"))
    return join_small(cum, totals, list(keys))


def _roc_term() -> Column:
    # Trapezoid between the previous point (cum - at) and this one.
    return (F.col("neg") / F.col("total_neg")) * (2 * F.col("cum_pos") - F.col("pos")) / (2 * F.col("total_pos"))


def _precision(tp: Column, fp: Column) -> Column:
    return tp / (tp + fp)


def _pr_term() -> Column:
    here = _precision(F.col("cum_pos"), F.col("cum_neg"))
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_fp = F.col("cum_neg") - F.col("neg")
    prev = F.when(prev_tp + prev_fp > 0, _precision(prev_tp, prev_fp)).otherwise(here)
    return (F.col("pos") / F.col("total_pos")) * (here + prev) / 2


def _ap_term() -> Column:
    return (F.col("pos") / F.col("total_pos")) * _precision(F.col("cum_pos"), F.col("cum_neg"))


def _clip01(x: Column) -> Column:
    return clip(x, 0.0, 1.0)


def curve_areas(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every area of a group's curve points in one aggregate.

    ``points`` is the output of :func:`curve_points`.  Columns: keys, ``n``,
    ``n_positive``, ``area_under_roc`` (NULL without positives or
    negatives), ``area_under_pr`` and ``average_precision`` (NULL without
    positives).
    """
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    has_pos = F.col("total_pos") > 0
    return points.groupBy(*keys).agg(
        (F.first("total_pos") + F.first("total_neg")).alias("n"),
        F.first("total_pos").alias("n_positive"),
        _clip01(F.sum(F.when(both, _roc_term()))).alias("area_under_roc"),
        _clip01(F.sum(F.when(has_pos, _pr_term()))).alias("area_under_pr"),
        _clip01(F.sum(F.when(has_pos, _ap_term()))).alias("average_precision"),
    )


def area_under_roc(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """Exact trapezoid AUROC per group: keys, ``n``, ``n_positive``, ``area_under_roc``."""
    areas = curve_areas(curve_points(scored, keys, score, positive), keys)
    return areas.select(*keys, "n", "n_positive", "area_under_roc")


def area_under_pr(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """Trapezoid area under the PR curve, starting at recall 0 with the first precision."""
    areas = curve_areas(curve_points(scored, keys, score, positive), keys)
    return areas.select(*keys, "n", "n_positive", "area_under_pr")


def average_precision(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive", name: str = "average_precision") -> DataFrame:
    """Step-wise average precision: sum of recall steps times precision."""
    areas = curve_areas(curve_points(scored, keys, score, positive), keys)
    return areas.select(*keys, F.col("average_precision").alias(name))


def hard_label_auroc(scored: DataFrame, keys: Sequence[str], predicted_positive: Column, positive: str = "is_positive") -> DataFrame:
    """AUROC of 0/1 predictions: the mean of the true-positive and true-negative rates."""
    pos, hit = F.col(positive), predicted_positive
    agg = scored.groupBy(*keys).agg(
        F.count_if(pos & hit).alias("tp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
        F.count_if(~pos & hit).alias("fp"),
    )
    tpr = F.col("tp") / (F.col("tp") + F.col("fn"))
    tnr = F.col("tn") / (F.col("tn") + F.col("fp"))
    ok = (F.col("tp") + F.col("fn") > 0) & (F.col("tn") + F.col("fp") > 0)
    return agg.select(*keys, F.when(ok, (tpr + tnr) / 2).alias("hard_label_auroc"))


def roc_curve(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """ROC points per group: threshold, fpr, tpr and rows at the threshold."""
    pts = curve_points(scored, keys, score, positive)
    return pts.where((F.col("total_pos") > 0) & (F.col("total_neg") > 0)).select(
        *keys,
        F.col(score).alias("threshold"),
        (F.col("cum_neg") / F.col("total_neg")).alias("fpr"),
        (F.col("cum_pos") / F.col("total_pos")).alias("tpr"),
        (F.col("pos") + F.col("neg")).alias("n_at"),
    )


def pr_curve(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """Precision-recall points per group, one per distinct score."""
    pts = curve_points(scored, keys, score, positive)
    return pts.where(F.col("total_pos") > 0).select(
        *keys,
        F.col(score).alias("threshold"),
        (F.col("cum_pos") / F.col("total_pos")).alias("recall"),
        _precision(F.col("cum_pos"), F.col("cum_neg")).alias("precision"),
    )


def binned_area_under_roc(scored: DataFrame, keys: Sequence[str], max_points: int = DEFAULT_CURVE_POINTS, score: str = "score", positive: str = "is_positive") -> DataFrame:
    """AUROC on a curve of at most ``max_points`` points.

    A group with more distinct scores has them merged where neither the share of positives nor that of
    negatives above them has passed the next of ``max_points / 2`` equal steps. A merged point then spans at
    most one step besides its last score, so the area is off by less than ``4 / max_points``, however the rows
    are spread over the scores.
    """
    keys = list(keys)
    counts = checkpointed(score_counts(scored, keys, score, positive).withColumn("_one", F.lit(1)))
    ranked = running_totals(counts, keys, score, ["pos", "neg", "_one"], descending=True)
    totals = counts.groupBy(*keys).agg(
        F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"), F.count(F.lit(1)).alias("_d")
    )
    steps = F.lit((max_points - 1) // 2)

    def passed(part: str) -> Column:
        return F.floor(steps * (F.col(f"cum_{part}") - F.col(part)) / F.greatest(f"total_{part}", F.lit(1)))

    place = F.when(F.col("_d") <= max_points, F.col("cum__one")).otherwise(passed("pos") + passed("neg"))
    grouped = (
        join_small(ranked, totals, keys)
        .groupBy(*keys, place.alias("_bin"))
        .agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("cum_pos").alias("cum_pos"),
            F.first("total_pos").alias("total_pos"), F.first("total_neg").alias("total_neg"),
        )
    )
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    return grouped.groupBy(*keys).agg(_clip01(F.sum(F.when(both, _roc_term()))).alias("area_under_roc"))


def area_under_roc_interval(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """AUROC per group with its standard error and 95% interval, by DeLong's method.

    A positive row's value is the share of negatives that it outranks, a negative row's the share of positives
    that outrank it; ties count half. The spread of both kinds of values gives the error. Rows of one score share
    their value, so the curve's points are enough. The area is NULL without positives or negatives, the error and
    interval with fewer than two of either.
    """
    keys = list(keys)
    points = checkpointed(curve_points(scored, keys, score, positive))
    pos, neg, n_pos, n_neg = (F.col(x) for x in ("pos", "neg", "total_pos", "total_neg"))
    of_pos = (n_neg - F.col("cum_neg") + neg / 2) / F.nullif(n_neg, F.lit(0))
    of_neg = (F.col("cum_pos") - pos / 2) / F.nullif(n_pos, F.lit(0))
    areas = points.groupBy(*keys).agg((F.sum(pos * of_pos) / F.nullif(F.first(n_pos), F.lit(0))).alias("_mean"))

    def variance_of_mean(rows: Column, value: Column, n: Column) -> Column:
        squares = F.sum(rows * F.pow(value - F.col("_mean"), 2))
        return F.when(F.first(n) > 1, squares / F.nullif(F.first(n) - 1, F.lit(0)) / F.first(n))

    found = join_small(points, areas, keys).groupBy(*keys).agg(
        F.first(n_pos).alias("n_positive"),
        F.first(n_neg).alias("n_negative"),
        _clip01(F.first("_mean")).alias("area_under_roc"),
        F.sqrt(variance_of_mean(pos, of_pos, n_pos) + variance_of_mean(neg, of_neg, n_neg)).alias("standard_error"),
    )
    area, reach = F.col("area_under_roc"), F.lit(NORMAL_95) * F.col("standard_error")
    return found.select("*", _clip01(area - reach).alias("ci_low"), _clip01(area + reach).alias("ci_high"))


def calibration(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "is_positive") -> DataFrame:
    """Mean score against the observed share of positives per group and tenth of the score range.

    Scores are rounded to millionths and handled as whole numbers, so 0.3 is in band 3 however it is stored. Band 9
    also holds 1.
    """
    millionths = F.round(F.round(F.col(score), 6) * 1_000_000).cast("bigint")
    band = F.least(F.floor(millionths / 100_000), F.lit(9)).cast("int")
    n = F.count(F.lit(1))
    return scored.groupBy(*keys, band.alias("band")).agg(
        n.alias("n"),
        (F.sum(millionths) / n / 1_000_000).alias("mean_score"),
        (F.count_if(F.col(positive)) / n).alias("positive_share"),
    )


def confusion_matrix(rows: DataFrame, keys: Sequence[str], label_sets: DataFrame) -> DataFrame:
    """Counts per group, actual and predicted label, all label pairs included.

    ``rows`` holds ``quality`` and ``predicted_label``; ``label_sets`` holds
    the group's ``labels`` array.  Groups without rows give no cells.
    """
    counts = rows.groupBy(*keys, F.col("quality").alias("actual_label"), "predicted_label").agg(
        F.count(F.lit(1)).alias("n")
    )
    present = rows.select(*keys).distinct()
    cells = (
        join_small(present, label_sets.select(*keys, "labels"), list(keys))
        .select(*keys, F.explode("labels").alias("actual_label"), "labels")
        .select(*keys, "actual_label", F.explode("labels").alias("predicted_label"))
    )
    return cells.join(counts, [*keys, "actual_label", "predicted_label"], "left").select(
        *keys, "actual_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _ratio0(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per class precision, recall, F1, support; macro and weighted means; accuracy.

    One aggregate turns each group's confusion matrix into its list of cells; the rest is arithmetic on
    that list, which has one cell per pair of labels. Any 0/0 counts as 0.
    """
    cell = F.struct("actual_label", "predicted_label", "n")
    groups = confusion.groupBy(*keys).agg(F.collect_list(cell).alias("_cells"))

    def total(condition) -> Column:
        return F.aggregate(F.filter("_cells", condition), F.lit(0).cast("bigint"), lambda n, x: n + x["n"])

    def of_class(label: Column) -> Column:
        hit = total(lambda x: (x["actual_label"] == label) & x["predicted_label"].eqNullSafe(label))
        support, predicted = total(lambda x: x["actual_label"] == label), total(lambda x: x["predicted_label"].eqNullSafe(label))
        return F.struct(
            label.alias("class_label"), _ratio0(hit, predicted).alias("precision"), _ratio0(hit, support).alias("recall"),
            _ratio0(2 * hit, support + predicted).alias("f1"), support.alias("support"),
        )

    labels = F.array_distinct(F.transform("_cells", lambda x: x["actual_label"]))
    right = total(lambda x: x["actual_label"].eqNullSafe(x["predicted_label"]))
    rows = groups.select(*keys, F.transform(labels, of_class).alias("_classes"), total(lambda x: F.lit(True)).alias("_total"), right.alias("_right"))

    def mean(measure: str, weight, over: Column) -> Column:
        values = F.aggregate("_classes", F.lit(0.0), lambda s, x: s + x[measure] * weight(x))
        return _ratio0(values, over).alias(measure)

    def means(name: str, weight, over: Column) -> Column:
        return F.struct(F.lit(name).alias("class_label"), *(mean(x, weight, over) for x in ("precision", "recall", "f1")), F.col("_total").alias("support"))

    both = F.array(means("macro avg", lambda x: F.lit(1.0), F.size("_classes")), means("weighted avg", lambda x: x["support"], F.col("_total")))
    report = rows.select(
        *keys, F.explode(F.concat("_classes", both)).alias("_row"), _ratio0(F.col("_right"), F.col("_total")).alias("accuracy")
    )
    return report.select(*keys, "_row.class_label", "_row.precision", "_row.recall", "_row.f1", "_row.support", "accuracy")


def decode_predictions(holdout: DataFrame, runs: DataFrame) -> DataFrame:
    """Each stored prediction index as its run's grade and as Good or Bad."""
    rows = holdout_with_runs(holdout, runs)
    return rows.select("run_id", "sample_id", "predicted_label", display_answer(F.col("predicted_label")).alias("result"))
