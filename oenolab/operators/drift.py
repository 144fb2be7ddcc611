"""How far the distributions of two tables differ, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oenolab.operators.joins import join_small
from oenolab.operators.profile import feature_frame, melt_features
from oenolab.operators.ranking import running_totals
from oenolab.schema import FEATURES
from oenolab.session import checkpointed

SIDES = ("labelled", "unlabelled")


def feature_drift(labelled: DataFrame, unlabelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: the present values and the median of each side, and the largest gap between their distributions.

    The gap at x is the difference between both sides' shares of values up to x. Equal values of both sides are counted
    together, so one running count gives the gaps and the medians. NULL and NaN values are left out. Without
    values on a side, its median and the gap are NULL.
    """
    long = [
        melt_features(df, (), features).where("value IS NOT NULL").select("feature", "value", *(F.lit(int(x == side)).alias(x) for x in SIDES))
        for side, df in zip(SIDES, (labelled, unlabelled), strict=True)
    ]
    counts = checkpointed(long[0].unionByName(long[1]).groupBy("feature", "value").agg(*(F.sum(x).alias(x) for x in SIDES)))
    totals = counts.groupBy("feature").agg(*(F.sum(x).alias(f"n_{x}") for x in SIDES))
    ranked = join_small(running_totals(counts, ["feature"], "value", list(SIDES)), totals, ["feature"])

    def middle(side: str) -> Column:
        n, upto = F.col(f"n_{side}"), F.col(f"cum_{side}")
        at = [F.floor((n + i) / 2) for i in (1, 2)]  # the two middle places, equal if n is odd
        held = [F.max(F.when((upto - F.col(side) < x) & (x <= upto), F.col("value"))) for x in at]
        return ((held[0] + held[1]) / 2).alias(f"median_{side}")

    gap = F.abs(F.col("cum_labelled") / F.col("n_labelled") - F.col("cum_unlabelled") / F.col("n_unlabelled"))
    both = (F.col("n_labelled") > 0) & (F.col("n_unlabelled") > 0)
    found = ranked.groupBy("feature").agg(
        *(F.first(f"n_{x}").alias(f"n_{x}") for x in SIDES), *map(middle, SIDES), F.max(F.when(both, gap)).alias("max_gap")
    )
    sizes = [F.coalesce(f"n_{x}", F.lit(0)).cast("bigint").alias(f"n_{x}") for x in SIDES]
    return feature_frame(labelled.sparkSession, features).join(found, "feature", "left").select(
        "feature", *sizes, *(f"median_{x}" for x in SIDES), "max_gap"
    )
