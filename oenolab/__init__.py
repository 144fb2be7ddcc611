"""oenolab: wine-quality analytics and classification on Apache Spark.

The library loads lab measurements of wine samples, cleans their grades,
profiles the eleven physico-chemical features, draws repeatable samples,
splits and folds, trains and tunes random forests, evaluates them and scores
whole tables or request streams with a saved model.  Every step is a Spark
DataFrame or Spark ML job, so it scales with the cluster.
"""

from oenolab.schema import FEATURES, LABEL

__all__ = ["FEATURES", "LABEL"]
