"""Sampling, splitting and fold-assignment jobs over the labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oenolab.functions.grades import is_missing_grade
from oenolab.operators import cleaning, sampling
from oenolab.sources.tables import WINE_SAMPLES, read_table

SAMPLE_SEED = 83
SPLIT_SEED = 7
FOLD_SEED = 11
EXACT_SPLIT_SEED = 30

_VALID = "quality IS NOT NULL AND quality <> '' AND quality <> '1'"


def _draw_sql(salt: str, seed: int) -> str:
    """The keyed draw in [0, 1): first 32 bits of md5('<salt>:<seed>:<sample_id>')."""
    return f"CAST('0x' || substr(md5('{salt}:{seed}:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"


# Half of the valid samples, kept per sample id.
BERNOULLI_SAMPLE_HALF_SQL = (
    f"SELECT * FROM wine_samples WHERE {_VALID} AND {_draw_sql(sampling.SAMPLE_SALT, SAMPLE_SEED)} < 0.5"
)
# Valid samples split 70/30 per sample id.
RANDOM_SPLIT_70_30_SQL = (
    f"SELECT *, CASE WHEN {_draw_sql(sampling.SPLIT_SALT, SPLIT_SEED)} < 0.7 THEN 'train' ELSE 'test' END AS split "
    f"FROM wine_samples WHERE {_VALID}"
)
# Valid samples in two random folds per sample id.
RANDOM_FOLDS_SQL = (
    f"SELECT *, CAST(least(floor({_draw_sql(sampling.FOLD_SALT, FOLD_SEED)} * 2), 1) AS INTEGER) AS fold "
    f"FROM wine_samples WHERE {_VALID}"
)
# Grade counts and shares in each part of the 70/30 split.
SPLIT_CLASS_BALANCE_SQL = f"""
WITH s AS ({RANDOM_SPLIT_70_30_SQL}),
c AS (SELECT split, quality, count(*) AS n FROM s GROUP BY split, quality)
SELECT split, quality, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WINE_SAMPLES)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_invalid_labels(_samples(spark, tables_dir))


def bernoulli_sample_half(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = SAMPLE_SEED) -> DataFrame:
    """About half of the valid samples, chosen per sample id by a seeded draw."""
    return sampling.bernoulli_sample(_valid(spark, tables_dir), fraction, seed)


def random_split_70_30(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Valid samples with ``split`` 'train' (about 70%) or 'test', per sample id."""
    return sampling.random_split(_valid(spark, tables_dir), 0.7, seed)


def random_folds(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = FOLD_SEED) -> DataFrame:
    """Valid samples with a random ``fold`` in 0..k-1."""
    return sampling.random_folds(_valid(spark, tables_dir), k, seed)


def split_class_balance(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Grade counts and shares in the training and test parts."""
    return sampling.class_balance(random_split_70_30(spark, tables_dir, seed))


def exact_split_80_20(spark: SparkSession, tables_dir: str, seed: int = EXACT_SPLIT_SEED) -> DataFrame:
    """All samples after repairing grade 1, with exactly ceil(n / 5) in 'test'."""
    return sampling.exact_split(cleaning.repair_invalid_labels(_samples(spark, tables_dir)), 0.2, seed)


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = EXACT_SPLIT_SEED) -> DataFrame:
    """Samples with a present grade (after repair) in k grade-balanced folds."""
    repaired = cleaning.repair_invalid_labels(_samples(spark, tables_dir))
    return sampling.stratified_folds(repaired.where(~is_missing_grade()), k, seed)
