"""Repeatable samples, splits and cross-validation folds.

Draws are keyed by data (see :mod:`oenolab.functions.hashing`), never by
partition layout, so a job gives the same rows however its input is split.
Exact-size splits and class-balanced folds need ranks only around their
cuts: rows are counted by slices of a hash range, and only the slices that
hold a cut are ranked, so no task ever receives a whole class.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oenolab.functions.hashing import row_hash, uniform_draw
from oenolab.operators.joins import join_small
from oenolab.operators.ranking import running_totals

# Slices of the hash range in which rows are counted before any is ranked.
SLICES = 2**14

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
FOLD_SALT = "fold"


def bernoulli_sample(df: DataFrame, fraction: float = 0.5, seed: int = 83, key: str = "sample_id") -> DataFrame:
    """Keep each distinct key with probability ``fraction``, with all its rows."""
    return df.where(uniform_draw(SAMPLE_SALT, seed, F.col(key)) < F.lit(fraction))


def random_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 7, key: str = "sample_id", name: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test'); every row of a key lands on the same side."""
    draw = uniform_draw(SPLIT_SALT, seed, F.col(key))
    return df.withColumn(name, F.when(draw < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def random_folds(df: DataFrame, k: int = 2, seed: int = 7, key: str = "sample_id", name: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1, drawn with equal chances per key."""
    draw = uniform_draw(FOLD_SALT, seed, F.col(key))
    return df.withColumn(name, F.least(F.floor(draw * F.lit(k)), F.lit(k - 1)).cast("int"))


_H1, _H2, _SLICE, _ONE = "_order_h1", "_order_h2", "_order_slice", "_one"


def _with_order_keys(df: DataFrame, seed: int) -> DataFrame:
    """Attach a seeded row order made of two 64-bit hashes of each row's content.

    The order depends only on the rows and the seed, never on partitioning,
    so every pass of the ranking and every recomputed task sees the same
    order without materialising the input.  Rows that tie on both hashes
    are identical, and swapping identical rows changes no output.
    """
    cols = [F.col(c) for c in df.columns]
    return df.select(
        "*",
        row_hash(seed, *cols).alias(_H1),
        row_hash(seed + 1_000_003, *cols).alias(_H2),
    )


def _hash_slice(h: F.Column) -> F.Column:
    """Equal slices of the 64-bit hash range, in hash order."""
    scaled = (h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64) * F.lit(SLICES)
    return F.least(F.floor(scaled), F.lit(SLICES - 1)).cast("int")


def _deal_by_rank(
    df: DataFrame, groups: Sequence[str], seed: int, part: Callable[[F.Column, F.Column], F.Column], name: str
) -> DataFrame:
    """Add ``name``: the part of each row by its rank in the seeded order of its group.

    ``part`` takes a 0-based rank and the group's size, and never goes back
    as ranks grow.  Rows are counted per slice of the hash range.  A slice
    whose first and last rank belong to one part is dealt as a whole, and
    its rows stay where they were read.  Only slices that hold a cut are
    shuffled and ranked.
    """
    columns = df.columns
    keyed = _with_order_keys(df, seed).withColumn(_SLICE, _hash_slice(F.col(_H1)))
    by_group = Window.partitionBy(*groups)
    counts = keyed.groupBy(*groups, _SLICE).agg(F.count(F.lit(1)).alias("_n"))
    slices = counts.select(
        *groups,
        _SLICE,
        (F.sum("_n").over(by_group.orderBy(_SLICE)) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_group).alias("_size"),
        "_n",
    )
    first = part(F.col("_before"), F.col("_size"))
    last = part(F.col("_before") + F.col("_n") - 1, F.col("_size"))
    slices = slices.select(*groups, _SLICE, "_before", "_size", F.when(first == last, first).alias(name))
    placed = join_small(keyed, slices, [*groups, _SLICE])
    in_slice = Window.partitionBy(*groups, _SLICE).orderBy(_H1, _H2)
    rank = F.col("_before") + F.row_number().over(in_slice) - 1
    cut = placed.where(F.col(name).isNull()).withColumn("_rank", rank)
    return placed.where(F.col(name).isNotNull()).select(*columns, name).unionByName(
        cut.select(*columns, part(F.col("_rank"), F.col("_size")).alias(name))
    )


def exact_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 30, name: str = "split") -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_fraction * n)`` rows in 'test'.

    The split ignores grades; which rows go to test is fixed by the seed
    and the rows' content.
    """

    def part(rank: F.Column, size: F.Column) -> F.Column:
        return F.when(rank < F.ceil(size * F.lit(float(test_fraction))), F.lit("test")).otherwise(F.lit("train"))

    return _deal_by_rank(df, [], seed, part, name)


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 30, label: str = "quality", name: str = "fold") -> DataFrame:
    """Add ``fold`` so each class's rows spread over k folds, sizes differing by at most one.

    Within a class of m rows, the row of 0-based rank r goes to fold
    ``floor(r k / m)``.
    """
    return _deal_by_rank(df, [label], seed, lambda rank, size: F.floor(rank * F.lit(k) / size).cast("int"), name)


def class_balance(split_df: DataFrame, split: str = "split", label: str = "quality") -> DataFrame:
    """Rows per split and grade, with the grade's share of its split."""
    counts = split_df.groupBy(split, label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(split).agg(F.sum("n").alias("_split_n"))
    return join_small(counts, totals, [split]).select(
        split, label, "n", (F.col("n") / F.col("_split_n")).alias("share")
    )


def rank_values(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """1-based dense position of each distinct ``order`` value within ``keys``."""
    distinct = df.select(*keys, order).distinct().withColumn(_ONE, F.lit(1))
    return running_totals(distinct, keys, order, [_ONE]).withColumnRenamed(f"cum_{_ONE}", "position").drop(_ONE)
