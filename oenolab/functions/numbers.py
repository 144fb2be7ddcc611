"""Strict number parsing and NaN handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with optional surrounding white space: an optional sign,
# digits with at most one decimal point, and an optional exponent.  Words
# such as nan or inf and decimal commas do not match.
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def plain_decimal(text: Column) -> Column:
    """Parse ``text`` as a plain decimal; NULL when it is anything else."""
    return F.nullif(F.regexp_extract(text, PLAIN_DECIMAL, 1), F.lit("")).try_cast("double")


def checked_decimal(text: Column) -> Column:
    """The number in ``text`` that is known to be a plain decimal.

    A cast reads nearly all of them at once. The pattern is left for rare line ends that it allows and a cast does not.
    """
    return F.coalesce(text.try_cast("double"), plain_decimal(text))


def is_plain_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal; False for NULL."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL so aggregates skip it, as missing values are."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """``value`` limited to [low, high]; NULL stays NULL.

    ``least`` and ``greatest`` skip NULL arguments, so they would turn a
    missing value into a bound.
    """
    return F.when(value < F.lit(low), F.lit(low)).when(value > F.lit(high), F.lit(high)).otherwise(value)


def is_present(value: Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def all_present(columns: Iterable[str]) -> Column:
    """True when every named column is neither NULL nor NaN."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_present(F.col(name))
    return cond
