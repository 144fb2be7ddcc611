"""Joins against small derived tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import UserDefinedType

from oenolab.session import checkpointed

# Largest derived table that is still broadcast to every task: rows, and
# bytes measured as the length of each row written as JSON.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and their approximate serialised size in bytes, in one pass."""
    plain = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, UserDefinedType)]
    width = F.length(F.to_json(F.struct(*plain))) if plain else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``big`` with a table expected to be small.

    The small side is checkpointed and measured first.  Only when it holds at
    most ``max_rows`` rows and about ``max_bytes`` bytes is it broadcast;
    otherwise the join is left to the planner (a shuffled join, re-planned
    at run time by adaptive execution).  The join reads the checkpoint, so
    its upstream runs once and no memory stays taken.  Columns named by a list match
    NULL with NULL, as groups do.
    """
    small = checkpointed(small)
    rows, size = table_size(small)
    keys = [] if isinstance(on, Column) else on
    right = small.withColumnsRenamed({k: f"_small_{k}" for k in keys}) if keys else small
    if rows <= max_rows and size <= max_bytes:
        right = F.broadcast(right)
    if not keys:
        return big.join(right, on, how)
    same = [F.col(k).eqNullSafe(F.col(f"_small_{k}")) for k in keys]
    rest = [c for c in [*big.columns, *small.columns] if c not in on]
    return big.join(right, same, how).select(*on, *rest)
