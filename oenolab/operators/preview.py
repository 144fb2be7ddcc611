"""Row previews in a repeatable order, plain and transposed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ("sample_id", "analysed_at", "loaded_at")) -> DataFrame:
    """The first ``n`` rows by ``order`` ascending; a distributed top-n, not a sort."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def preview_transposed(df: DataFrame, n: int = 5, order: Sequence[str] = ("sample_id", "analysed_at", "loaded_at")) -> DataFrame:
    """One row per column with the first ``n`` rows' values as text columns.

    Only the ``n`` preview rows are transposed, so the work after the top-n
    is on ``n`` rows whatever the table size.
    """
    columns = df.columns
    top = preview(df, n, order)
    w = Window.orderBy(*[F.col(c).asc() for c in order])
    numbered = top.select(F.row_number().over(w).alias("_row"), *[F.col(c).cast("string").alias(c) for c in columns])
    long = numbered.unpivot(["_row"], columns, "column_name", "value")
    positions = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i + 1))])
    wide = long.groupBy("column_name").pivot("_row", list(range(1, n + 1))).agg(F.first("value"))
    names = [F.col(str(i)).alias(f"value_{i}") for i in range(1, n + 1)]
    all_columns = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return all_columns.join(wide, "column_name", "left").select(
        F.element_at(positions, F.col("column_name")).cast("int").alias("position"), "column_name", *names
    )
