"""Broadcasting of derived tables happens only behind a size check."""

from __future__ import annotations

from pyspark.sql import functions as F

from oenolab.operators.joins import join_small, table_size


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(10_000).withColumn("k", F.col("id") % 50)
        small = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        joined = join_small(big, small, ["k"])
        assert "BroadcastHashJoin" in _plan(joined)
        assert joined.count() == 10_000
        too_many = join_small(big, small, ["k"], max_rows=10)
        assert "BroadcastHashJoin" not in _plan(too_many)
        too_wide = join_small(big, small, ["k"], max_bytes=100)
        assert "BroadcastHashJoin" not in _plan(too_wide)
        assert too_many.count() == too_wide.count() == 10_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_table_size_counts_rows_and_bytes(spark):
    rows, size = table_size(spark.createDataFrame([("a", 1), ("bb", 2)], "s string, i int"))
    assert rows == 2 and size > 0
    assert table_size(spark.range(0)) == (0, 0)
