"""Running totals, ranks and exact quantiles without single-task windows.

A window partitioned only by a group key sends the whole group to one task,
and an unpartitioned window sends the whole table.  Here each group is first
cut into ordered buckets at approximate quantiles of the ordering value.  A
small table of bucket totals gives each bucket its offset, and the final
window runs within (group, bucket), so no task holds more than about
``1 / n_buckets`` of a group, however large or skewed it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oenolab.operators.joins import join_small
from oenolab.session import checkpointed

DEFAULT_BUCKETS = 128

# A sketched quantile is off by at most 1 / SKETCH_ACCURACY of a group's rows; brackets reach twice as far.
SKETCH_ACCURACY = 10_000
BRACKET_REACH = 2 / SKETCH_ACCURACY

# Up to this many distinct values in all brackets together, one window ranks each bracket.
WINDOW_ROW_LIMIT = 1_000_000

_BOUNDS = "_bucket_bounds"
_BUCKET = "_bucket"
_ONE = "_all_rows"


def _bucket_expr(order: str, descending: bool) -> F.Column:
    x = F.col(order)
    if descending:
        return F.size(F.filter(F.col(_BOUNDS), lambda b: b > x))
    return F.size(F.filter(F.col(_BOUNDS), lambda b: b < x))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    values: Sequence[str],
    descending: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
    next_value: bool = False,
) -> DataFrame:
    """Add ``cum_<v>``: the running total of each ``v`` along ``order`` within ``keys``.

    Totals are inclusive of the current row and follow the row order given
    by ``order`` (ascending unless ``descending``).  The ordering should be
    unique within a group (pre-aggregate equal values first); extra order
    columns break ties.  With ``next_value`` a column ``next_<order>`` holds
    the following value of the first order column, NULL for the last row.

    Rows with a NULL group key form a group of their own.

    Groups are cut into ``n_buckets`` at approximate quantiles of the first
    order column.
    """
    orders = [order] if isinstance(order, str) else list(order)
    first = orders[0]
    keys = list(keys)
    work = df
    if not keys:
        work = work.withColumn(_ONE, F.lit(0))
        keys_eff = [_ONE]
    else:
        keys_eff = keys

    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = work.groupBy(*keys_eff).agg(F.percentile_approx(F.col(first), probs, 10 * n_buckets).alias(_BOUNDS))
    bucketed = join_small(work, bounds, keys_eff).withColumn(_BUCKET, _bucket_expr(first, descending)).drop(_BOUNDS)

    direction = F.desc if descending else F.asc
    agg_cols = [F.sum(v).alias(f"_tot_{v}") for v in values]
    if next_value:
        agg_cols.append((F.max(first) if descending else F.min(first)).alias("_bucket_first"))
    totals = bucketed.groupBy(*keys_eff, _BUCKET).agg(*agg_cols)
    # Bucket ids already follow the traversal order, ascending or descending.
    over_buckets = Window.partitionBy(*keys_eff).orderBy(F.asc(_BUCKET))
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    if next_value:
        offset_cols.append(F.lead("_bucket_first").over(over_buckets).alias("_next_bucket_first"))
    offsets = totals.select(*keys_eff, _BUCKET, *offset_cols)

    joined = join_small(bucketed, offsets, [*keys_eff, _BUCKET])
    within = Window.partitionBy(*keys_eff, _BUCKET).orderBy(*[direction(o) for o in orders])
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(upto)).alias(f"cum_{v}") for v in values],
        *(
            [F.coalesce(F.lead(first).over(within), F.col("_next_bucket_first")).alias(f"next_{first}")]
            if next_value
            else []
        ),
    )
    return out


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    counts: str | None = None,
) -> DataFrame:
    """Linear-interpolated quantiles per group, exact and fully distributed.

    The p-quantile of n sorted values sits at 0-based position p(n - 1),
    interpolating between the neighbouring values, as pandas, DuckDB's
    ``quantile_cont`` and Spark's ``percentile`` do.  Equal values are
    counted first, running counts locate each position, and only the few
    values at those positions are kept.  ``long`` may already hold distinct
    values with a count column ``counts`` (then pass a checkpointed table,
    since the ranking reads it several times); otherwise the distinct
    values are counted and checkpointed here.  NULL values are ignored.
    For values that hardly repeat, use :func:`selected_quantiles`.
    Output: ``keys``, ``n`` and one column per entry of ``probs``.
    """
    keys = list(keys)
    work = long if keys else long.withColumn(_ONE, F.lit(0))
    keys_eff = keys or [_ONE]
    if counts is None:
        distinct = checkpointed(
            work.where(F.col(value).isNotNull()).groupBy(*keys_eff, value).agg(F.count(F.lit(1)).alias("_cnt"))
        )
    else:
        distinct = work.where(F.col(value).isNotNull()).select(*keys_eff, value, F.col(counts).alias("_cnt"))
    ranked = running_totals(distinct, keys_eff, value, ["_cnt"])

    sizes = distinct.groupBy(*keys_eff).agg(F.sum("_cnt").alias("n"))
    pos_rows = [F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in probs.items()]
    renamed = [F.col(k).alias(f"_pk_{k}") for k in keys_eff]
    positions = (
        sizes.select(*renamed, "n", F.explode(F.array(*pos_rows)).alias("_qp"))
        .select(
            *[f"_pk_{k}" for k in keys_eff],
            F.col("_qp.q").alias("q"),
            (F.col("_qp.p") * (F.col("n") - 1)).alias("_pos"),
        )
        .select(
            *[f"_pk_{k}" for k in keys_eff],
            "q",
            F.floor("_pos").alias("_lo"),
            F.ceil("_pos").alias("_hi"),
            (F.col("_pos") - F.floor("_pos")).alias("_frac"),
        )
    )
    start = F.col("cum__cnt") - F.col("_cnt")
    in_lo = (F.col("_lo") >= start) & (F.col("_lo") < F.col("cum__cnt"))
    in_hi = (F.col("_hi") >= start) & (F.col("_hi") < F.col("cum__cnt"))
    on = in_lo | in_hi
    for k in keys_eff:
        on = F.col(k).eqNullSafe(F.col(f"_pk_{k}")) & on
    hits = join_small(ranked, positions, on).select(
        *keys_eff,
        "q",
        "_frac",
        F.when(in_lo, F.col(value)).alias("_v_lo"),
        F.when(in_hi, F.col(value)).alias("_v_hi"),
    )
    per_q = hits.groupBy(*keys_eff, "q").agg(
        F.max("_v_lo").alias("_v_lo"), F.max("_v_hi").alias("_v_hi"), F.first("_frac").alias("_frac")
    )
    interp = F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))
    wide = per_q.groupBy(*keys_eff).agg(*[F.max(F.when(F.col("q") == name, interp)).alias(name) for name in probs])
    out = join_small(sizes, wide, keys_eff, "left")
    return out.drop(_ONE) if not keys else out


def selected_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    reach: float = BRACKET_REACH,
) -> DataFrame:
    """The quantiles of :func:`exact_quantiles` for values that hardly repeat, such as durations.

    Counting equal values first would then shuffle nearly every row.  Here a
    first pass sketches each group and brackets every position between two of
    its values, ``reach`` of the rows to either side.  A second pass counts
    the values below each bracket and ranks only those inside, so no other
    value is shuffled.  A bracket that misses its position is widened to the
    whole group.

    ``long`` is read twice.  NULL values are ignored; a group of nothing else
    keeps its row, with ``n`` 0 and NULL quantiles.  Output: ``keys``, ``n`` and
    one column per entry of ``probs``.
    """
    keys_eff = list(keys) or [_ONE]
    work = long if keys else long.withColumn(_ONE, F.lit(0))
    v = F.col(value)
    edges = [min(max(p + side * reach, 0.0), 1.0) for p in probs.values() for side in (-1, 1)]
    groups = checkpointed(
        work.groupBy(*keys_eff).agg(
            F.count(v).alias("n"),
            F.min(v).alias("_least"),
            F.max(v).alias("_most"),
            F.percentile_approx(v, edges, SKETCH_ACCURACY).alias("_edges"),
        )
    )

    def edge(i: int, end: str) -> Column:
        return F.col(end) if edges[i] in (0.0, 1.0) else F.get("_edges", i)

    def brackets(low, high) -> Column:
        return F.array(*[
            F.struct(
                F.lit(name).alias("q"),
                (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"),
                low(2 * i).alias("low"),
                high(2 * i + 1).alias("high"),
            )
            for i, (name, p) in enumerate(probs.items())
        ]).alias("_brackets")

    present, filled = work.where(v.isNotNull()).select(*keys_eff, value), groups.where("n > 0")
    narrow = filled.select(*keys_eff, brackets(lambda i: edge(i, "_least"), lambda i: edge(i, "_most")))
    found = checkpointed(_bracketed_values(present, keys_eff, value, narrow))
    missed = F.col("_v_lo").isNull() | F.col("_v_hi").isNull()
    if not found.where(missed).isEmpty():
        again = found.where(missed).groupBy(*keys_eff).agg(F.collect_set("_q").alias("_missed"))
        whole = join_small(filled, again, keys_eff).select(
            *keys_eff, "_missed", brackets(lambda i: F.col("_least"), lambda i: F.col("_most"))
        )
        whole = whole.select(*keys_eff, F.filter("_brackets", lambda b: F.array_contains("_missed", b["q"])).alias("_brackets"))
        found = found.where(~missed).unionByName(_bracketed_values(present, keys_eff, value, whole))

    interp = F.col("_v_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_v_hi") - F.col("_v_lo"))
    wide = found.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys_eff]).agg(
        *[F.max(F.when(F.col("_q") == name, interp)).alias(name) for name in probs]
    )
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys_eff]
    out = groups.drop("_least", "_most", "_edges").join(wide, same, "left").drop(*[f"_k_{k}" for k in keys_eff])
    return out.drop(_ONE) if not keys else out


def _bracketed_values(present: DataFrame, keys: list[str], value: str, brackets: DataFrame) -> DataFrame:
    """The values at the places around each bracket's position, NULL where the bracket does not hold them.

    Values below a bracket are only counted, under NULL, which sorts first and so starts the running count.
    """
    v, by = F.col(value), [*keys, "_q", "_pos"]
    reached = F.filter("_brackets", lambda b: v <= b["high"])
    counts = checkpointed(
        join_small(present, brackets, keys)
        .select(*keys, value, F.explode(reached).alias("_b"))
        .groupBy(*keys, F.col("_b.q").alias("_q"), F.col("_b.pos").alias("_pos"), F.when(v >= F.col("_b.low"), v).alias(value))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    if counts.count() <= WINDOW_ROW_LIMIT:
        upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.withColumn("cum__cnt", F.sum("_cnt").over(upto))
    else:
        ranked = running_totals(counts, by, value, ["_cnt"])

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("cum__cnt") - F.col("_cnt") <= place) & (place < F.col("cum__cnt")), v))

    return ranked.groupBy(*by).agg(value_at(F.floor("_pos")).alias("_v_lo"), value_at(F.ceil("_pos")).alias("_v_hi"))
