"""Distributed running sums and exact quantiles.

A window partitioned by a whole group sends that group to one task.  Here a
group is first cut into range buckets (edges from a bounded quantile sketch),
bucket totals give each bucket's offset, and the running sum is finished by a
window inside each bucket.  The number of buckets follows from the measured
size of the largest group, so a task's share is bounded whatever that size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the largest group for each of its buckets.
BUCKET_ROWS = 1_000_000


def _bucket_edges(df: DataFrame, keys: list[str], order_col: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    return (df.groupBy(*keys)
            .agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 20 * buckets)).alias("_edges"))
            .withColumn("_edges", F.array_distinct(F.array_sort("_edges"))))


def max_group_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the largest group (0 for an empty input); one small job."""
    keys = list(keys)
    g = df.groupBy(*keys).count() if keys else df.groupBy().count()
    v = g.agg(F.max("count")).first()[0]
    return int(v or 0)


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys], F.lit(True))


def running_sums(df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str],
                 buckets: int | None = None, descending: bool = False, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows ordered strictly before) and
    ``tot_<c>`` (group total) for every column of ``sum_cols``.

    ``df`` must hold one row per (keys, order_col, tie_cols...); collapse
    ties first.  With ``descending`` the order runs from the largest value
    down (tie columns stay ascending).  Rows with a null key form a group, and
    null values of ``order_col`` come first, or last in descending order.
    Without ``buckets`` their number follows from the largest group; a group
    in one bucket needs no edges and no offsets.
    """
    keys = list(keys)
    if buckets is None:
        buckets = -(-max_group_rows(df, keys) // BUCKET_ROWS)
    bucket = F.lit(0)
    if buckets > 1:
        edges = _bucket_edges(df, keys, order_col, buckets).withColumnsRenamed({k: f"_k_{k}" for k in keys})
        df = df.join(edges, _same(df, edges, keys), "left").drop(*[f"_k_{k}" for k in keys])
        order = F.col(order_col).cast("double")
        bucket = F.when(order.isNull(), 0).otherwise(F.size(F.filter(
            F.coalesce("_edges", F.array().cast("array<double>")), lambda e: e < order)))
    x = df.withColumn("_bucket", -bucket if descending else bucket).drop("_edges")
    ordered = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy(*keys, "_bucket")
    before = (inside.orderBy(ordered, *[F.col(c).asc() for c in tie_cols]).rowsBetween(Window.unboundedPreceding, -1))
    sums = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in sum_cols}
    if buckets <= 1:
        return x.select("*", *[v.alias(f"cum_{c}") for c, v in sums.items()],
                        *[F.sum(c).over(inside).alias(f"tot_{c}") for c in sum_cols]).drop("_bucket")
    totals = x.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_k_{k}") for k in [*keys, "_bucket"]],
                            *[F.coalesce(F.sum(f"_b_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
                            *[F.sum(f"_b_{c}").over(group).alias(f"tot_{c}") for c in sum_cols])
    x = x.select("*", *[v.alias(f"_in_{c}") for c, v in sums.items()])
    out = x.join(offsets, _same(x, offsets, [*keys, "_bucket"]))
    return (out.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.col(f"_in_{c}") for c in sum_cols})
            .drop("_bucket", *[f"_k_{k}" for k in [*keys, "_bucket"]], *[f"_{p}_{c}" for p in ("off", "in") for c in sum_cols]))


def exact_quantiles(values: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                    buckets: int | None = None, weight_col: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Same definition as ``percentile_cont`` / pandas ``quantile``: for n
    values and probability p, h = p (n - 1), result v[floor h] +
    (h - floor h)(v[ceil h] - v[floor h]).  Nulls and NaN are ignored.
    Returns (keys..., p, q) with one row per group that has a value.  With
    ``weight_col`` the input is already counted: one row per distinct value
    with its multiplicity.
    """
    keys = list(keys)
    v = F.col(value_col).cast("double")
    w = F.lit(1) if weight_col is None else F.col(weight_col)
    counts = (values.select(*keys, v.alias("_v"), w.alias("_w")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(*keys, "_v").agg(F.sum("_w").alias("_n")).where(F.col("_n") > 0))
    rs = running_sums(counts, keys, "_v", ["_n"], buckets)
    plist = F.array(*[F.lit(float(p)) for p in probs])
    targets = F.transform(plist, lambda p: F.struct(
        p.alias("p"), F.floor(p * (F.col("tot__n") - 1)).alias("lo"),
        F.ceil(p * (F.col("tot__n") - 1)).alias("hi")))
    start, end = F.col("cum__n"), F.col("cum__n") + F.col("_n")
    hits = rs.select(*keys, "_v", "tot__n", F.filter(targets, lambda t: ((t["lo"] >= start) & (t["lo"] < end))
                                                     | ((t["hi"] >= start) & (t["hi"] < end))).alias("_t"),
                     start.alias("_s"), end.alias("_e"))
    hits = hits.where(F.size("_t") > 0).select(*keys, "_v", "tot__n", "_s", "_e", F.explode("_t").alias("t"))
    agg = (hits.groupBy(*keys, F.col("t.p").alias("p"))
           .agg(F.max(F.when((F.col("t.lo") >= F.col("_s")) & (F.col("t.lo") < F.col("_e")), F.col("_v"))).alias("_lo"),
                F.max(F.when((F.col("t.hi") >= F.col("_s")) & (F.col("t.hi") < F.col("_e")), F.col("_v"))).alias("_hi"),
                F.first("tot__n").alias("_n")))
    h = F.col("p") * (F.col("_n") - 1)
    return agg.select(*keys, "p", (F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))).alias("q"))


def quantile_columns(values: DataFrame, keys: Sequence[str], value_col: str,
                     named: dict[str, float], buckets: int | None = None,
                     weight_col: str | None = None) -> DataFrame:
    """Exact quantiles pivoted to one column per name, e.g. {"q25": .25}."""
    q = exact_quantiles(values, keys, value_col, list(named.values()), buckets, weight_col)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.abs(F.col("p") - p) < 1e-12, F.col("q"))).alias(name)
                                  for name, p in named.items()])


def positions(df: DataFrame, keys: Sequence[str], order_col: str, tie_cols: Sequence[str] = (),
              buckets: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``pos`` (0-based place in the order within keys) and ``group_size``.

    Equivalent to ``row_number() - 1`` over a window partitioned by keys,
    without sending a whole group to one task.
    """
    x = df.withColumn("_one", F.lit(1))
    rs = running_sums(x, keys, order_col, ["_one"], buckets, descending, tie_cols)
    return (rs.withColumnRenamed("cum__one", "pos").withColumnRenamed("tot__one", "group_size")
            .drop("_one"))
