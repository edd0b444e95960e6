"""Telemetry operators: trailing time windows, counters and histograms,
cumulative counters with restarts, and request-log normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def valid_value(c: Column) -> Column:
    """A metric value that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def trailing_window_agg(points: DataFrame, keys: Sequence[str], ts_col: str, value_col: str,
                        window_seconds: int, id_col: str, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """For every point, avg/sum/min/max/count of its series' valid values
    with ts in [ts - window, ts], both ends included; all null when none.

    The series is cut into time buckets; a point is also context in every
    later bucket that ``window_seconds`` reach, so a long or busy
    series is spread over many tasks instead of one partition per series.
    """
    keys = list(keys)
    t = F.unix_micros(F.col(ts_col))
    b = F.floor(t / (bucket_seconds * MICROS))
    base = points.select(*keys, id_col, ts_col, value_col, t.alias("_t"), b.alias("_b"), F.lit(True).alias("_own"))
    reached = F.floor((F.col("_t") + window_seconds * MICROS) / (bucket_seconds * MICROS))
    ctx = base.where(reached > F.col("_b")).select(
        *keys, id_col, ts_col, value_col, "_t", F.explode(F.sequence(F.col("_b") + 1, reached)).alias("_b"),
        F.lit(False).alias("_own"))
    u = base.unionByName(ctx)
    v = F.when(valid_value(F.col(value_col)), F.col(value_col))
    w = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-window_seconds * MICROS, 0)
    out = u.select(*keys, id_col, ts_col, "_own", F.avg(v).over(w).alias("avg"), F.sum(v).over(w).alias("sum"),
                   F.min(v).over(w).alias("min"), F.max(v).over(w).alias("max"), F.count(v).over(w).alias("_n"),
                   F.stddev_pop(v).over(w).alias("std"), F.col(value_col).alias("_value"))
    out = out.where("_own")
    return out.select(*keys, id_col, ts_col, "avg", "sum", "min", "max", F.when(F.col("_n") > 0, F.col("_n")).alias("count"),
                      "std", F.col("_value").alias(value_col))


def high_outliers(points: DataFrame, keys: Sequence[str], ts_col: str, value_col: str, id_col: str,
                  window_seconds: int = 3600, sigmas: float = 3.0, min_points: int = 11) -> DataFrame:
    """Points above mean + ``sigmas`` standard deviations of their trailing window.

    Adds ``threshold`` and ``severity``: high from one deviation further up,
    else medium.  Windows with fewer than ``min_points`` valid values, or with
    equal values only, have no outliers.
    """
    x = trailing_window_agg(points.where(valid_value(F.col(value_col))), keys, ts_col, value_col, window_seconds, id_col)
    x = x.where((F.col("count") >= min_points) & (F.col("min") < F.col("max")))
    above = lambda n: F.col("avg") + n * F.col("std")
    return x.where(F.col(value_col) > above(sigmas)).select(
        *keys, id_col, ts_col, value_col, above(sigmas).alias("threshold"),
        F.when(F.col(value_col) > above(sigmas + 1), "high").otherwise("medium").alias("severity"))


def counter_increase(points: DataFrame, keys: Sequence[str], ts_col: str, value_col: str,
                     tie_col: str) -> DataFrame:
    """Total increase of a cumulative counter per key: the sum over
    consecutive points of the rise, where a drop means a restart and the
    new value counts as the rise.  ``points`` should already be limited to
    the wanted time range (a partition holds one key's points)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(ts_col, tie_col)
    prev = F.lag(value_col).over(w)
    inc = F.when(prev.isNull(), F.lit(0.0)).when(F.col(value_col) >= prev, F.col(value_col) - prev) \
        .otherwise(F.col(value_col))
    return points.select(*keys, inc.alias("_inc")).groupBy(*keys).agg(F.sum("_inc").alias("increase"))


def normalize_endpoint(c: Column) -> Column:
    """Drop the query string, then one trailing '/' (unless the path is
    '/'), then lower-case."""
    path = F.split(c, r"\?", 2).getItem(0)
    path = F.when((F.length(path) > 1) & path.endswith("/"),
                  F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)
    return F.lower(path)


LATENCY_BOUNDS_MS = (5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000)


def cumulative_histogram(df: DataFrame, keys: Sequence[str], value_col: str,
                         bounds: Sequence[float] = LATENCY_BOUNDS_MS) -> DataFrame:
    """Counts, value sum and cumulative bucket counts (<= each bound, then
    +inf) per key; a null value counts only in the +inf bucket."""
    keys = list(keys)
    v = F.col(value_col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("request_count"), F.sum(v).alias("duration_sum_ms"),
        F.array(*[F.count_if(v <= b) for b in bounds], F.count(F.lit(1))).alias("bucket_counts"))


def recent_means(points: DataFrame, key: str, kind_col: str, primary: str, ts_col: str, tie_col: str,
                 value_col: str, sizes: Sequence[int] = (5, 10), bucket_seconds: int = 6 * 3600) -> DataFrame:
    """For every point of kind ``primary``: the means of the last n points of
    each kind (n in ``sizes``) at or before it, null until n points exist.

    The series of each key is cut into time buckets.  Every bucket receives
    as context the last max(sizes) earlier points of each kind, gathered from
    the per-bucket tails (a table of keys x buckets), so the rolling frames
    are exact while no task holds more than one bucket of one key.
    Returns key, tie, ts and ``{kind}_{n}`` columns; other kinds are matched
    as of the point (at equal times they count as earlier).
    """
    depth = max(sizes)
    b = F.floor(F.unix_seconds(F.col(ts_col)) / bucket_seconds)
    base = points.select(key, kind_col, ts_col, tie_col, value_col, b.alias("_b"), F.lit(True).alias("_own"))
    wt = Window.partitionBy(key, kind_col, "_b").orderBy(F.col(ts_col).desc(), F.col(tie_col).desc())
    tails = (base.withColumn("_r", F.row_number().over(wt)).where(F.col("_r") <= depth)
             .groupBy(key, kind_col, "_b").agg(F.collect_list(F.struct(ts_col, tie_col, value_col)).alias("_tail")))
    # Last ``depth`` points up to and including each bucket that has data:
    # every such bucket holds at least one point, so ``depth`` of them suffice.
    wdata = Window.partitionBy(key, kind_col).orderBy("_b").rowsBetween(-(depth - 1), 0)
    upto = tails.select(key, kind_col, "_b", F.slice(F.reverse(F.array_sort(F.flatten(
        F.collect_list("_tail").over(wdata)))), 1, depth).alias("_upto"))
    targets = base.where(F.col(kind_col) == primary).select(key, "_b").distinct()
    kinds = base.select(key, kind_col).distinct()
    marks = (targets.join(kinds, key).withColumn("_q", F.lit(True))
             .join(upto, [key, kind_col, "_b"], "full_outer"))
    wprev = Window.partitionBy(key, kind_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ctx = marks.select(key, kind_col, "_b", "_q", F.last("_upto", ignorenulls=True).over(wprev).alias("_prev")) \
        .where(F.col("_q") & F.col("_prev").isNotNull())
    ctx = ctx.select(key, kind_col, "_b", F.explode("_prev").alias("_p")).select(key, kind_col, F.col(f"_p.{ts_col}").alias(ts_col),
                                          F.col(f"_p.{tie_col}").alias(tie_col), F.col(f"_p.{value_col}").alias(value_col),
                                          "_b", F.lit(False).alias("_own"))
    u = base.unionByName(ctx)
    wk = Window.partitionBy(key, "_b", kind_col).orderBy(ts_col, tie_col)
    means = {}
    for n in sizes:
        w = wk.rowsBetween(-(n - 1), 0)
        means[n] = F.when(F.count(F.lit(1)).over(w) == n, F.avg(value_col).over(w))
    u = u.select("*", *[means[n].alias(f"_m{n}") for n in sizes])
    is_primary = (F.col(kind_col) == primary)
    wall = (Window.partitionBy(key, "_b").orderBy(ts_col, is_primary.cast("int"), tie_col)
            .rowsBetween(Window.unboundedPreceding, 0))
    other = F.when(~is_primary, F.struct(*[F.col(f"_m{n}").alias(f"m{n}") for n in sizes]))
    u = u.withColumn("_other", F.last(other, ignorenulls=True).over(wall)).where(is_primary & F.col("_own"))
    return u.select(key, tie_col, ts_col, *[F.col(f"_m{n}").alias(f"own_{n}") for n in sizes],
                    *[F.col(f"_other.m{n}").alias(f"other_{n}") for n in sizes])
