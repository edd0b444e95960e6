"""Profiling and validation operators over long cell tables.

A cell table has columns ``by..., [row id], column_name, kind, vnum, vstr``
('numeric' cells carry ``vnum``, 'categorical' ones ``vstr``).  ``to_cells``
turns any wide DataFrame into that shape, so the same aggregates serve one
table or many models and families in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftscope.functions.stats import kurtosis_g2_to_G2, skewness_g1_to_G1
from driftscope.operators.ranks import quantile_columns


def to_cells(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None,
             id_col: str | None = None) -> DataFrame:
    """Wide -> long: one row per (row, column).  Numeric columns (booleans as
    0/1) go to ``vnum`` with NaN as null; other columns to ``vstr``."""
    by = list(by)
    skip = set(by) | ({id_col} if id_col else set())
    cols = [c for c in (columns or df.columns) if c not in skip]
    fields = {f.name: f.dataType for f in df.schema.fields}

    def cell(c: str) -> F.Column:
        t = fields[c]
        if isinstance(t, T.NumericType) or isinstance(t, T.BooleanType):
            v = F.col(c).cast("double")
            return F.struct(F.lit(c).alias("column_name"), F.lit("numeric").alias("kind"),
                            F.when(~F.isnan(v), v).alias("vnum"), F.lit(None).cast("string").alias("vstr"))
        return F.struct(F.lit(c).alias("column_name"), F.lit("categorical").alias("kind"),
                        F.lit(None).cast("double").alias("vnum"), F.col(c).cast("string").alias("vstr"))

    keep = by + ([id_col] if id_col else [])
    return df.select(*keep, F.explode(F.array(*[cell(c) for c in cols])).alias("_c")).select(*keep, "_c.*")


def _missing() -> F.Column:
    return F.col("vnum").isNull() & F.col("vstr").isNull()


def column_profile(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, missing count and percent, and type class per column."""
    by = list(by)
    return (cells.groupBy(*by, "column_name", "kind")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(_missing()).alias("missing_count"))
            .select(*by, "column_name", F.col("kind").alias("type_class"), "row_count", "missing_count",
                    (100.0 * F.col("missing_count") / F.col("row_count")).alias("missing_percent")))


def duplicate_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows minus distinct rows over all columns, nulls equal.

    Identical rows combine in the map-side partial aggregate, so repeats
    never travel twice.
    """
    by = list(by)
    others = [c for c in df.columns if c not in by]
    g = df.groupBy(*by, *others).agg(F.count(F.lit(1)).alias("_n"))
    out = g.groupBy(*by).agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("_distinct"))
    return out.select(*by, "total_rows", (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"),
                      (100.0 * (F.col("total_rows") - F.col("_distinct")) / F.col("total_rows"))
                      .alias("duplicate_percent"))


def summary_statistics(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, median, sample std, min, max, q25, q75 and bias-corrected
    skewness and excess kurtosis of each numeric column."""
    keys = list(by) + ["column_name"]
    num = cells.where(F.col("kind") == "numeric")
    vals = num.where(F.col("vnum").isNotNull())
    m = num.groupBy(*keys).agg(
        F.count("vnum").alias("count"), F.avg("vnum").alias("mean"), F.stddev_samp("vnum").alias("std"),
        F.min("vnum").alias("min"), F.max("vnum").alias("max"),
        F.skewness("vnum").alias("_g1"), F.kurtosis("vnum").alias("_g2"))
    q = quantile_columns(vals, keys, "vnum", {"median": 0.5, "q25": 0.25, "q75": 0.75})
    x = m.join(q, keys, "left")
    n = F.col("count")
    const = F.col("min") == F.col("max")
    skew = F.when(n < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(skewness_g1_to_G1(F.col("_g1"), n))
    kurt = F.when(n < 4, F.lit(None)).when(const, F.lit(0.0)).otherwise(kurtosis_g2_to_G2(F.col("_g2"), n))
    return x.select(*keys, F.col("count").cast("long"), "mean", "median",
                    F.when(n >= 2, F.col("std")).alias("std"), "min", "max", "q25", "q75",
                    skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis"))


def iqr_bounds(cells: DataFrame, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Interquartile fences [Q1 - k IQR, Q3 + k IQR] per numeric column."""
    keys = list(by) + ["column_name"]
    vals = cells.where((F.col("kind") == "numeric") & F.col("vnum").isNotNull())
    q = quantile_columns(vals, keys, "vnum", {"q25": 0.25, "q75": 0.75})
    iqr = F.col("q75") - F.col("q25")
    return q.select(*keys, (F.col("q25") - k * iqr).alias("lower"), (F.col("q75") + k * iqr).alias("upper"))


def outlier_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Values strictly outside the interquartile fences."""
    keys = list(by) + ["column_name"]
    num = cells.where(F.col("kind") == "numeric")
    bounds = iqr_bounds(cells, by)
    grid = num.select(*keys).distinct()
    x = num.join(bounds, keys, "left")
    out = x.groupBy(*keys).agg(
        F.count("vnum").alias("_n"),
        F.count_if((F.col("vnum") < F.col("lower")) | (F.col("vnum") > F.col("upper"))).alias("outlier_count"),
        F.first("lower", ignorenulls=True).alias("lower"), F.first("upper", ignorenulls=True).alias("upper"))
    out = grid.join(out, keys, "left")
    return out.select(*keys, "lower", "upper", F.coalesce("outlier_count", F.lit(0)).alias("outlier_count"),
                      F.when(F.col("_n") > 0, 100.0 * F.col("outlier_count") / F.col("_n")).alias("outlier_percent"))


def mode_values(cells: DataFrame, keys: Sequence[str], value: F.Column) -> DataFrame:
    """Most frequent non-null value per keys, ties by the smallest value."""
    keys = list(keys)
    c = cells.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull())
    counts = c.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by("_v", F.struct((-F.col("_n")).alias("n"), F.col("_v").alias("v"))).alias("mode"),
        F.count(F.lit(1)).alias("distinct_values"))


def schema_violations(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Missing columns and type mismatches of ``df`` against ``expected``
    (column -> type name).  A type matches by substring, so 'int' matches
    'bigint'.  Extra columns pass."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for col, typ in expected.items():
        if col not in actual:
            rows.append((col, "missing", typ, None))
        elif typ.lower() not in actual[col].lower():
            rows.append((col, "type_mismatch", typ, actual[col]))
    schema = "column_name string, issue string, expected string, actual string"
    return df.sparkSession.createDataFrame(rows, schema)


def readiness_gate(cells: DataFrame, targets: DataFrame, by: Sequence[str], classification: F.Column,
                   min_classes: int = 2) -> DataFrame:
    """Training-readiness checks: missing feature cells, constant
    numeric columns, missing targets, fewer than ``min_classes`` classes.

    ``targets`` has by..., target (double, null when missing) and the
    boolean column named by ``classification``'s expression context.
    """
    by = list(by)
    missing = cells.groupBy(*by).agg(F.count_if(_missing()).alias("missing_feature_cells"))
    num = cells.where(F.col("kind") == "numeric")
    const = (num.groupBy(*by, "column_name").agg(F.min("vnum").alias("_lo"), F.max("vnum").alias("_hi"))
             .where(F.col("_lo") == F.col("_hi"))
             .groupBy(*by).agg(F.array_sort(F.collect_list("column_name")).alias("constant_columns")))
    t = targets.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col("target").isNull()).alias("missing_targets"),
                                 F.count_distinct("target").alias("_classes"),
                                 F.max(classification).alias("_is_cls"))
    x = t.join(missing, by, "left").join(const, by, "left")
    cc = F.coalesce("constant_columns", F.array().cast("array<string>"))
    classes = F.when(F.col("_is_cls"), F.col("_classes"))
    issues = F.array_compact(F.array(
        F.when(F.coalesce("missing_feature_cells", F.lit(0)) > 0, F.lit("missing_values")),
        F.when(F.size(cc) > 0, F.lit("constant_columns")),
        F.when(F.col("missing_targets") > 0, F.lit("missing_targets")),
        F.when(F.col("_is_cls") & (F.col("_classes") < min_classes), F.lit("single_class"))))
    return x.select(*by, "rows", F.coalesce("missing_feature_cells", F.lit(0)).alias("missing_feature_cells"),
                    cc.alias("constant_columns"), "missing_targets", classes.alias("target_classes"),
                    issues.alias("issues"), (F.size(issues) == 0).alias("ready"))


def infer_task(targets: DataFrame, by: Sequence[str], max_classes: int = 20) -> DataFrame:
    """Classification when every target is integral and there are at most
    ``max_classes`` distinct values, else regression."""
    by = list(by)
    t = targets.where(F.col("target").isNotNull())
    out = t.groupBy(*by).agg(F.count(F.lit(1)).alias("targets"),
                             F.count_distinct("target").alias("distinct_targets"),
                             F.bool_and(F.col("target") == F.floor("target")).alias("all_integral"))
    return out.withColumn("inferred_task", F.when(F.col("all_integral") & (F.col("distinct_targets") <= max_classes),
                                                  F.lit("classification")).otherwise(F.lit("regression")))
