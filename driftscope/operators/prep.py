"""Preprocessing operators: fit on long cells, apply to long cells.

Cells: ``by..., row id, column_name, kind, vnum, vstr``.  Each fit returns
a small parameter table (one row per group and column) that a transform
joins back; parameter tables are bounded by the number of columns, so the
joins broadcast them.  ``PreprocessingChain`` composes the stages and saves
its fitted parameters as JSON.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftscope.operators import profile
from driftscope.operators.ranks import positions, quantile_columns


def _null() -> F.Column:
    return F.col("vnum").isNull() & F.col("vstr").isNull()


def missing_ratios(cells: DataFrame, by: Sequence[str], row_count: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(by..., column_name, missing_ratio, dropped): null cells / frame rows;
    dropped when strictly above ``threshold``.  ``row_count`` has by...
    and ``rows``; cells absent for a row count as null."""
    by = list(by)
    present = cells.where(~_null()).groupBy(*by, "column_name").agg(F.count(F.lit(1)).alias("_present"))
    cols = cells.select(*by, "column_name").distinct()
    x = cols.join(present, [*by, "column_name"], "left").join(row_count, by)
    ratio = 1.0 - F.coalesce("_present", F.lit(0)) / F.col("rows")
    return x.select(*by, "column_name", ratio.alias("missing_ratio"), (ratio > threshold).alias("dropped"))


def fit_imputer(cells: DataFrame, by: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill values per column: median or mean for numeric columns, most
    frequent value (ties by smallest) for categorical ones and for 'mode'."""
    by = list(by)
    keys = [*by, "column_name"]
    grid = cells.select(*keys, "kind").distinct()
    nulls = cells.groupBy(*keys).agg(F.count_if(_null()).alias("filled_cells"))
    num = cells.where((F.col("kind") == "numeric") & F.col("vnum").isNotNull())
    if strategy == "median":
        num_fill = quantile_columns(num, keys, "vnum", {"_fill": 0.5})
    elif strategy == "mean":
        num_fill = num.groupBy(*keys).agg(F.avg("vnum").alias("_fill"))
    elif strategy == "mode":
        num_fill = profile.mode_values(num, keys, F.col("vnum")).select(*keys, F.col("mode").alias("_fill"))
    else:
        raise ValueError(f"unknown strategy {strategy}")
    cat_fill = profile.mode_values(cells.where(F.col("kind") == "categorical"), keys, F.col("vstr")).select(
        *keys, F.col("mode").alias("_text"))
    x = grid.join(num_fill, keys, "left").join(cat_fill, keys, "left").join(nulls, keys, "left")
    return x.select(*keys, "kind", F.lit(strategy).alias("strategy"),
                    F.when(F.col("kind") == "numeric", F.col("_fill")).alias("fill_number"),
                    F.when(F.col("kind") == "categorical", F.col("_text")).alias("fill_text"), "filled_cells")


def apply_imputer(cells: DataFrame, by: Sequence[str], fills: DataFrame) -> DataFrame:
    keys = [*by, "column_name"]
    x = cells.join(F.broadcast(fills.select(*keys, "fill_number", "fill_text")), keys, "left")
    return x.withColumn("vnum", F.when(F.col("kind") == "numeric", F.coalesce("vnum", "fill_number"))) \
        .withColumn("vstr", F.when(F.col("kind") == "categorical", F.coalesce("vstr", "fill_text"))) \
        .drop("fill_number", "fill_text")


def fit_outlier_bounds(cells: DataFrame, by: Sequence[str], method: str = "iqr", k: float = 1.5,
                       z: float = 3.0) -> DataFrame:
    """Bounds per numeric column: IQR fences, or mean -/+ z sample std."""
    by = list(by)
    keys = [*by, "column_name"]
    num = cells.where(F.col("kind") == "numeric")
    grid = num.select(*keys).distinct()
    if method == "iqr":
        b = profile.iqr_bounds(cells, by, k)
    elif method == "zscore":
        st = num.groupBy(*keys).agg(F.avg("vnum").alias("_m"), F.stddev_samp("vnum").alias("_s"))
        b = st.select(*keys, (F.col("_m") - z * F.col("_s")).alias("lower"), (F.col("_m") + z * F.col("_s")).alias("upper"))
    else:
        raise ValueError(f"unknown method {method}")
    return grid.join(b, keys, "left").select(*keys, F.lit(method).alias("method"), "lower", "upper")


def clip_and_flag(cells: DataFrame, by: Sequence[str], bounds: DataFrame, row_key: str) -> DataFrame:
    """Clip numeric values into bounds, flag values strictly outside, and mark
    rows the 'remove' action keeps (no value outside, no null)."""
    keys = [*by, "column_name"]
    num = cells.where(F.col("kind") == "numeric").join(F.broadcast(bounds.select(*keys, "lower", "upper")), keys, "left")
    v = F.col("vnum")
    out = F.when(v.isNull(), None).when(v < F.col("lower"), F.col("lower")).when(v > F.col("upper"), F.col("upper")) \
        .otherwise(v)
    flag = F.coalesce((v < F.col("lower")) | (v > F.col("upper")), F.lit(False))
    x = num.select(*by, row_key, "column_name", v.alias("value_in"), out.alias("value_out"), flag.alias("is_outlier"))
    keep = x.groupBy(row_key).agg((~F.bool_or(F.col("is_outlier") | F.col("value_in").isNull())).alias("kept_by_remove"))
    return x.join(keep, row_key)


def fit_scaler(cells: DataFrame, by: Sequence[str], method: str = "standard") -> DataFrame:
    """(by..., column_name, method, center, scale) per numeric column:
    standard = mean and population std; minmax = min and range; robust =
    median and IQR.  A zero scale becomes 1."""
    by = list(by)
    keys = [*by, "column_name"]
    num = cells.where((F.col("kind") == "numeric") & F.col("vnum").isNotNull())
    if method == "standard":
        p = num.groupBy(*keys).agg(F.avg("vnum").alias("center"), F.stddev_pop("vnum").alias("scale"))
    elif method == "minmax":
        p = num.groupBy(*keys).agg(F.min("vnum").alias("center"), (F.max("vnum") - F.min("vnum")).alias("scale"))
    elif method == "robust":
        q = quantile_columns(num, keys, "vnum", {"center": 0.5, "_q1": 0.25, "_q3": 0.75})
        p = q.select(*keys, "center", (F.col("_q3") - F.col("_q1")).alias("scale"))
    else:
        raise ValueError(f"unknown method {method}")
    return p.select(*keys, F.lit(method).alias("method"), "center",
                    F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")).alias("scale"))


def apply_scaler(cells: DataFrame, by: Sequence[str], params: DataFrame) -> DataFrame:
    keys = [*by, "column_name"]
    x = cells.join(F.broadcast(params.select(*keys, "center", "scale")), keys, "left")
    return x.withColumn("vnum", F.when(F.col("kind") == "numeric",
                                       (F.col("vnum") - F.col("center")) / F.col("scale")).otherwise(F.col("vnum"))) \
        .drop("center", "scale")


def fit_label_codes(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., column_name, value, code): 0-based place of each distinct
    value in ascending code-point order.  One window per column over
    its distinct values only."""
    by = list(by)
    keys = [*by, "column_name"]
    vals = cells.where((F.col("kind") == "categorical") & F.col("vstr").isNotNull()).select(
        *keys, F.col("vstr").alias("value")).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("value").asc())
    return vals.select(*keys, "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_label_codes(cells: DataFrame, by: Sequence[str], codes: DataFrame) -> DataFrame:
    """Categorical values -> codes; an unseen value raises at run time."""
    keys = [*by, "column_name"]
    x = cells.join(F.broadcast(codes.withColumnRenamed("value", "vstr")), [*keys, "vstr"], "left")
    unseen = (F.col("kind") == "categorical") & F.col("vstr").isNotNull() & F.col("code").isNull()
    code = F.when(unseen, F.raise_error(F.concat(F.lit("unseen category: "), F.col("vstr")))).otherwise(F.col("code"))
    return x.withColumn("vnum", F.when(F.col("kind") == "categorical", code.cast("double")).otherwise(F.col("vnum"))) \
        .drop("code")


def f_scores(cells: DataFrame, targets: DataFrame, by: Sequence[str], row_key: str, classification: bool) -> DataFrame:
    """ANOVA F of each numeric column across target classes, or regression F
    = r^2 (n - 2) / (1 - r^2).  Null when undefined."""
    by = list(by)
    keys = [*by, "column_name"]
    x = (cells.where((F.col("kind") == "numeric") & F.col("vnum").isNotNull())
         .join(targets.select(row_key, "target"), row_key).where(F.col("target").isNotNull()))
    if classification:
        g = x.groupBy(*keys, "target").agg(F.count(F.lit(1)).alias("_ng"), F.avg("vnum").alias("_mg"),
                                           F.var_pop("vnum").alias("_vg"))
        tot = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("vnum").alias("_m"))
        y = g.join(tot, keys)
        s = y.groupBy(*keys).agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("_k"),
                                 F.sum(F.col("_ng") * F.pow(F.col("_mg") - F.col("_m"), 2)).alias("_ssb"),
                                 F.sum(F.col("_ng") * F.col("_vg")).alias("_ssw"))
        f = (F.col("_ssb") / (F.col("_k") - 1)) / (F.col("_ssw") / (F.col("n") - F.col("_k")))
        ok = (F.col("_k") >= 2) & (F.col("n") >= 3) & (F.col("_ssw") > 0) & (F.col("n") > F.col("_k"))
        out = s.select(*keys, F.col("n").cast("long"), F.when(ok, f).alias("f_score"))
    else:
        s = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.covar_pop("vnum", "target").alias("_c"),
                                 F.var_pop("vnum").alias("_vx"), F.var_pop("target").alias("_vy"))
        # Pearson r without failing on a constant column (zero variance gives null).
        s = s.withColumn("_r", F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
        r2 = F.col("_r") * F.col("_r")
        ok = (F.col("n") >= 3) & F.col("_r").isNotNull() & ~F.isnan("_r") & (r2 < 1)
        out = s.select(*keys, F.col("n").cast("long"), F.when(ok, r2 * (F.col("n") - 2) / (1 - r2)).alias("f_score"))
    return out


def rank_f_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("f_score").desc_nulls_last(), F.col("column_name").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def stratified_split(rows: DataFrame, stratum: Sequence[str], key: str, seed: int = 42,
                     test_size: float = 0.2) -> DataFrame:
    """Seeded split: in each stratum of n rows exactly ceil(test_size n)
    go to test, chosen by a seeded hash of the key, so the split does not
    depend on partitioning or row order."""
    x = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = positions(x, list(stratum), "_h", [key])
    n_test = F.ceil(F.col("group_size") * test_size - 1e-9)
    return ranked.withColumn("split", F.when(F.col("pos") < n_test, "test").otherwise("train")).drop(
        "_h", "pos", "group_size")


def fold_column(rows: DataFrame, stratum: Sequence[str], key: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..folds-1 per row: round-robin over the seeded hash order
    inside each stratum, so fold sizes differ by at most one."""
    x = rows.withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col(key)))
    ranked = positions(x, list(stratum), "_h", [key])
    return ranked.withColumn("fold", F.pmod(F.col("pos"), F.lit(folds)).cast("int")).drop("_h", "pos", "group_size")


class PreprocessingChain:
    """Drop sparse columns, impute, clip to IQR bounds, label-encode and
    standard-scale; each stage is fitted on the previous stage's
    output.  Parameters are kept as plain rows and saved as JSON."""

    def __init__(self, by: Sequence[str], row_key: str, threshold: float = 0.5):
        self.by = list(by)
        self.row_key = row_key
        self.threshold = threshold
        self.params: dict[str, list[dict]] | None = None

    def fit(self, cells: DataFrame, row_count: DataFrame) -> "PreprocessingChain":
        from driftscope.session import materialize
        keys = [*self.by, "column_name"]
        cells = materialize(cells)
        sparse = missing_ratios(cells, self.by, row_count, self.threshold)
        kept = materialize(sparse.where(~F.col("dropped")).select(*keys))
        c1 = cells.join(F.broadcast(kept), keys, "left_semi")
        fills = materialize(fit_imputer(c1, self.by, "median"))
        c2 = materialize(apply_imputer(c1, self.by, fills))
        bounds = materialize(fit_outlier_bounds(c2, self.by, "iqr"))
        c3 = materialize(self._clip(c2, bounds))
        codes = fit_label_codes(c3, self.by)
        scale = fit_scaler(c3, self.by, "standard")
        # Parameter tables have one row per column (codes: per category).
        self.params = {
            "kept": [r.asDict() for r in kept.collect()],
            "fills": [r.asDict() for r in fills.select(*keys, "fill_number", "fill_text").collect()],
            "bounds": [r.asDict() for r in bounds.select(*keys, "lower", "upper").collect()],
            "codes": [r.asDict() for r in codes.collect()],
            "scale": [r.asDict() for r in scale.select(*keys, "center", "scale").collect()],
        }
        return self

    def _clip(self, cells: DataFrame, bounds: DataFrame) -> DataFrame:
        keys = [*self.by, "column_name"]
        x = cells.join(F.broadcast(bounds.select(*keys, "lower", "upper")), keys, "left")
        v = F.col("vnum")
        clipped = F.when(v < F.col("lower"), F.col("lower")).when(v > F.col("upper"), F.col("upper")).otherwise(v)
        return x.withColumn("vnum", F.when(F.col("kind") == "numeric", clipped).otherwise(v)).drop("lower", "upper")

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        rows = self.params[name]
        if not rows:
            raise ValueError(f"empty parameter table {name}")
        return spark.createDataFrame(rows)

    def transform(self, cells: DataFrame) -> DataFrame:
        if self.params is None:
            raise RuntimeError("transform called before fit")
        spark = cells.sparkSession
        keys = [*self.by, "column_name"]
        c = cells.join(F.broadcast(self._table(spark, "kept")), keys, "left_semi")
        c = apply_imputer(c, self.by, self._table(spark, "fills"))
        c = self._clip(c, self._table(spark, "bounds"))
        if self.params["codes"]:
            c = apply_label_codes(c, self.by, self._table(spark, "codes"))
        c = apply_scaler(c, self.by, self._table(spark, "scale"))
        return c

    def row_features(self, group: str, names: Sequence[str], payload: F.Column) -> F.Column:
        """The chain for one row of ``group`` as expressions over its parsed
        payload (map<string, variant>): an array<double> in ``names`` order.
        No join or shuffle, so it runs per row in batch and streaming scoring.
        A category unseen in training is treated as missing (the fill code)."""
        from driftscope.functions.payload import CATEGORICAL_FEATURES, variant_number, variant_text
        if self.params is None:
            raise RuntimeError("transform called before fit")
        key = self.by[0]

        def table(name):
            return {r["column_name"]: r for r in self.params[name] if r[key] == group}

        fills, bounds, scale = table("fills"), table("bounds"), table("scale")
        out = []
        for c in names:
            v = F.try_element_at(payload, F.lit(c))
            if c in CATEGORICAL_FEATURES:
                codes = {r["value"]: r["code"] for r in self.params["codes"] if r[key] == group and r["column_name"] == c}
                fill = fills.get(c, {}).get("fill_text")
                lookup = F.create_map(*[x for kv in codes.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if codes \
                    else F.create_map().cast("map<string,int>")
                code = F.coalesce(F.try_element_at(lookup, F.coalesce(variant_text(v), F.lit(fill))),
                                  F.try_element_at(lookup, F.lit(fill)))
                out.append(code.cast("double"))
            else:
                x = F.coalesce(variant_number(v), F.lit(fills.get(c, {}).get("fill_number")).cast("double"))
                b = bounds.get(c, {})
                if b.get("lower") is not None:
                    x = F.greatest(x, F.lit(float(b["lower"])))
                if b.get("upper") is not None:
                    x = F.least(x, F.lit(float(b["upper"])))
                sc = scale.get(c, {})
                if sc.get("center") is not None:
                    x = (x - float(sc["center"])) / float(sc["scale"] or 1.0)
                out.append(x)
        return F.array(*out)

    def save(self, path: str) -> None:
        if self.params is None:
            raise RuntimeError("nothing fitted")
        doc = {"by": self.by, "row_key": self.row_key, "threshold": self.threshold, "params": self.params}
        from driftscope.sources.sinks import write_text
        write_text(path, json.dumps(doc, default=str, sort_keys=True))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PreprocessingChain":
        from driftscope.sources.sinks import read_text
        doc = json.loads(read_text(spark, path))
        chain = PreprocessingChain(doc["by"], doc["row_key"], doc["threshold"])
        chain.params = doc["params"]
        return chain


def iforest_average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful binary-search-tree search."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n
