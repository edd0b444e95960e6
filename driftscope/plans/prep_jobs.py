"""Preprocessing and feature-engineering jobs over each family's baseline
rows (the training frame)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.functions.payload import CATEGORICAL_FEATURES, is_categorical, json_number, parse_payload, \
    variant_number, variant_text
from driftscope.operators import features, iforest, knn, prep
from driftscope.plans.frames import broadcast_small, distinct_predictions, family_members
from driftscope.sources.tables import read_table

BY = ["family"]
KEY = "baseline_row_id"


def _rows(spark: SparkSession, root: str) -> DataFrame:
    members = broadcast_small(family_members(spark, root))
    return read_table(spark, root, "baseline_rows").join(members, "model_id")


def _cells_from(rows: DataFrame, names_col: str) -> DataFrame:
    def cell(f):
        v = F.try_element_at(F.col("_m"), f)
        cat = f.isin(*CATEGORICAL_FEATURES)
        return F.struct(f.alias("column_name"), F.when(cat, F.lit("categorical")).otherwise(F.lit("numeric")).alias("kind"),
                        F.when(~cat, variant_number(v)).alias("vnum"), F.when(cat, variant_text(v)).alias("vstr"))
    return rows.select("family", KEY, F.explode(F.transform(names_col, cell)).alias("_c")).select("family", KEY, "_c.*")


def training_cells(spark: SparkSession, root: str, all_keys: bool = False) -> DataFrame:
    """Long cells of the training frame.  Columns are the family's
    feature_names, or with ``all_keys`` every top-level key found in any of
    the family's inputs; an unparseable body is a row of nulls."""
    rows = _rows(spark, root).select("family", KEY, "feature_names", parse_payload("input_data").alias("_m"))
    if all_keys:
        keys = (rows.select("family", F.explode(F.map_keys("_m")).alias("k")).distinct()
                .groupBy("family").agg(F.array_sort(F.collect_list("k")).alias("_names")))
        rows = rows.join(broadcast_small(keys), "family")
        return _cells_from(rows, "_names")
    return _cells_from(rows, "feature_names")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root).groupBy("family").agg(F.count(F.lit(1)).alias("rows"))


def drop_sparse_columns(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Missing ratio of every input column per family, and whether it is dropped."""
    return prep.missing_ratios(training_cells(spark, root, all_keys=True), BY, row_counts(spark, root), threshold)


def drop_incomplete_rows(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Rows that have every column left after sparse columns are dropped."""
    cells = training_cells(spark, root, all_keys=True)
    kept = prep.missing_ratios(cells, BY, row_counts(spark, root), threshold).where(~F.col("dropped"))
    c = cells.join(broadcast_small(kept.select("family", "column_name")), ["family", "column_name"], "left_semi")
    bad = c.where(F.col("vnum").isNull() & F.col("vstr").isNull()).select(KEY).distinct()
    return _rows(spark, root).select(KEY, "family").join(bad, KEY, "left_anti")


def impute_missing(spark: SparkSession, root: str, strategy: str = "median") -> DataFrame:
    """Fill values per family and feature column."""
    fills = prep.fit_imputer(training_cells(spark, root), BY, strategy)
    return fills.select("family", "column_name", "strategy", "fill_number", "fill_text",
                        F.col("filled_cells").cast("long"))


def knn_impute(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Mean of the k nearest rows for every missing numeric training value."""
    rows = _rows(spark, root).select("family", KEY, "feature_names", parse_payload("input_data").alias("_m"))
    nums = F.filter("feature_names", lambda f: ~f.isin(*CATEGORICAL_FEATURES))
    x = rows.select("family", KEY, nums.alias("_cols"), "_m")
    x = x.select("family", KEY, "_cols",
                 F.transform("_cols", lambda f: variant_number(F.try_element_at(F.col("_m"), f))).alias("_vals"))
    out = knn.knn_impute(x, "family", KEY, "_cols", "_vals", k)
    return out.select(KEY, "family", "column_name", "imputed_value")


def outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """IQR and z-score bounds per family and numeric column."""
    cells = training_cells(spark, root)
    iqr = prep.fit_outlier_bounds(cells, BY, "iqr")
    z = prep.fit_outlier_bounds(cells, BY, "zscore")
    return iqr.unionByName(z)


def outlier_clip_flag(spark: SparkSession, root: str) -> DataFrame:
    """Training values clipped into their IQR bounds, with outlier flags."""
    cells = training_cells(spark, root)
    bounds = prep.fit_outlier_bounds(cells, BY, "iqr")
    out = prep.clip_and_flag(cells, BY, bounds, KEY)
    return out.select(KEY, "column_name", "value_in", "value_out", "is_outlier", "kept_by_remove")


def isolation_forest_outliers(spark: SparkSession, root: str, trees: int = 100, contamination: float = 0.1) -> DataFrame:
    """Isolation-forest scores per family and numeric column, top share flagged."""
    cells = training_cells(spark, root).where((F.col("kind") == "numeric") & F.col("vnum").isNotNull())
    vals = cells.select("family", "column_name", KEY, F.col("vnum").alias("v"))
    forests = iforest.fit_forest(vals, ["family", "column_name"], KEY, trees=trees)
    scored = iforest.score_forest(vals, ["family", "column_name"], forests)
    flagged = iforest.flag_top_share(scored, ["family", "column_name"], KEY, contamination)
    return flagged.select(KEY, "column_name", "anomaly_score", "is_outlier")


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Standard, min-max and robust scaling parameters per numeric column."""
    cells = training_cells(spark, root)
    parts = [prep.fit_scaler(cells, BY, m) for m in ("standard", "minmax", "robust")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of every categorical value in code-point order."""
    return prep.fit_label_codes(training_cells(spark, root), BY)


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return _rows(spark, root).select("family", "task", KEY, json_number("target").alias("target"))


def feature_f_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA or regression F of each numeric feature against the target."""
    cells = training_cells(spark, root)
    t = _targets(spark, root)
    tasks = t.select("family", "task").distinct()
    cls = prep.f_scores(cells.join(tasks.where(F.col("task") == "classification"), "family", "left_semi"),
                        t, BY, KEY, True)
    reg = prep.f_scores(cells.join(tasks.where(F.col("task") == "regression"), "family", "left_semi"),
                        t, BY, KEY, False)
    out = prep.rank_f_scores(cls.unionByName(reg), BY)
    return out.select("family", "column_name", "n", "f_score", "rank")


def fit_preprocessing(spark: SparkSession, root: str) -> prep.PreprocessingChain:
    cells = training_cells(spark, root, all_keys=True).where(F.col("column_name") != "target")
    return prep.PreprocessingChain(BY, KEY).fit(cells, row_counts(spark, root))


def kept_columns(chain: prep.PreprocessingChain) -> dict[str, list[str]]:
    """Columns the fitted chain keeps per family, in name order."""
    out: dict[str, list[str]] = {}
    for r in chain.params["kept"]:
        out.setdefault(r["family"], []).append(r["column_name"])
    return {f: sorted(v) for f, v in out.items()}


def preprocessed_rows(spark: SparkSession, root: str, chain: prep.PreprocessingChain) -> DataFrame:
    """(baseline_row_id, family, values array<double>) with the fitted chain
    applied row by row from each payload; columns in name order."""
    names = kept_columns(chain)
    rows = _rows(spark, root).select(KEY, "family", parse_payload("input_data").alias("_m"))
    expr = None
    for family, cols in sorted(names.items()):
        e = chain.row_features(family, cols, F.col("_m"))
        expr = F.when(F.col("family") == family, e) if expr is None else expr.when(F.col("family") == family, e)
    return rows.where(F.col("family").isin(*names)).select(KEY, "family", expr.alias("values"))


def composed_preprocessing(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The full chain fitted per family and applied to its rows; with
    ``model_path`` the fitted chain is saved there as JSON."""
    chain = fit_preprocessing(spark, root)
    if model_path:
        chain.save(model_path)
    names = kept_columns(chain)
    name_arr = F.create_map(*[x for f, cols in names.items()
                              for x in (F.lit(f), F.array(*[F.lit(c) for c in cols]))])
    rows = preprocessed_rows(spark, root, chain)
    out = rows.select(KEY, "family", F.posexplode("values").alias("_i", "value"),
                      F.element_at(name_arr, F.col("family")).alias("_names"))
    return out.select(KEY, "family", F.element_at("_names", F.col("_i") + 1).alias("column_name"), "value")


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a numeric target and their stratum (class, or the family)."""
    t = _targets(spark, root).where(F.col("target").isNotNull())
    return t.withColumn("stratum", F.when(F.col("task") == "classification", F.col("target").cast("string"))
                        .otherwise(F.lit("all")))


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable stratified train/test split per family."""
    s = prep.stratified_split(split_rows(spark, root), ["family", "stratum"], KEY, seed, test_size)
    return s.select(KEY, "family", "split")


def fold_assignment(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five repeatable, stratified cross-validation folds per family."""
    f = prep.fold_column(split_rows(spark, root), ["family", "stratum"], KEY, folds, seed)
    return f.select(KEY, "family", "fold")


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each prediction's time."""
    rows = distinct_predictions(spark, root, ["prediction_time"])
    out = features.temporal_features(rows, ["prediction_time"])
    return out.drop("prediction_time")


def group_aggregate_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-row group statistics of each numeric column by each categorical column."""
    rows = _rows(spark, root).select("family", KEY, "feature_names", parse_payload("input_data").alias("_m"))
    cats = F.filter("feature_names", lambda f: f.isin(*CATEGORICAL_FEATURES))
    nums = F.filter("feature_names", lambda f: ~f.isin(*CATEGORICAL_FEATURES))
    pairs = F.flatten(F.transform(cats, lambda g: F.transform(nums, lambda a: F.struct(
        g.alias("g"), variant_text(F.try_element_at(F.col("_m"), g)).alias("g_value"), a.alias("a"),
        variant_number(F.try_element_at(F.col("_m"), a)).alias("a_value")))))
    long = rows.select("family", KEY, F.explode(pairs).alias("_p")).select("family", KEY, "_p.*")
    out = features.group_aggregates(long, BY, KEY)
    return out.select(KEY, "feature_name", "value")


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """a / (b + 1e-8) for every ordered pair of distinct numeric columns."""
    rows = _rows(spark, root).select("family", KEY, "feature_names", parse_payload("input_data").alias("_m"))
    nums = F.filter("feature_names", lambda f: ~f.isin(*CATEGORICAL_FEATURES))
    val = lambda f: variant_number(F.try_element_at(F.col("_m"), f))
    pairs = F.transform(features.ordered_pairs(nums), lambda p: F.struct(
        F.concat(p["a"], F.lit("_ratio_"), p["b"]).alias("feature_name"),
        features.ratio(val(p["a"]), val(p["b"])).alias("value")))
    return rows.select(KEY, F.explode(pairs).alias("_r")).select(KEY, "_r.feature_name", "_r.value")
