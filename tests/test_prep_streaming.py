import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftscope.operators import knn, prep


def test_stratified_split_exact_sizes_and_repeatable(spark):
    rows = spark.range(1003).select(F.col("id").alias("k"), (F.col("id") % 3).cast("string").alias("stratum"))
    a = prep.stratified_split(rows, ["stratum"], "k", seed=42, test_size=0.2)
    b = prep.stratified_split(rows.repartition(5), ["stratum"], "k", seed=42, test_size=0.2)
    c = prep.stratified_split(rows, ["stratum"], "k", seed=7, test_size=0.2)
    sizes = {r["stratum"]: r["count"] for r in a.where("split = 'test'").groupBy("stratum").count().collect()}
    for s, n in {"0": 335, "1": 334, "2": 334}.items():
        assert sizes[s] == math.ceil(0.2 * n)
    ta = {r["k"] for r in a.where("split = 'test'").collect()}
    assert ta == {r["k"] for r in b.where("split = 'test'").collect()}
    assert ta != {r["k"] for r in c.where("split = 'test'").collect()}


def test_folds_balanced(spark):
    rows = spark.range(1003).select(F.col("id").alias("k"), (F.col("id") % 2).cast("string").alias("stratum"))
    f = prep.fold_column(rows, ["stratum"], "k", folds=5)
    counts = f.groupBy("stratum", "fold").count().collect()
    for s in ("0", "1"):
        sizes = [r["count"] for r in counts if r["stratum"] == s]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_knn_impute_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3)).round(1)
    x[rng.random(x.shape) < 0.15] = np.nan
    x[7] = np.nan  # a row with nothing present
    rows = spark.createDataFrame([("g", i, ["a", "b", "c"], [None if np.isnan(v) else float(v) for v in x[i]])
                                  for i in range(60)], "family string, rid long, cols array<string>, vals array<double>")
    got = {(r["rid"], r["column_name"]): r["imputed_value"] for r in knn.knn_impute(rows, "family", "rid", "cols", "vals", 5, block=25).collect()}
    dist = knn.nan_euclidean(x, x)
    for i in range(60):
        for c in np.flatnonzero(np.isnan(x[i])):
            cand = [j for j in range(60) if j != i and not np.isnan(x[j, c]) and np.isfinite(dist[i, j])]
            cand.sort(key=lambda j: (dist[i, j], j))
            want = float(np.mean([x[j, c] for j in cand[:5]])) if cand else None
            key = (i, ["a", "b", "c"][c])
            if want is None:
                assert got[key] is None
            else:
                assert got[key] == pytest.approx(want)


def test_label_codes_in_code_point_order(spark):
    cells = spark.createDataFrame([("f", "c", "categorical", None, v) for v in ["plus", " Plus ", "basic", "Basic", None, "plus"]],
                                  "family string, column_name string, kind string, vnum double, vstr string")
    codes = {r["value"]: r["code"] for r in prep.fit_label_codes(cells, ["family"]).collect()}
    assert codes == {" Plus ": 0, "Basic": 1, "basic": 2, "plus": 3}
