import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftscope.functions.stats import chi2_sf, log_gamma
from driftscope.operators.ranks import exact_quantiles, positions, running_sums


@pytest.mark.parametrize("bucket_rows", [50, None])
def test_exact_quantiles_match_linear_interpolation(spark, bucket_rows, monkeypatch):
    import driftscope.operators.ranks as ranks
    rng = np.random.default_rng(0)
    groups = {"a": rng.normal(size=500).round(2), "b": np.array([5.0]), "c": np.array([1, 1, 1, 2, 2, 9.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    if bucket_rows is not None:
        monkeypatch.setattr(ranks, "BUCKET_ROWS", bucket_rows)
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    for g, vs in groups.items():
        for p in [0.1, 0.25, 0.5, 0.9]:
            assert got[(g, p)] == pytest.approx(np.percentile(vs, 100 * p), abs=1e-9)


def test_running_sums_bucketed_equals_cumsum(spark):
    rng = np.random.default_rng(1)
    vals = np.unique(rng.integers(0, 10_000, size=3000))
    rows = [("k", int(v), int(v % 7)) for v in vals] + [("j", 1, 3), ("j", 2, 4)]
    df = spark.createDataFrame(rows, "k string, o long, w long")
    out = running_sums(df, ["k"], "o", ["w"], buckets=16).where("k = 'k'").orderBy("o").toPandas()
    expected = np.concatenate([[0], np.cumsum(vals % 7)[:-1]])
    assert out["cum_w"].tolist() == expected.tolist()
    assert set(out["tot_w"]) == {int((vals % 7).sum())}
    desc = running_sums(df, ["k"], "o", ["w"], buckets=16, descending=True).where(
        "k = 'k'").orderBy(F.col("o").desc()).toPandas()
    assert desc["cum_w"].tolist() == np.concatenate([[0], np.cumsum((vals % 7)[::-1])[:-1]]).tolist()


def test_positions_independent_of_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"), "id")
    a = positions(df, ["g"], "h", ["id"])
    b = positions(df.repartition(7), ["g"], "h", ["id"])
    pa = {r["id"]: r["pos"] for r in a.collect()}
    pb = {r["id"]: r["pos"] for r in b.collect()}
    assert pa == pb
    assert sorted(v for k, v in pa.items() if k % 3 == 0) == list(range(667))


def test_chi2_tail_at_known_critical_values(spark):
    # Upper 5% points of the chi-square distribution.
    crit = [(1, 3.841458820694124), (2, 5.991464547107979), (10, 18.307038053275146), (30, 43.77297182574219)]
    df = spark.createDataFrame([(float(k), x) for k, x in crit], "k double, x double")
    got = [r[0] for r in df.select(chi2_sf(F.col("x"), F.col("k"))).collect()]
    assert got == pytest.approx([0.05] * len(crit), abs=1e-9)


def test_log_gamma(spark):
    zs = [0.5, 1.0, 1.5, 4.0, 10.5, 200.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(log_gamma(F.col("z"))).collect()]
    assert got == pytest.approx([math.lgamma(z) for z in zs], rel=1e-10, abs=1e-10)


@pytest.mark.parametrize("buckets", [1, 4])
def test_running_sums_keep_null_keys_and_values(spark, buckets):
    df = spark.createDataFrame([(None, 1, 5), (None, 2, 7), ("a", None, 3), ("a", 4, 2)], "k string, o long, w long")
    out = {(r.k, r.o): (r.cum_w, r.tot_w) for r in running_sums(df, ["k"], "o", ["w"], buckets).collect()}
    assert out == {(None, 1): (0, 12), (None, 2): (5, 12), ("a", None): (0, 5), ("a", 4): (3, 5)}
    down = {(r.k, r.o): r.cum_w for r in running_sums(df, ["k"], "o", ["w"], buckets, descending=True).collect()}
    assert down == {(None, 2): 0, (None, 1): 7, ("a", 4): 0, ("a", None): 2}


@pytest.mark.parametrize("dof, stat, tail", [(1_000_000, 1_000_000.0, 0.499812), (100_000, 100_000.0, 0.499405),
                                             (100_000, 101_000.0, 0.012852)])
def test_chi_square_tail_with_very_many_categories(spark, dof, stat, tail):
    got = spark.range(1).select(chi2_sf(F.lit(stat), F.lit(float(dof)))).first()[0]
    assert got == pytest.approx(tail, abs=2e-5)
