import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftscope.operators import drift


def _cells(spark, samples):
    """samples: {(group, feature, kind): (ref list, cur list)}"""
    rows = []
    for (g, f, kind), (ref, cur) in samples.items():
        for side, vals in (("ref", ref), ("cur", cur)):
            for v in vals:
                if kind == "numeric":
                    rows.append((g, f, kind, side, None if v is None else float(v), None))
                else:
                    rows.append((g, f, kind, side, None, v))
    cells = spark.createDataFrame(rows, "g string, feature_name string, kind string, side string, vnum double, vstr string")
    grid = spark.createDataFrame([(g, f, k) for (g, f, k) in samples], "g string, feature_name string, kind string")
    return drift.value_counts(cells, ["g"]), grid


def _ks_brute(a, b):
    a, b = np.sort(a), np.sort(b)
    xs = np.union1d(a, b)
    return float(np.max(np.abs(np.searchsorted(a, xs, "right") / len(a) - np.searchsorted(b, xs, "right") / len(b))))


def _ks_p(d, n, m):
    lam = d * math.sqrt(n * m / (n + m))
    if lam < 0.2:
        return 1.0
    return min(max(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101)), 0.0), 1.0)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(42)
    same = rng.normal(size=400).round(3)
    return {
        ("m1", "x", "numeric"): (list(rng.normal(size=300).round(2)) + [None, None], list(rng.normal(0.5, 1.2, 250).round(2))),
        ("m2", "x", "numeric"): (list(same), list(same)),
        ("m1", "empty", "numeric"): ([1.0, 2.0], [None]),
        ("m1", "c", "categorical"): (["a"] * 50 + ["b"] * 30 + ["c"] * 20 + [None], ["a"] * 20 + ["b"] * 30 + ["c"] * 50 + [" A "]),
        ("m2", "two", "categorical"): (["x"] * 40 + ["y"] * 10, ["x"] * 25 + ["y"] * 25),
        ("m2", "one", "categorical"): (["x"] * 5, ["x"] * 7),
    }


def test_ks_matches_brute_force(spark, samples):
    counts, grid = _cells(spark, samples)
    res = {(r["g"], r["feature_name"]): r for r in drift.ks_test(counts, ["g"], grid.where("kind = 'numeric'")).collect()}
    for key in [("m1", "x"), ("m2", "x")]:
        ref, cur = [np.array([v for v in s if v is not None]) for s in samples[(*key, "numeric")]]
        r = res[key]
        d = _ks_brute(ref, cur)
        assert r["statistic"] == pytest.approx(d, abs=1e-12)
        assert r["p_value"] == pytest.approx(_ks_p(d, len(ref), len(cur)), abs=1e-12)
        assert r["reference_size"] == len(ref) and r["comparison_size"] == len(cur)
        assert r["ref_std"] == pytest.approx(ref.std(), rel=1e-9)
    assert not res[("m2", "x")]["is_drift"] and res[("m2", "x")]["statistic"] == 0.0
    assert res[("m1", "x")]["is_drift"]
    e = res[("m1", "empty")]
    assert e["error"] == "empty sample" and e["p_value"] == 1.0 and not e["is_drift"]


def _psi_brute(r_counts, c_counts):
    r = r_counts / r_counts.sum()
    c = c_counts / c_counts.sum()
    r = np.where(r == 0, 1e-6, r)
    c = np.where(c == 0, 1e-6, c)
    return float(np.sum((c - r) * np.log(c / r)))


def test_quantile_psi_matches_formula(spark, samples):
    counts, grid = _cells(spark, samples)
    res = {(r["g"], r["feature_name"]): r for r in drift.psi_quantile(counts, ["g"], grid).collect()}
    ref, cur = [np.array([v for v in s if v is not None]) for s in samples[("m1", "x", "numeric")]]
    edges = np.percentile(ref, np.arange(10, 100, 10))
    rb = np.array([(np.sum(edges <= v)) for v in ref])
    cb = np.array([(np.sum(edges <= v)) for v in cur])
    expected = _psi_brute(np.bincount(rb, minlength=10).astype(float), np.bincount(cb, minlength=10).astype(float))
    assert res[("m1", "x")]["psi"] == pytest.approx(expected, rel=1e-9)
    cat = res[("m1", "c")]
    cats = ["a", "b", "c", " A "]
    rc = np.array([samples[("m1", "c", "categorical")][0].count(k) for k in cats], dtype=float)
    cc = np.array([samples[("m1", "c", "categorical")][1].count(k) for k in cats], dtype=float)
    assert cat["psi"] == pytest.approx(_psi_brute(rc, cc), rel=1e-9)
    assert cat["bins"] == 4 and cat["is_drift"]
    assert res[("m2", "x")]["psi"] == pytest.approx(0.0, abs=1e-12)


def test_chi_square_with_yates(spark, samples):
    counts, grid = _cells(spark, samples)
    res = {(r["g"], r["feature_name"]): r for r in drift.chi_square(counts, ["g"], grid.where("kind = 'categorical'")).collect()}
    o = np.array([[40, 10], [25, 25]], dtype=float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    stat = float((np.maximum(np.abs(o - e) - 0.5, 0) ** 2 / e).sum())
    r = res[("m2", "two")]
    assert r["statistic"] == pytest.approx(stat, rel=1e-12) and r["dof"] == 1
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-9)
    assert res[("m2", "one")]["error"] is not None and res[("m2", "one")]["p_value"] == 1.0


def test_jensen_shannon_symmetric_and_matches_formula(spark, samples):
    counts, grid = _cells(spark, samples)
    res = {(r["g"], r["feature_name"]): r for r in drift.jensen_shannon(counts, ["g"], grid.where("kind = 'numeric'")).collect()}
    ref, cur = [np.array([v for v in s if v is not None]) for s in samples[("m1", "x", "numeric")]]
    lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
    p = np.histogram(ref, bins=50, range=(lo, hi))[0] / len(ref) + 1e-10
    q = np.histogram(cur, bins=50, range=(lo, hi))[0] / len(cur) + 1e-10
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    expected = math.sqrt((np.sum(p * np.log(p / m)) + np.sum(q * np.log(q / m))) / 2)
    assert res[("m1", "x")]["distance"] == pytest.approx(expected, rel=1e-9)
    swapped = {k: (v[1], v[0]) for k, v in samples.items()}
    c2, g2 = _cells(spark, swapped)
    res2 = {(r["g"], r["feature_name"]): r for r in drift.jensen_shannon(c2, ["g"], g2.where("kind = 'numeric'")).collect()}
    assert res2[("m1", "x")]["distance"] == pytest.approx(expected, rel=1e-9)


def test_equal_width_psi_drops_outside_values(spark):
    samples = {("g", "x", "numeric"): ([0.0, 0.5, 1.0, 1.5, 2.5, 9.5, 10.0], [0.1, 0.2, 5.0, 11.0, -1.0, None])}
    counts, grid = _cells(spark, samples)
    r = drift.psi_equal_width(counts, ["g"], grid).first()
    assert r["dropped_share"] == pytest.approx(2 / 5)
    ref_b = np.bincount(np.minimum(np.floor(np.array([0, .5, 1, 1.5, 2.5, 9.5, 10]) / 1.0).astype(int), 9), minlength=10)
    cur_b = np.bincount(np.array([0, 0, 5]), minlength=10)
    assert r["psi"] == pytest.approx(_psi_brute(ref_b.astype(float), cur_b.astype(float)), rel=1e-9)


def test_grouped_run_equals_separate_runs(spark, samples):
    counts, grid = _cells(spark, samples)
    together = {(r["g"], r["feature_name"]): r["statistic"] for r in drift.ks_test(counts, ["g"], grid.where("kind='numeric'")).collect()}
    only = {k: v for k, v in samples.items() if k[0] == "m1"}
    c1, g1 = _cells(spark, only)
    alone = {(r["g"], r["feature_name"]): r["statistic"] for r in drift.ks_test(c1, ["g"], g1.where("kind='numeric'")).collect()}
    for k, v in alone.items():
        assert together[k] == v


def test_routing_and_summary(spark, samples):
    counts, grid = _cells(spark, samples)
    res = drift.routed_tests(counts, ["g"], grid)
    kinds = {(r["g"], r["feature_name"]): r["feature_kind"] for r in res.collect()}
    assert kinds[("m1", "c")] == "categorical" and kinds[("m1", "x")] == "continuous"
    tests = {(r["g"], r["feature_name"], r["test_name"]) for r in res.collect()}
    assert ("m1", "x", "ks") in tests and ("m1", "c", "chi_square") in tests and ("m1", "c", "psi") in tests
    summary = {r["g"]: r for r in drift.drift_summary(res, ["g"]).collect()}
    s = summary["m1"]
    assert set(s["worst_severity_counts"]) == {"none", "low", "medium", "high"}
    assert s["drifted_features"] == sorted(s["drifted_features"])
    assert s["overall_status"] == ("drift_detected" if s["drifted_count"] else "no_drift")
