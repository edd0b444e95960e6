import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftscope.operators import alerts, telemetry


def _t(s):
    return dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)


def test_trailing_window_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    pts = []
    for i in range(400):
        v = float(rng.normal()) if i % 17 else (None if i % 2 else float("nan"))
        pts.append((i, "cpu", "h1" if i % 3 else "h2", _t(int(rng.integers(0, 20000))), v))
    df = spark.createDataFrame(pts, "point_id long, metric_name string, component string, ts timestamp, value double")
    got = {r["point_id"]: r for r in telemetry.trailing_window_agg(
        df, ["metric_name", "component"], "ts", "value", 300, "point_id", bucket_seconds=1800).collect()}
    for pid, m, c, t, v in pts:
        window = [p[4] for p in pts if p[2] == c and t - dt.timedelta(seconds=300) <= p[3] <= t
                  and p[4] is not None and not np.isnan(p[4])]
        r = got[pid]
        if not window:
            assert r["count"] is None and r["avg"] is None
        else:
            assert r["count"] == len(window)
            assert r["sum"] == pytest.approx(sum(window))
            assert r["max"] == pytest.approx(max(window))


def test_endpoint_normalisation_and_histogram(spark):
    df = spark.createDataFrame([("/API/v1/Predict/?x=1",), ("/api/v1/predict",), ("/",), ("/health/",)], "e string")
    got = [r[0] for r in df.select(telemetry.normalize_endpoint(F.col("e"))).collect()]
    assert got == ["/api/v1/predict", "/api/v1/predict", "/", "/health"]
    h = spark.createDataFrame([("a", 3.0), ("a", 10.0), ("a", None), ("a", 20000.0)], "k string, d double")
    r = telemetry.cumulative_histogram(h, ["k"], "d").first()
    assert r["bucket_counts"][0] == 1 and r["bucket_counts"][1] == 2 and r["bucket_counts"][-2] == 2
    assert r["bucket_counts"][-1] == 4 and r["request_count"] == 4


def test_alert_episodes_fire_after_duration_and_ignore_gaps(spark):
    # Made-up CPU series: high at minutes 10-19, high again at 27-29, silent
    # from 30 to 39 (ticks without data are skipped), high at 40-44.
    pts = []
    pid = 0
    for m in list(range(0, 30)) + list(range(40, 50)):
        pid += 1
        v = 95.0 if (10 <= m < 20 or 27 <= m < 30 or 40 <= m < 45) else 10.0
        pts.append((pid, "cpu_usage_percent", "h", _t(m * 60 + 1), v))
    df = spark.createDataFrame(pts, "point_id long, metric_name string, component string, ts timestamp, value double")
    rules = spark.createDataFrame([(1, "hot", "cpu_usage_percent", "gt", 90.0, 120, "high", "max", 60, True)],
                                  "rule_id long, name string, metric_name string, condition string, threshold double, "
                                  "duration_seconds long, severity string, aggregation string, window_seconds long, "
                                  "enabled boolean")
    eps = alerts.episodes(df, rules).orderBy("started_at").collect()
    assert len(eps) == 2
    assert eps[0]["started_at"] == _t(11 * 60 - 1) + dt.timedelta(seconds=1)
    assert (eps[0]["fired_at"] - eps[0]["started_at"]).total_seconds() == 120
    assert eps[0]["ended_at"] == _t(21 * 60)
    assert eps[0]["peak_value"] == 95.0
    # The run from 28 spans the silent gap: it fires at 30 and ends at the
    # first evaluated false tick, 46.
    assert eps[1]["started_at"] == _t(28 * 60) and eps[1]["fired_at"] == _t(30 * 60)
    assert eps[1]["ended_at"] == _t(46 * 60)


def test_recent_means_bucketed_match_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = []
    for i in range(300):
        kind = "cpu" if rng.random() < 0.6 else "mem"
        pts.append((i, "h1" if i % 5 else "h2", kind, _t(int(rng.integers(0, 30000))), float(rng.integers(0, 100))))
    pts.append((1000, "h1", "mem", pts[3][3], 42.0))  # same time as a CPU point: counts as earlier
    df = spark.createDataFrame(pts, "point_id long, component string, metric_name string, ts timestamp, value double")
    got = {r["point_id"]: r for r in telemetry.recent_means(df, "component", "metric_name", "cpu", "ts", "point_id",
                                                             "value", (5, 10), bucket_seconds=1200).collect()}

    def mean_last(rows, n):
        return float(np.mean([r[4] for r in rows[-n:]])) if len(rows) >= n else None

    for p in pts:
        if p[2] != "cpu":
            continue
        same = sorted([q for q in pts if q[1] == p[1] and q[2] == "cpu" and (q[3], q[0]) <= (p[3], p[0])],
                      key=lambda q: (q[3], q[0]))
        mem = sorted([q for q in pts if q[1] == p[1] and q[2] == "mem" and q[3] <= p[3]], key=lambda q: (q[3], q[0]))
        r = got[p[0]]
        for n in (5, 10):
            assert r[f"own_{n}"] == (pytest.approx(mean_last(same, n)) if mean_last(same, n) is not None else None)
            assert r[f"other_{n}"] == (pytest.approx(mean_last(mem, n)) if mean_last(mem, n) is not None else None)
