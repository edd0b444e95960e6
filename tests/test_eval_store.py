import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftscope.operators import evaluate as ev
from driftscope.operators import store


def test_auc_and_average_precision_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300) * 0.5 + 0.3 * y, 1)  # coarse scores: many ties
    df = spark.createDataFrame([("m", float(a), float(b)) for a, b in zip(y, s)], "m string, label double, score double")
    r = ev.roc_auc_average_precision(df, ["m"], "label", "score").first()
    pos, neg = s[y == 1], s[y == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert r["auc"] == pytest.approx(auc, abs=1e-12)
    ap = 0.0
    prev = 0.0
    for t in np.unique(s)[::-1]:
        pred = s >= t
        tp = (pred & (y == 1)).sum()
        rec = tp / (y == 1).sum()
        ap += (rec - prev) * tp / pred.sum()
        prev = rec
    assert r["average_precision"] == pytest.approx(ap, abs=1e-12)


def test_classification_and_regression_metrics(spark):
    rows = [("m", 1.0, 1.0), ("m", 1.0, 0.0), ("m", 0.0, 0.0), ("m", 2.0, 1.0), ("m", 0.0, 2.0)]
    df = spark.createDataFrame(rows, "m string, label double, prediction double")
    cm = ev.confusion_counts(df, ["m"])
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 5
    r = ev.classification_metrics(cm, ["m"]).first()
    assert r["accuracy"] == pytest.approx(2 / 5)
    # per class: 0 -> p 1/2 r 1/2; 1 -> p 1/2 r 1/2; 2 -> p 0 r 0; supports 2, 2, 1
    assert r["weighted_precision"] == pytest.approx((0.5 * 2 + 0.5 * 2 + 0) / 5)
    assert r["pos_recall"] == pytest.approx(0.5)
    reg = spark.createDataFrame([("m", 1.0, 1.5), ("m", 2.0, 2.0), ("m", 3.0, 2.0)], "m string, label double, prediction double")
    q = ev.regression_metrics(reg, ["m"]).first()
    e = np.array([0.5, 0.0, -1.0])
    y = np.array([1.0, 2.0, 3.0])
    assert q["mse"] == pytest.approx(np.mean(e ** 2))
    assert q["r2"] == pytest.approx(1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2))
    assert q["explained_variance"] == pytest.approx(1 - e.var() / y.var())


def _ts(m):
    return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m)


def test_asof_join_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = []
    vid = 0
    for ent in ["hot"] * 400 + ["e1"] * 20 + ["e2"] * 3:
        vid += 1
        t = int(rng.integers(0, 3000))
        vals.append((ent, "f", f"{vid}", _ts(t), _ts(t + int(rng.integers(0, 5))), vid))
    vals.append(("hot", "f", "null", _ts(100), _ts(100), 10_000))  # a stored JSON null is a value
    values = spark.createDataFrame(vals, "entity_id string, feature_name string, value string, event_ts timestamp, "
                                         "written_at timestamp, value_id long")
    reqs = [(i, e, _ts(int(rng.integers(-50, 3100)))) for i, e in enumerate(["hot"] * 60 + ["e1"] * 10 + ["e2", "none"])]
    requests = spark.createDataFrame(reqs, "rid long, entity_id string, as_of timestamp").withColumn(
        "feature_name", F.lit("f"))
    got = {r["rid"]: (r["value"], r["event_ts"]) for r in store.asof_join(
        requests, values, ["entity_id", "feature_name"], "rid", "as_of", ["value"], tolerance_seconds=600 * 60,
        bucket_seconds=600).collect()}
    for rid, ent, t in reqs:
        cands = [v for v in vals if v[0] == ent and v[3] <= t and v[3] >= t - dt.timedelta(minutes=600)]
        if not cands:
            assert got[rid] == (None, None)
            continue
        best = max(cands, key=lambda v: (v[3], v[4], v[5]))
        assert got[rid] == (best[2], best[3]), rid


def test_rule_validation(spark):
    defs = spark.createDataFrame([
        ("n", "INTEGER", '[{"type": "range_check", "min": 0, "max": 10}, {"type": "null_check", "allow_null": false}]', 60),
        ("s", "STRING", '[{"type": "pattern_check", "pattern": "[0-9]{4}[A-Z]{2}"}, {"type": "type_check"}]', None),
        ("f", "FLOAT", '[{"type": "type_check"}, {"type": "freshness_check"}]', 60)],
        "feature_name string, feature_type string, validation_rules string, max_age_seconds long")
    t0 = dt.datetime(2026, 3, 1)
    vals = [(1, "n", "5", 0), (2, "n", "11", 0), (3, "n", "null", 0), (4, "n", "NaN", 0), (5, "n", '"7"', 0),
            (6, "s", '"1234AB"', 0), (7, "s", '"x1234AB"', 0), (8, "s", "12", 0),
            (9, "f", "3", 0), (10, "f", "2.5", 120), (11, "f", '"2.5"', 0), (12, "unknown", "1", 0)]
    df = spark.createDataFrame([(i, f, v, t0, t0 + dt.timedelta(seconds=lag)) for i, f, v, lag in vals],
                               "value_id long, feature_name string, value string, event_ts timestamp, written_at timestamp")
    got = {r["value_id"]: r["violations"] for r in store.validate_values(df, defs).collect()}
    assert got[1] == [] and got[2] == ["range_check"] and got[3] == ["null_check"] and got[4] == ["null_check"]
    assert got[5] == []  # a string is not a number: range_check passes it
    assert got[6] == [] and got[7] == ["pattern_check"] and got[8] == ["type_check"]
    assert got[9] == [] and got[10] == ["freshness_check"] and got[11] == ["type_check"]
    assert got[12] == ["unknown_feature"]
