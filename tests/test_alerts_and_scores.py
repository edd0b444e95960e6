import datetime as dt
import random
import statistics

import pytest

from driftscope.operators import alerts, evaluate, store, telemetry
from driftscope.plans import drift_jobs

START = dt.datetime(2026, 3, 1)
POINTS = "point_id long, component string, metric_name string, ts timestamp, value double"


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_high_outliers_match_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, "h", "cpu", _at(draw.randrange(0, 40000)), draw.choice([1.0, 2.0, 3.0, None, float("nan"), 3.0, 2.0]) if i % 25 else 60.0)
            for i in range(600)]
    valid = [r for r in rows if r[4] is not None and r[4] == r[4]]
    expected = {}
    for i, _, _, t, v in valid:
        window = [r[4] for r in valid if t - dt.timedelta(hours=1) <= r[3] <= t]
        mean, std = statistics.fmean(window), statistics.pstdev(window)
        if len(window) > 10 and std and v > mean + 3 * std:
            expected[i] = "high" if v > mean + 4 * std else "medium"
    got = telemetry.high_outliers(spark.createDataFrame(rows, POINTS), ["component", "metric_name"], "ts", "value", "point_id")
    assert expected and {r.point_id: r.severity for r in got.collect()} == expected


def test_health_episodes_match_minute_by_minute(spark):
    draw = random.Random(8)
    rows, now = [], 30
    for i in range(150):
        now += draw.choice([0, 20, 60, 60, 90, 500])
        rows.append((i, draw.choice("ab"), draw.choice(["cpu_usage_percent", "memory_usage_percent", "disk"]), _at(now),
                     draw.choice([50.0, 95.0, 95.0, None])))
    last, expected = max(r[3] for r in rows), []
    for host in "ab":
        run, minute = None, START
        while minute <= last:
            seen = sorted((r[3], r[0], r[2], r[4]) for r in rows if r[1] == host and r[4] is not None and r[3] <= minute)
            latest = {m: v for _, _, m, v in seen if m != "disk"}
            status = None if not seen else "no_data" if seen[-1][0] < minute - dt.timedelta(minutes=5) else (
                "warning" if max(latest.values(), default=0) > 90 else "healthy")
            if run and run[2] != status:
                expected.append((*run, minute))
                run = None
            if not run and status not in (None, "healthy"):
                run = (host, minute, status)
            minute += dt.timedelta(minutes=1)
        expected += [(*run, None)] if run else []
    got = alerts.health_episodes(spark.createDataFrame(rows, POINTS)).collect()
    assert len(expected) > 5 and sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_actions_meet_only_open_alerts(spark):
    raised = spark.createDataFrame(
        [(1, "a", "high", _at(0), _at(100), "resolved"), (1, "a", "high", _at(200), None, "open"), (2, "a", "low", _at(0), None, "open"),
         (3, "a", "low", _at(0), None, "open")],
        "rule_id long, component string, severity string, opened_at timestamp, resolved_at timestamp, status string")
    acts = [(1, 1, "a", "acknowledge", _at(50), "x"), (2, 1, "a", "resolve", _at(100), "x"), (3, 1, "a", "acknowledge", _at(210), "x"),
            (4, 1, "a", "acknowledge", _at(220), None), (5, 2, "a", "resolve", _at(10), "x"), (6, 2, "a", "acknowledge", _at(10), "y"),
            (7, 3, "b", "resolve", _at(10), "x"), (8, 3, "a", "snooze", _at(10), "x")]
    actions = spark.createDataFrame(acts, "action_id long, rule_id long, component string, action string, acted_at timestamp, acted_by string")
    assert {r.action_id for r in alerts.meet_alerts(raised, actions).collect()} == {1, 3, 4, 5}
    got = {(r.rule_id, r.opened_at): r for r in alerts.apply_actions(raised, actions).collect()}
    assert len(got) == 4
    first, second, manual, idle = got[1, _at(0)], got[1, _at(200)], got[2, _at(0)], got[3, _at(0)]
    assert (first.status, first.acknowledged_by, first.resolved_at, first.resolved_manually) == ("resolved", "x", _at(100), False)
    assert (second.status, second.acknowledged_at, second.acknowledged_by) == ("acknowledged", _at(220), None)
    assert (manual.resolved_at, manual.resolved_manually, manual.acknowledged_at) == (_at(10), True, None)
    assert idle.status == "open"


def test_one_vs_rest_auc_matches_all_pairs(spark):
    draw = random.Random(2)
    rows = [("m", draw.choice("abc"), [(c, draw.choice([0.0, 0.2, 0.5, 0.9])) for c in "abcd" if draw.random() < 0.8]) for _ in range(120)]
    total = 0.0
    for c in "abc":
        inside, outside = ([dict(s).get(c, 0.0) for _, y, s in rows if (y == c) == own] for own in (True, False))
        total += sum((p > n) + 0.5 * (p == n) for p in inside for n in outside) / len(outside)
    rows += [("single", "a", [("a", 0.5)])]
    df = spark.createDataFrame(rows, "g string, label string, scores array<struct<name:string,score:double>>")
    got = {r.g: r.roc_auc for r in evaluate.one_vs_rest_auc(df, ["g"]).collect()}
    assert got["m"] == pytest.approx(total / 120) and got["single"] is None


def test_value_sharing_counts_values_and_entities(spark):
    rows = [("f", "1", "a"), ("f", "1", "b"), ("f", "1", "b"), ("f", "1.0", "c"), ("f", "null", "d"), ("f", "NaN", "e"), ("f", "2", "a"),
            ("g", "1", "a"), ("g", "1", "a"), ("g", None, "b")]
    got = {r.feature_name: r for r in store.value_sharing(spark.createDataFrame(rows, "feature_name string, value string, entity_id string")).collect()}
    f, g = got["f"], got["g"]
    assert (f.entities, f.distinct_values, f.shared_values, f.entities_sharing) == (3, 3, 1, 2)
    assert (g.entities, g.distinct_values, g.shared_values, g.entities_sharing) == (1, 1, 0, 0)


def test_report_history_holds_the_single_check(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    columns = ["model_id", "num_comparison", "features_drifted", "overall_drift_score", "drift_detected", "drifted_features"]
    single = drift_jobs.drift_check_all_models(spark, folder).select(columns).collect()
    listed = drift_jobs.drift_report_history(spark, folder, first_as_of="2026-03-28 00:00:00").collect()
    assert [r.position for r in sorted(listed)] == list(range(1, len(listed) + 1))
    assert single and sorted(tuple(r[c] for c in columns) for r in listed if r.end_time == dt.datetime(2026, 3, 29)) == sorted(map(tuple, single))
