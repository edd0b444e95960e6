import datetime as dt
import tempfile

import numpy as np

from driftscope.plans import alert_jobs, report_jobs
from driftscope.sources import sinks
from driftscope.sources.tables import read_table


def test_alert_list_order_filters_and_pages(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("metric_rule", "h1", "cpu", "high", t, True), ("data_drift", "7", None, "high", t, False),
            ("data_drift", "12", None, "medium", t, False), ("system_health", "h1", "warning", "medium", t + dt.timedelta(1), True),
            ("metric_rule", "h1", "Cpu", "high", t, False)]
    alerts = spark.createDataFrame(rows, "alert_type string, subject string, name string, severity string, created_at timestamp, "
                                         "is_resolved boolean")
    show = lambda df: [(r.position, r.subject, r.name, r.total_count) for r in df.orderBy("position").collect()]
    assert show(alert_jobs.listed(alerts)) == [(1, "h1", "warning", 5), (2, "12", None, 5), (3, "7", None, 5),
                                               (4, "h1", "Cpu", 5), (5, "h1", "cpu", 5)]
    assert show(alert_jobs.listed(alerts, severity="high", skip=1, limit=1)) == [(2, "h1", "Cpu", 3)]
    assert show(alert_jobs.listed(alerts, is_resolved=True)) == [(1, "h1", "warning", 2), (2, "h1", "cpu", 2)]


def test_monitoring_report_twice_adds_nothing(spark, data_dir):
    root, store = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="report-")
    tables = ["performance", "quality_reports", "drift_reports", "drift_alerts", "degradation_alerts"]
    sizes = []
    for _ in range(2):
        report = {r.model_id: r for r in report_jobs.model_monitoring_report(spark, root, store=store).collect()}
        sizes.append([sinks.read_versioned(spark, f"{store}/{t}").count() for t in tables])
    assert sizes[0] == sizes[1] and sizes[0][1] > 0
    active = {r.model_id for r in read_table(spark, root, "models").where("status = 'active'").collect()}
    log = read_table(spark, root, "predictions").toPandas().drop_duplicates("prediction_id")
    log = log[(log.prediction_time > "2026-03-28") & (log.prediction_time <= "2026-03-29")]
    assert set(report) == active
    for model, row in report.items():
        mine = log[log.model_id == model].response_time_ms
        assert row.requests == len(mine)
        if (mine > 0).any():
            assert np.isclose(row.latency_p95_ms, np.percentile(mine[mine > 0], 95))
        else:
            assert row.latency_p95_ms is None
