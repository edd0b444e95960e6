"""All alerts of the platform in one list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.operators.ranks import positions
from driftscope.plans import drift_jobs, eval_jobs, telemetry_jobs
from driftscope.plans.frames import broadcast_small, registry
from driftscope.session import materialize
from driftscope.sources.tables import read_table


def raised_alerts(spark: SparkSession, root: str, first_as_of: str = "2026-03-02 00:00:00",
                  last_as_of: str = "2026-03-29 00:00:00") -> DataFrame:
    """Alerts of drift checks, daily model metrics, host health and metric rules in one form.

    ``subject`` is the host, or the model's id.  Alerts of drift and of model
    metrics are never resolved: each check raises its own.
    """
    drifted = drift_jobs.drift_alerts(drift_jobs.daily_reports(spark, root, first_as_of, last_as_of), registry(spark, root))
    degraded = eval_jobs.degradation_alerts(spark, root)
    unhealthy = telemetry_jobs.system_health_alerts(spark, root)
    names = broadcast_small(read_table(spark, root, "alert_rules").select("rule_id", "name"))
    by_rule = telemetry_jobs.alert_actions_applied(spark, root).join(names, "rule_id", "left")

    def form(alerts: DataFrame, kind: str, subject: str, name: F.Column, severity: F.Column, created: F.Column,
             resolved: F.Column) -> DataFrame:
        return alerts.select(F.lit(kind).alias("alert_type"), F.col(subject).cast("string").alias("subject"), name.alias("name"),
                             severity.alias("severity"), created.alias("created_at"), resolved.alias("is_resolved"))

    severity, opened, resolved = F.col("severity"), F.col("opened_at"), F.col("resolved_at").isNotNull()
    return (form(drifted, "data_drift", "model_id", F.lit(None).cast("string"), severity, F.col("created_at"), F.lit(False))
            .unionByName(form(degraded, "performance_degradation", "model_id", F.col("metric"), F.lit("medium"),
                              F.date_add("metric_date", 1).cast("timestamp"), F.lit(False)))
            .unionByName(form(unhealthy, "system_health", "component", F.col("status"), severity, opened, resolved))
            .unionByName(form(by_rule, "metric_rule", "component", F.col("name"), severity, opened, resolved)))


def alert_history(spark: SparkSession, root: str, severity: str | None = None, is_resolved: bool | None = None,
                  skip: int = 0, limit: int | None = None) -> DataFrame:
    """All alerts, newest first, with their place in the list and their total count.

    ``severity`` and ``is_resolved`` choose alerts before they are counted;
    ``skip`` and ``limit`` cut a page out of the list.
    """
    return listed(raised_alerts(spark, root), severity, is_resolved, skip, limit)


def listed(alerts: DataFrame, severity: str | None = None, is_resolved: bool | None = None, skip: int = 0,
           limit: int | None = None) -> DataFrame:
    """A page of ``alerts`` as ``alert_history`` returns it."""
    for column, wanted in (("severity", severity), ("is_resolved", is_resolved)):
        if wanted is not None:
            alerts = alerts.where(F.col(column) == wanted)
    ties = ["alert_type", "subject", "name", "severity", "is_resolved"]
    placed = positions(materialize(alerts.withColumn("_all", F.lit(1))), ["_all"], "created_at", ties, descending=True)
    placed = placed.where(F.col("pos") >= skip)
    if limit is not None:
        placed = placed.where(F.col("pos") < skip + limit)
    return placed.select((F.col("pos") + 1).alias("position"), "alert_type", "subject", "name", "severity", "created_at",
                         "is_resolved", F.col("group_size").alias("total_count"))
