"""The whole monitoring cycle as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.functions.payload import nan_to_null
from driftscope.operators.ranks import quantile_columns
from driftscope.plans.drift_jobs import drift_alerts, drift_reports
from driftscope.plans.eval_jobs import DAY_KEY, degraded, model_performance_daily
from driftscope.plans.frames import DEFAULT_AS_OF, broadcast_small, distinct_predictions, registry, ts
from driftscope.plans.quality_jobs import data_quality_per_model
from driftscope.session import materialize
from driftscope.sources import sinks

PERCENTILES = {"latency_p50_ms": 0.5, "latency_p95_ms": 0.95, "latency_p99_ms": 0.99}


def model_monitoring_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Traffic, latency, performance, quality and drift of each active model.

    Covers the 24 hours up to ``as_of``; a model without traffic has a row too.
    With ``store`` the daily metrics, both kinds of reports and their alerts are
    kept in tables there; a second run at the same time adds nothing.
    """
    end = ts(as_of)
    models = broadcast_small(registry(spark, root).where("status = 'active'").select("model_id", F.col("name").alias("model_name")))
    recent = (F.col("prediction_time") > end - F.expr("INTERVAL 24 HOURS")) & (F.col("prediction_time") <= end)
    rows = distinct_predictions(spark, root, ["model_id", "response_time_ms"], recent).join(models, "model_id", "left_semi")
    rows = materialize(rows.withColumn("ms", nan_to_null(F.col("response_time_ms"))))
    latency = quantile_columns(rows.where("ms > 0"), ["model_id"], "ms", PERCENTILES)
    daily = materialize(model_performance_daily(spark, root))
    quality = materialize(data_quality_per_model(spark, root, as_of))
    drift = materialize(drift_reports(spark, root, as_of))
    if store:
        sinks.upsert(daily, f"{store}/performance", DAY_KEY)
        sinks.append_new(quality, f"{store}/quality_reports", ["model_id", "end_time"])
        sinks.append_new(drift, f"{store}/drift_reports", ["model_id", "end_time"])
        sinks.append_new(drift_alerts(drift, registry(spark, root)), f"{store}/drift_alerts", ["model_id", "created_at"])
        sinks.append_new(degraded(daily), f"{store}/degradation_alerts", [*DAY_KEY, "metric"])
    record = F.struct(F.col("metric_date").alias("performance_date"), "accuracy", "rmse")
    latest = daily.where(F.date_add("metric_date", 1) <= end).groupBy("model_id").agg(F.max_by(record, "metric_date").alias("last"))
    out = models.join(rows.groupBy("model_id").agg(F.count("*").alias("requests")), "model_id", "left")
    for part in (latency, latest.select("model_id", "last.*"), quality.select("model_id", "overall_quality_score"),
                 drift.select("model_id", "overall_drift_score", "drift_detected")):
        out = out.join(part, "model_id", "left")
    requests = F.coalesce("requests", F.lit(0).cast("long"))
    return out.select("model_id", "model_name", requests.alias("requests"), (requests / 1440).alias("requests_per_minute"),
                      *PERCENTILES, "performance_date", "accuracy", "rmse", "overall_quality_score", "overall_drift_score",
                      "drift_detected")
