"""Telemetry, alerting, log-query and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftscope.functions.payload import nan_to_null, json_number, max_probability, parse_payload
from driftscope.operators import alerts, telemetry
from driftscope.operators.telemetry import valid_value
from driftscope.plans.frames import DEFAULT_AS_OF, broadcast_small, distinct_predictions, registry, ts
from driftscope.session import materialize
from driftscope.sources import sinks
from driftscope.sources.tables import read_table

SUMMARY_AS_OF = "2026-03-28 12:00:00"
OVERVIEW_AS_OF = "2026-03-28 18:00:00"


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "system_metrics", declared=True)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row (equi-join on a constant key)."""
    out = frames[0].withColumn("_k", F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn("_k", F.lit(0)), "_k")
    return out.drop("_k")


# ------------------------------------------------------------- metrics

def windowed_metric_aggregate(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Trailing-window aggregates of every metric point's series."""
    pts = _metrics(spark, root).select("point_id", "metric_name", "component", "ts", "value")
    out = telemetry.trailing_window_agg(pts, ["metric_name", "component"], "ts", "value", window_seconds, "point_id")
    return out.select("point_id", "metric_name", "component", "ts", "avg", "sum", "min", "max", "count")


def latest_metric_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Latest CPU and memory per host and a health status."""
    all_pts = _metrics(spark, root)
    pts = all_pts.where(valid_value(F.col("value")))
    if as_of is None:
        as_of_ts = all_pts.agg(F.max("ts")).first()[0]
        as_of_col = F.lit(as_of_ts).cast("timestamp")
    else:
        as_of_col = ts(as_of)
    pts = pts.where(F.col("ts") <= as_of_col)
    order = F.struct("ts", "point_id")
    out = pts.groupBy("component").agg(
        F.max("ts").alias("last_seen"),
        F.max_by(F.when(F.col("metric_name") == "cpu_usage_percent", F.col("value")),
                 F.when(F.col("metric_name") == "cpu_usage_percent", order)).alias("latest_cpu"),
        F.max_by(F.when(F.col("metric_name") == "memory_usage_percent", F.col("value")),
                 F.when(F.col("metric_name") == "memory_usage_percent", order)).alias("latest_memory"))
    status = (F.when(F.col("last_seen") < as_of_col - F.expr("INTERVAL 5 MINUTES"), F.lit("no_data"))
              .when((F.col("latest_cpu") > 90) | (F.col("latest_memory") > 90), F.lit("warning"))
              .otherwise(F.lit("healthy")))
    return out.select("component", "last_seen", "latest_cpu", "latest_memory", status.alias("status"))


def resource_summary(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Resource use per host over its last ``minutes`` of samples."""
    pts = _metrics(spark, root).where(valid_value(F.col("value")))
    last = pts.groupBy("component").agg(F.max("ts").alias("window_end"))
    x = pts.join(last, "component").where(
        F.col("ts") >= F.col("window_end") - F.make_dt_interval(mins=F.lit(minutes)))
    m = F.col("metric_name")
    agg = x.groupBy("component").agg(
        F.first("window_end").alias("window_end"),
        F.avg(F.when(m == "cpu_usage_percent", F.col("value"))).alias("cpu_mean"),
        F.max(F.when(m == "cpu_usage_percent", F.col("value"))).alias("cpu_max"),
        F.avg(F.when(m == "memory_usage_percent", F.col("value"))).alias("memory_mean"),
        F.max(F.when(m == "memory_usage_percent", F.col("value"))).alias("memory_max"),
        F.avg(F.when(m == "active_threads", F.col("value"))).alias("threads_mean"),
        F.max(F.when(m == "active_threads", F.col("value"))).alias("threads_max"),
        F.avg(F.when(m == "disk_usage_percent", F.col("value"))).alias("disk_mean"))
    net = x.where(m.isin("network_bytes_sent", "network_bytes_received"))
    inc = telemetry.counter_increase(net, ["component", "metric_name"], "ts", "value", "point_id")
    inc = inc.groupBy("component").agg(
        F.max(F.when(m == "network_bytes_sent", F.col("increase"))).alias("_sent"),
        F.max(F.when(m == "network_bytes_received", F.col("increase"))).alias("_recv"))
    out = agg.join(inc, "component", "left")
    return out.select("component", (F.col("window_end") - F.make_dt_interval(mins=F.lit(minutes))).alias("window_start"),
                      "window_end", "cpu_mean", "cpu_max", "memory_mean", "memory_max", "threads_mean", "threads_max",
                      "disk_mean", (F.col("_sent") / 1048576.0).alias("network_sent_mib"),
                      (F.col("_recv") / 1048576.0).alias("network_received_mib"))


def resource_pressure_signal(spark: SparkSession, root: str, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Scale-up and scale-down signals per host from recent CPU and memory
    means, computed in time buckets with carried context (no host's whole
    series in one task)."""
    pts = _metrics(spark, root).where(valid_value(F.col("value")) &
                                      F.col("metric_name").isin("cpu_usage_percent", "memory_usage_percent"))
    x = telemetry.recent_means(pts, "component", "metric_name", "cpu_usage_percent", "ts", "point_id", "value",
                               (5, 10), bucket_seconds)
    up = F.coalesce(F.col("own_5") > 80, F.lit(False)) | F.coalesce(F.col("other_5") > 80, F.lit(False))
    down = F.coalesce(F.col("own_10") < 30, F.lit(False)) & F.coalesce(F.col("other_10") < 50, F.lit(False))
    return x.select("point_id", "component", "ts", F.col("own_5").alias("cpu5"), F.col("own_10").alias("cpu10"),
                    F.col("other_5").alias("mem5"), F.col("other_10").alias("mem10"),
                    up.alias("scale_up"), down.alias("scale_down"))


def alert_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Firing episodes of every enabled threshold rule per host."""
    rules = broadcast_small(read_table(spark, root, "alert_rules"))
    return alerts.episodes(_metrics(spark, root), rules)


def alert_lifecycle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    alerts_table: str | None = None) -> DataFrame:
    """Alert rows with open or resolved status as of a time."""
    out = alerts.lifecycle(alert_rule_evaluation(spark, root), ts(as_of))
    if alerts_table:
        sinks.upsert(out, alerts_table, ["rule_id", "component", "opened_at"])
    return out


def alert_actions_applied(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          alerts_table: str | None = None, idle_actions_table: str | None = None) -> DataFrame:
    """Metric alerts after people's acknowledgements and resolutions.

    With ``alerts_table`` the alerts are updated there; with
    ``idle_actions_table`` the actions that met no open alert are kept there.
    """
    raised = materialize(alert_lifecycle(spark, root, as_of))
    actions = read_table(spark, root, "alert_actions").where(F.col("acted_at") <= ts(as_of))
    out = alerts.apply_actions(raised, actions).select(
        *alerts.ALERT_KEY, "severity", "status", "acknowledged_at", "acknowledged_by", "resolved_at", "resolved_manually")
    if alerts_table:
        sinks.upsert(out, alerts_table, list(alerts.ALERT_KEY))
    if idle_actions_table:
        sinks.upsert(actions.join(alerts.meet_alerts(raised, actions), "action_id", "left_anti"), idle_actions_table, ["action_id"])
    return out


def system_health_alerts(spark: SparkSession, root: str, alerts_table: str | None = None) -> DataFrame:
    """One alert for every stretch in which a host was unhealthy or silent."""
    out = alerts.health_episodes(_metrics(spark, root)).select(
        "component", "opened_at", "status", "resolved_at", F.lit("system_health").alias("alert_type"),
        F.lit("medium").alias("severity"), F.concat(F.lit("System Alert: "), "component").alias("title"))
    if alerts_table:
        sinks.upsert(out, alerts_table, ["component", "opened_at"])
    return out


def metric_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Metric points far above the last hour of their series."""
    points = _metrics(spark, root).select("point_id", "component", "metric_name", "ts", "value")
    return telemetry.high_outliers(points, ["component", "metric_name"], "ts", "value", "point_id").select(
        "point_id", "component", "metric_name", "ts", "value", "threshold", "severity")


# --------------------------------------------------------- prediction logs

def prediction_summary(spark: SparkSession, root: str, as_of: str = SUMMARY_AS_OF, minutes: int = 60) -> DataFrame:
    """Each active model's traffic over the last ``minutes``."""
    end = ts(as_of)
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "input_data", "prediction_probability",
                                              "response_time_ms", "drift_score"],
                                (F.col("prediction_time") > end - F.make_dt_interval(mins=F.lit(minutes)))
                                & (F.col("prediction_time") <= end))
    conf = max_probability("prediction_probability")
    agg = rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg(F.when(F.col("response_time_ms") > 0, F.col("response_time_ms"))).alias("_lat"),
        F.avg(F.when(conf > 0, conf)).alias("_conf"),
        F.count_if(parse_payload("input_data").isNull()).alias("_err"),
        F.count_if(nan_to_null(F.col("drift_score")) > 0.05).alias("_drift"))
    active = registry(spark, root).where(F.col("status") == "active").select("model_id")
    out = active.join(agg, "model_id", "left")
    n = F.coalesce("request_count", F.lit(0))
    rate = lambda c: F.when(n > 0, F.col(c) / n).otherwise(F.lit(0.0))
    return out.select("model_id", n.cast("long").alias("request_count"),
                      F.coalesce("_lat", F.lit(0.0)).alias("mean_latency_ms"),
                      F.coalesce("_conf", F.lit(0.0)).alias("mean_confidence"),
                      rate("_err").alias("error_rate"), rate("_drift").alias("drift_rate"),
                      (n / float(minutes)).alias("requests_per_minute"))


def lifetime_model_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime traffic statistics per model."""
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "prediction", "response_time_ms",
                                              "drift_score"])
    return rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(json_number("prediction").isNotNull()).alias("total_predictions"),
        F.avg("response_time_ms").alias("mean_latency_ms"),
        F.count_if(nan_to_null(F.col("drift_score")) > 0.05).alias("drift_count"),
        F.min("prediction_time").alias("first_seen"), F.max("prediction_time").alias("last_seen"))


def request_counters_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Request counts by method, normalised endpoint and status, with a
    cumulative latency histogram."""
    log = read_table(spark, root, "request_log").select(
        "method", telemetry.normalize_endpoint(F.col("endpoint")).alias("endpoint"), "status_code", "duration_ms")
    return telemetry.cumulative_histogram(log, ["method", "endpoint", "status_code"], "duration_ms")


def overview_kpis(spark: SparkSession, root: str, as_of: str = OVERVIEW_AS_OF) -> DataFrame:
    """One-row monitoring overview."""
    end = ts(as_of)
    models = registry(spark, root)
    by_status = models.groupBy("status").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("status", "n")))).alias("models_by_status"))
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "response_time_ms", "drift_score"],
                                F.col("prediction_time") <= end)
    active = broadcast_small(models.where(F.col("status") == "active").select("model_id", F.lit(True).alias("_a")))
    rows = rows.join(active, "model_id", "left")
    traffic = rows.agg(
        F.count(F.lit(1)).alias("predictions_total"),
        F.count_if(F.to_date("prediction_time") == F.to_date(end)).alias("predictions_today"),
        F.avg("response_time_ms").alias("mean_latency_ms"),
        (F.count_if(nan_to_null(F.col("drift_score")) > 0.05) / F.count(nan_to_null(F.col("drift_score")))).alias("high_drift_share"),
        F.count_distinct(F.when(F.col("_a"), F.col("model_id"))).alias("active_models_with_traffic"))
    open_alerts = alert_lifecycle(spark, root, as_of).where(F.col("status") == "open")
    sev = open_alerts.groupBy("severity").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("severity", "n")))).alias("open_alerts_by_severity"))
    out = one_row(by_status, traffic, sev)
    return out.select("models_by_status", "predictions_total", "predictions_today", "mean_latency_ms",
                      "high_drift_share", "active_models_with_traffic",
                      F.coalesce("open_alerts_by_severity", F.create_map().cast("map<string,bigint>"))
                      .alias("open_alerts_by_severity"))


# --------------------------------------------------------- log queries

def page(df: DataFrame, order: list, skip: int, limit: int) -> DataFrame:
    """Rows skip+1 .. skip+limit of a total order, with their 1-based
    position and the total number of matching rows on every row.

    Spark's top-k (TakeOrderedAndProject) keeps only skip + limit rows per
    task; the count is a separate partial aggregate.
    """
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    top = df.orderBy(*order).limit(skip + limit)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("long")).where(F.col("position") > skip)
    return one_row(ranked, total)


def log_query_page(spark: SparkSession, root: str, model_id: int | None = None,
                   start: str = "2026-03-10 00:00:00", end: str = "2026-03-11 00:00:00",
                   skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the prediction log, newest first, with the total count."""
    cond = (F.col("prediction_time") >= ts(start)) & (F.col("prediction_time") <= ts(end))
    if model_id is not None:
        cond = cond & (F.col("model_id") == model_id)
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "prediction", "response_time_ms"], cond)
    out = page(rows, [F.col("prediction_time").desc(), F.col("prediction_id").desc()], skip, limit)
    return out.select("position", "prediction_id", "model_id", "prediction_time", "prediction", "response_time_ms",
                      "total_count")


def model_registry_list(spark: SparkSession, root: str, status: str | None = None, algorithm: str | None = None,
                        skip: int = 0, limit: int = 100) -> DataFrame:
    """Registered models, newest first, one page with the total count."""
    m = registry(spark, root)
    if status is not None:
        m = m.where(F.col("status") == status)
    if algorithm is not None:
        m = m.where(F.col("algorithm") == algorithm)
    out = page(m, [F.col("created_at").desc(), F.col("model_id").asc()], skip, limit)
    return out.select("position", "model_id", "name", "version", "status", "algorithm", "created_at", "total_count")


# ------------------------------------------------------------ maintenance

RETENTION_TABLES = (("predictions", "prediction_time"), ("system_metrics", "ts"), ("request_log", "ts"))


def retention_cleanup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_to_keep: int = 14,
                      dry_run: bool = True, stored_tables: str | None = None) -> DataFrame:
    """Count, and unless ``dry_run`` remove, rows older than the cutoff.

    Rows are removed from the stored tables of the same names in the folder
    ``stored_tables``; only files with such a row are written again.
    """
    cutoff = ts(as_of) - F.make_dt_interval(days=F.lit(days_to_keep))
    parts = []
    for name, col in RETENTION_TABLES:
        df = read_table(spark, root, name)
        old = F.col(col).isNotNull() & (F.col(col) < cutoff)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(old).alias("rows_old"))
                     .withColumn("table_name", F.lit(name)))
        if not dry_run:
            if stored_tables is None:
                raise ValueError("stored_tables is required when dry_run is false")
            sinks.delete_rows(spark, f"{stored_tables.rstrip('/')}/{name}", old)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", cutoff.alias("cutoff"), "rows_before", "rows_old",
                      (F.col("rows_before") - F.col("rows_old")).alias("rows_after"))


def export_metrics_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 24,
                          include_raw_data: bool = False, output_dir: str | None = None) -> DataFrame:
    """Per-model traffic summary of the last ``hours``; written as JSON files
    (and the raw rows too, when asked) under ``output_dir``."""
    end = ts(as_of)
    start = end - F.make_dt_interval(hours=F.lit(hours))
    rows = distinct_predictions(spark, root, ["model_id", "prediction_time", "response_time_ms", "drift_score"],
                                (F.col("prediction_time") > start) & (F.col("prediction_time") <= end))
    names = broadcast_small(registry(spark, root).select("model_id", F.col("name").alias("model_name"), "version"))
    agg = rows.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg(F.when(F.col("response_time_ms") > 0, F.col("response_time_ms"))).alias("mean_latency_ms"),
        (F.count_if(nan_to_null(F.col("drift_score")) > 0.05) / F.nullif(F.count(nan_to_null(F.col("drift_score"))), F.lit(0))).alias("drift_rate"))
    out = agg.join(names, "model_id", "left").select(
        "model_id", "model_name", "version", start.alias("window_start"), end.alias("window_end"),
        "request_count", "mean_latency_ms", "drift_rate")
    if output_dir:
        sinks.export_json(out, f"{output_dir.rstrip('/')}/summary")
        if include_raw_data:
            raw = read_table(spark, root, "predictions").where(
                (F.col("prediction_time") > start) & (F.col("prediction_time") <= end)).dropDuplicates(["prediction_id"])
            sinks.export_json(raw, f"{output_dir.rstrip('/')}/raw")
    return out
