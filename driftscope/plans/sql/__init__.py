"""DuckDB statements that state the results of deterministic queries,
kept beside the jobs as their independent check."""

from __future__ import annotations

from importlib import resources

# Query name -> statement file.
STATEMENTS = {
    "lifetime_model_stats": "lifetime_traffic_per_model.sql",
    "request_counters_histogram": "request_counts_and_latency_buckets.sql",
    "windowed_metric_aggregate": "trailing_five_minute_metric_aggregates.sql",
    "latest_metric_health": "latest_host_health.sql",
    "log_query_page": "prediction_log_page.sql",
    "model_registry_list": "model_registry_page.sql",
    "retention_cleanup": "retention_row_counts.sql",
    "latest_feature_lookup": "latest_feature_values.sql",
    "point_in_time_features": "point_in_time_feature_values.sql",
    "temporal_features": "calendar_parts_of_prediction_time.sql",
    "export_metrics_report": "traffic_summary_last_day.sql",
}


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(STATEMENTS[name]).read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
