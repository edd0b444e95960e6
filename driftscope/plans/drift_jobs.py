"""Drift jobs: every active model's baseline against its recent traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.functions.payload import json_number, nan_to_null, probability_of
from driftscope.operators import drift
from driftscope.operators.ranks import positions
from driftscope.plans.eval_jobs import backfill_ground_truth
from driftscope.plans.frames import (DEFAULT_AS_OF, LOG_SPLIT, broadcast_small, distinct_predictions,
                                     drift_sample_counts, registry, ts)
from driftscope.session import materialize

BY = ["model_id"]


def ks_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Two-sample KS test per model and numeric feature."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    res = drift.ks_test(counts, BY, grid.where(F.col("kind") == "numeric"))
    return res.select("model_id", "feature_name", "reference_size", "comparison_size", "statistic", "p_value",
                      "is_drift", "severity", "ref_mean", "cur_mean", "ref_std", "cur_std", "error")


def psi_quantile_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Quantile-binned PSI per model and feature."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    res = drift.psi_quantile(counts, BY, grid)
    return res.select("model_id", "feature_name", "reference_size", "comparison_size", "bins", "psi", "p_value",
                      "is_drift", "severity", "error")


def psi_equal_width_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Equal-width PSI per model and feature."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    res = drift.psi_equal_width(counts, BY, grid)
    return res.select("model_id", "feature_name", "psi", "p_value", "is_drift", "severity", "dropped_share",
                      "ref_entropy", "cur_entropy")


def chi_square_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Chi-square homogeneity test per model and categorically routed feature."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    routed = drift.route_features(counts, BY, grid).where(F.col("feature_kind") == "categorical")
    res = drift.chi_square(counts, BY, routed.drop("feature_kind"))
    return res.select("model_id", "feature_name", "categories", "dof", "statistic", "p_value", "is_drift",
                      "severity", "error")


def jensen_shannon_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Jensen-Shannon distance per model and numeric feature."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    res = drift.jensen_shannon(counts, BY, grid.where(F.col("kind") == "numeric"))
    return res.select("model_id", "feature_name", "distance", "p_value", "is_drift", "severity", "error")


def table_drift_routed(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """All fitting tests for every feature of every model, in one job."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    return drift.routed_tests(counts, BY, grid)


def drift_suite_ks_psi(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Fixed suite: KS and equal-width PSI for features the comparison sends."""
    counts, grid, _ = drift_sample_counts(spark, root, start)
    sent = _sent_features(spark, root, start)
    grid = grid.join(sent, ["model_id", "feature_name"], "left_semi")
    ks = drift.ks_test(counts, BY, grid)
    ks = ks.select("model_id", "feature_name", F.lit("ks").alias("test_name"),
                   F.when(F.col("kind") == "categorical", F.lit(0.0)).otherwise(F.col("statistic")).alias("statistic"),
                   F.when(F.col("kind") == "categorical", F.lit(1.0)).otherwise(F.col("p_value")).alias("p_value"),
                   (F.col("kind") != "categorical") & F.col("is_drift"),
                   F.when(F.col("kind") == "categorical", F.lit("none")).otherwise(F.col("severity")).alias("severity"),
                   F.when(F.col("kind") == "categorical", F.lit("not numeric")).otherwise(F.col("error")).alias("error"))
    ks = ks.withColumnRenamed(ks.columns[5], "is_drift")
    psi = drift.psi_equal_width(counts, BY, grid).select(
        "model_id", "feature_name", F.lit("psi").alias("test_name"), F.col("psi").alias("statistic"), "p_value",
        "is_drift", "severity", F.lit(None).cast("string").alias("error"))
    return ks.unionByName(psi)


def _sent_features(spark: SparkSession, root: str, start: str) -> DataFrame:
    """(model_id, feature_name) keys present in at least one comparison input."""
    from driftscope.functions.payload import parse_payload
    from driftscope.plans.frames import chosen_baselines, distinct_predictions
    chosen = broadcast_small(chosen_baselines(spark, root))
    rows = (distinct_predictions(spark, root, ["model_id", "prediction_time", "input_data"],
                                 F.col("prediction_time") >= ts(start))
            .join(chosen.select("model_id"), "model_id", "left_semi"))
    keys = rows.select("model_id", F.explode(F.map_keys(parse_payload("input_data"))).alias("feature_name"))
    return keys.distinct()


def drift_summary(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Per-model summary of the routed drift results."""
    return drift.drift_summary(table_drift_routed(spark, root, start), BY)


def top_drifting_features(spark: SparkSession, root: str, start: str = LOG_SPLIT, k: int = 10) -> DataFrame:
    """The k feature names with the most drifting tests across models."""
    res = table_drift_routed(spark, root, start).where(F.col("is_drift"))
    agg = res.groupBy("feature_name").agg(F.count(F.lit(1)).alias("drifting_tests"),
                                          F.count_distinct("model_id").alias("models_drifted"))
    top = agg.orderBy(F.col("drifting_tests").desc(), F.col("feature_name").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("drifting_tests").desc(), F.col("feature_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature_name", "drifting_tests",
                      "models_drifted")


def wasserstein_distance(values, ref_counts, cur_counts) -> dict:
    """Earth mover's distance between two weighted samples on the line."""
    import numpy as np
    v = np.asarray(values, dtype=float)
    fr = np.cumsum(ref_counts) / ref_counts.sum()
    fc = np.cumsum(cur_counts) / cur_counts.sum()
    stat = float(np.sum(np.abs(fr - fc)[:-1] * np.diff(v))) if len(v) > 1 else 0.0
    scale = float(np.sqrt(np.average((v - np.average(v, weights=ref_counts)) ** 2, weights=ref_counts)))
    rel = stat / scale if scale > 0 else 0.0
    return {"statistic": stat, "p_value": float(np.exp(-rel)), "is_drift": rel > 0.1,
            "severity": "high" if rel > 0.5 else "medium" if rel > 0.25 else "low" if rel > 0.1 else "none"}


def custom_drift_test(spark: SparkSession, root: str, start: str = LOG_SPLIT, fn=wasserstein_distance,
                      test_name: str = "wasserstein") -> DataFrame:
    """A caller-supplied two-sample test on every model and numeric feature.

    The default test is the Wasserstein-1 distance, graded relative to the
    reference standard deviation.
    """
    counts, grid, _ = drift_sample_counts(spark, root, start)
    res = drift.custom_test(counts, BY, grid.where(F.col("kind") == "numeric"), test_name, fn)
    return res.select("model_id", "feature_name", "test_name", "statistic", "p_value", "is_drift", "severity",
                      "reference_size", "comparison_size", "error")


# ------------------------------------------------- scheduled drift check

def drift_reports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 24,
                  min_rows: int = 10) -> DataFrame:
    """One drift report per active model with an active baseline.

    Comparison rows are the model's distinct scoring rows in
    (as_of - hours, as_of]; models with fewer than ``min_rows`` on either side
    get no report.
    """
    end = F.to_timestamp(F.lit(as_of))
    start_str = spark.range(1).select(F.date_format(end - F.expr(f"INTERVAL {hours} HOURS"),
                                                    "yyyy-MM-dd HH:mm:ss")).first()[0]
    counts, grid, chosen, rows = drift_sample_counts(spark, root, start_str, as_of, start_inclusive=False,
                                                     with_row_counts=True)
    eligible = rows.where((F.col("num_reference") >= min_rows) & (F.col("num_comparison") >= min_rows))
    # The row counts are one small materialised row per model: a bounded broadcast.
    counts = counts.join(F.broadcast(eligible.select("model_id")), "model_id", "left_semi")
    grid = grid.join(eligible.select("model_id"), "model_id", "left_semi")
    results = drift.routed_tests(counts, BY, grid)
    per_feature = results.groupBy("model_id", "feature_name").agg(F.bool_or("is_drift").alias("_d"))
    summary = per_feature.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("features_tested"),
        F.count_if("_d").cast("int").alias("features_drifted"),
        F.array_sort(F.collect_list(F.when(F.col("_d"), F.col("feature_name")))).alias("drifted_features"))
    out = eligible.join(summary, "model_id").join(chosen.select("model_id", "baseline_id"), "model_id")
    return out.select(
        "model_id", "baseline_id", (end - F.expr(f"INTERVAL {hours} HOURS")).alias("start_time"),
        end.alias("end_time"), F.col("num_reference").cast("long"), F.col("num_comparison").cast("long"),
        "features_tested", "features_drifted",
        (F.col("features_drifted") / F.col("features_tested")).alias("overall_drift_score"),
        (F.col("features_drifted") > 0).alias("drift_detected"), "drifted_features")


def drift_alerts(reports: DataFrame, models: DataFrame) -> DataFrame:
    """Alert rows for drift reports that detected drift."""
    m = broadcast_small(models.select("model_id", "name", "version"))
    d = reports.where(F.col("drift_detected")).join(m, "model_id", "left")
    return d.select(
        "model_id", F.lit("data_drift").alias("alert_type"),
        F.when(F.col("overall_drift_score") > 0.1, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        F.concat(F.lit("Data drift detected for model "), F.concat_ws(":", "name", "version")).alias("title"),
        F.concat(F.lit("Drift in "), F.col("features_drifted").cast("string"), F.lit(" features: "),
                 F.array_join(F.slice("drifted_features", 1, 5), ", ")).alias("message"),
        F.col("end_time").alias("created_at"), F.lit(False).alias("is_resolved"),
        F.lit(False).alias("is_acknowledged"))


def drift_check_all_models(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           report_table: str | None = None) -> DataFrame:
    """Scheduled drift check; optionally appends the reports to a table path."""
    reports = drift_reports(spark, root, as_of)
    if report_table:
        reports.write.mode("append").parquet(report_table)
    return reports


def drift_report_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        alerts_table: str | None = None) -> DataFrame:
    """Alert rows of the drift check at ``as_of``; optionally appended to a table."""
    alerts = drift_alerts(drift_reports(spark, root, as_of), registry(spark, root))
    if alerts_table:
        alerts.write.mode("append").parquet(alerts_table)
    return alerts


def daily_drift_trends(spark: SparkSession, root: str, first_as_of: str = "2026-03-02 00:00:00",
                       last_as_of: str = "2026-03-29 00:00:00") -> DataFrame:
    """Daily drift trend: reports, drift rate, mean score and alerts per day.

    All daily checks run in one job: the 24-hour windows are a grouping
    column, so the log is read and the baseline binned once for all days.
    """
    rep = daily_reports(spark, root, first_as_of, last_as_of)
    daily = rep.groupBy((F.to_date("end_time") - F.expr("INTERVAL 1 DAY")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("drift_detected").alias("drifted_reports"),
        F.avg("overall_drift_score").alias("mean_drift_score"), F.count_if("drift_detected").alias("alerts"),
        F.count_distinct("model_id").alias("distinct_models"))
    return daily.select(F.col("day").cast("date").alias("day"), "reports", "drifted_reports",
                        (F.col("drifted_reports") / F.col("reports")).alias("drift_rate"), "mean_drift_score",
                        "alerts", "distinct_models")


def drift_report_history(spark: SparkSession, root: str, first_as_of: str = "2026-03-02 00:00:00",
                         last_as_of: str = "2026-03-29 00:00:00", model_id: int | None = None,
                         drift_detected: bool | None = None, skip: int = 0, limit: int | None = None) -> DataFrame:
    """Reports of all daily drift checks, newest first, with their total count."""
    rep = daily_reports(spark, root, first_as_of, last_as_of)
    if model_id is not None:
        rep = rep.where(F.col("model_id") == model_id)
    if drift_detected is not None:
        rep = rep.where(F.col("drift_detected") == drift_detected)
    placed = positions(materialize(rep.withColumn("_all", F.lit(1))), ["_all"], "end_time", ["model_id"], descending=True)
    listed = placed.where(F.col("pos") >= skip) if limit is None else placed.where(F.col("pos").between(skip, skip + limit - 1))
    return listed.select((F.col("pos") + 1).alias("position"), "model_id", "end_time", "num_comparison", "features_drifted",
                         "overall_drift_score", "drift_detected", "drifted_features", F.col("group_size").alias("total_count"))


def output_and_concept_drift(spark: SparkSession, root: str, start: str = LOG_SPLIT) -> DataFrame:
    """Drift of scores and of absolute errors for every active model.

    The rows before ``start`` are compared with the rest by the KS test.
    """
    models = broadcast_small(registry(spark, root).where("status = 'active'").select("model_id", "task"))
    preds = distinct_predictions(spark, root, ["model_id", "prediction_time", "prediction", "prediction_probability"]).join(models, "model_id")
    score = F.when(F.col("task") == "classification", probability_of("prediction_probability", "1")).otherwise(json_number("prediction"))
    x = preds.select("prediction_id", "model_id", score.alias("score"), F.when(
        F.col("prediction_time") < ts(start), drift.REF).otherwise(drift.CUR).alias("side"))
    actual = backfill_ground_truth(spark, root).where("actual_value IS NOT NULL").select("prediction_id", "actual_value")
    x = x.join(actual, "prediction_id", "left")
    kinds = {"prediction_drift": F.col("score"), "concept_drift": F.abs(F.col("actual_value") - F.col("score"))}
    cells = x.select("model_id", "side", F.inline(F.array(*[
        F.struct(F.lit(k).alias("feature_name"), nan_to_null(v).alias("vnum")) for k, v in kinds.items()])))
    cells = cells.select("*", F.lit("numeric").alias("kind"), F.lit(None).cast("string").alias("vstr"))
    grid = models.select("model_id", F.explode(F.array(*map(F.lit, kinds))).alias("feature_name"), F.lit("numeric").alias("kind"))
    found = drift.ks_test(materialize(drift.value_counts(cells, BY)), BY, grid)
    return found.select("model_id", F.col("feature_name").alias("drift_type"), "reference_size", "comparison_size", "statistic",
                        "p_value", "is_drift", "severity")


def daily_reports(spark: SparkSession, root: str, first_as_of: str, last_as_of: str) -> DataFrame:
    """One drift report per model and day, as the scheduled check writes them."""
    from driftscope.plans.frames import chosen_baselines, distinct_predictions, payload_cells, feature_grid
    chosen = broadcast_small(chosen_baselines(spark, root))
    models = registry(spark, root).join(chosen.select("model_id"), "model_id", "left_semi")
    first, last = ts(first_as_of), ts(last_as_of)
    preds = (distinct_predictions(spark, root, ["model_id", "prediction_time", "input_data"],
                                  (F.col("prediction_time") > first - F.expr("INTERVAL 1 DAY"))
                                  & (F.col("prediction_time") <= last))
             .join(chosen.select("model_id"), "model_id", "left_semi"))
    # Window (as_of - 1 day, as_of]: as_of is the next midnight at or after the time.
    as_of_col = F.when(F.col("prediction_time") == F.date_trunc("day", "prediction_time"),
                       F.col("prediction_time")).otherwise(F.date_trunc("day", "prediction_time")
                                                           + F.expr("INTERVAL 1 DAY"))
    cur = preds.select("model_id", as_of_col.alias("as_of"), F.lit("cur").alias("side"),
                       F.col("prediction_id").alias("row_id"), "input_data")
    from driftscope.sources.tables import read_table
    ref = (read_table(spark, root, "baseline_rows").select("baseline_row_id", "model_id", "baseline_id", "input_data")
           .join(chosen.select("model_id", "baseline_id"), ["model_id", "baseline_id"], "left_semi"))
    ref_cells = payload_cells(ref.select("model_id", F.lit("ref").alias("side"),
                                         F.col("baseline_row_id").alias("row_id"), "input_data"),
                              models, ["model_id", "side", "row_id"])
    cur_cells = payload_cells(cur, models, ["model_id", "as_of", "side", "row_id"]).where(
        F.col("as_of").between(first, last))
    by = ["model_id", "as_of"]
    # Baseline value counts are computed once per model; the compact counts
    # (one row per distinct value) are paired with each eligible day.
    ref_counts = materialize(drift.value_counts(ref_cells, ["model_id"]))
    ref_rows = ref.groupBy("model_id").agg(F.count(F.lit(1)).alias("num_reference"))
    cur_rows = cur.where(F.col("as_of").between(first, last)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_comparison"))
    eligible = materialize(cur_rows.join(ref_rows, "model_id").where(
        (F.col("num_reference") >= 10) & (F.col("num_comparison") >= 10)))
    pairs = F.broadcast(eligible.select(*by))
    cur_counts = drift.value_counts(cur_cells, by).join(pairs, by, "left_semi")
    counts = materialize(ref_counts.join(pairs, "model_id").unionByName(cur_counts)
                         .groupBy(*by, "feature_name", "kind", "vnum", "vstr")
                         .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur")))
    grid = feature_grid(models).join(eligible.select(*by), "model_id")
    results = drift.routed_tests(counts, by, grid)
    per_feature = results.groupBy(*by, "feature_name").agg(F.bool_or("is_drift").alias("_d"))
    rep = per_feature.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_t"), F.count_if("_d").cast("int").alias("features_drifted"),
        F.array_sort(F.collect_list(F.when(F.col("_d"), F.col("feature_name")))).alias("drifted_features"))
    return rep.join(eligible.select(*by, "num_comparison"), by).select(
        "model_id", F.col("as_of").alias("end_time"), "num_comparison", "features_drifted",
        (F.col("features_drifted") / F.col("_t")).alias("overall_drift_score"),
        (F.col("features_drifted") > 0).alias("drift_detected"), "drifted_features")
