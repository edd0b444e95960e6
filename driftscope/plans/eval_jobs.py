"""Prediction-log ingestion, ground-truth backfill and model evaluation jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftscope.functions.payload import (CATEGORICAL_FEATURES, json_number, max_probability, parse_payload,
                                          probability_of, variant_number, variant_text)
from driftscope.operators import evaluate as ev
from driftscope.plans.frames import DEFAULT_AS_OF, broadcast_small, distinct_predictions, registry, ts
from driftscope.session import materialize
from driftscope.sources import sinks
from driftscope.sources.tables import read_table

LOG_COLUMNS = ["prediction_id", "request_id", "model_id", "entity_id", "prediction_time", "prediction_date",
               "input_data", "prediction_value", "probability_1", "actual_value", "response_time_ms", "drift_score"]


# ------------------------------------------------------------- ingestion

def validated_log(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of the raw scoring log read with its declared schema.

    A row passes when its input parses as a JSON object and its model is
    registered; repeats of a prediction_id count once.  Rejected rows carry
    one reason, bad_json before unknown_model.
    """
    raw = read_table(spark, root, "predictions", declared=True).dropDuplicates(["prediction_id"])
    known = broadcast_small(registry(spark, root).select("model_id", F.lit(True).alias("_known")))
    x = raw.join(known, "model_id", "left").withColumn("_ok_json", parse_payload("input_data").isNotNull())
    reason = F.when(~F.col("_ok_json"), F.lit("bad_json")).when(F.col("_known").isNull(), F.lit("unknown_model"))
    x = x.withColumn("reason", reason)
    clean = x.where(F.col("reason").isNull()).select(
        "prediction_id", "request_id", "model_id", "entity_id", "prediction_time",
        F.to_date("prediction_time").alias("prediction_date"), "input_data",
        json_number("prediction").alias("prediction_value"),
        probability_of("prediction_probability", "1").alias("probability_1"),
        json_number("actual_value").alias("actual_value"), "response_time_ms", "drift_score")
    quarantine = x.where(F.col("reason").isNotNull()).select("prediction_id", "model_id", "reason")
    return clean, quarantine


def ingest_prediction_log(spark: SparkSession, root: str, table: str | None = None,
                          quarantine_table: str | None = None) -> DataFrame:
    """Validated scoring log; with ``table`` appended (date-partitioned, no
    duplicate on rerun) and rejected rows written to ``quarantine_table``."""
    clean, quarantine = validated_log(spark, root)
    if table:
        sinks.append_new(clean, table, ["prediction_id"], ["prediction_date"])
    if quarantine_table:
        sinks.append_new(quarantine, quarantine_table, ["prediction_id"])
    return clean


# -------------------------------------------------------------- backfill

def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable feedback label per request_id (latest received_at, then
    larger feedback_id)."""
    fb = read_table(spark, root, "feedback").select(
        "request_id", "feedback_id", "received_at", json_number("actual_value").alias("_v")).where(
        F.col("_v").isNotNull())
    return fb.groupBy("request_id").agg(
        F.max_by(F.struct("_v", "received_at"), F.struct("received_at", "feedback_id")).alias("_l")).select(
        "request_id", F.col("_l._v").alias("label"), F.col("_l.received_at").alias("labeled_at"))


def backfill_ground_truth(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each prediction with its current actual value: latest feedback, else
    its own inline value.  With ``table``, known values are written into the rows
    that it has; their other columns stay as they are."""
    preds = distinct_predictions(spark, root, ["request_id", "model_id", "actual_value"])
    labels = current_labels(spark, root)
    x = preds.join(labels, "request_id", "left")
    inline = json_number("actual_value")
    out = x.select("prediction_id", "request_id", "model_id",
                   F.coalesce("label", inline).alias("actual_value"),
                   F.when(F.col("label").isNotNull(), F.lit("feedback"))
                   .when(inline.isNotNull(), F.lit("inline")).alias("actual_source"),
                   F.when(F.col("label").isNotNull(), F.col("labeled_at")).alias("labeled_at"))
    if table and sinks.manifest(spark, table) is None:
        sinks.write_version(out.where("actual_value IS NOT NULL").select("prediction_id", "actual_value"), table)
    elif table:
        sinks.maintain(spark, table, lambda known: _labelled(spark, table, known, out))
    return out


def _labelled(spark: SparkSession, table: str, known: sinks.Manifest, labels: DataFrame) -> sinks.Manifest:
    values = labels.where("actual_value IS NOT NULL").select("prediction_id", "actual_value")
    return sinks.with_updates(spark, table, known, values, ["prediction_id"], insert=False)


def prediction_table_upkeep(spark: SparkSession, root: str, table: str, as_of: str = DEFAULT_AS_OF,
                            days_to_keep: int = 14) -> DataFrame:
    """Nightly upkeep of the date-partitioned prediction table.

    Removes rows from before ``as_of`` less ``days_to_keep`` days, gives every
    row its current label and merges small files, all in one commit.  Files
    without a change stay, and a second run writes nothing.  Returns rows,
    labelled rows and files of each day left, read back from the table.
    """
    expired = F.col("prediction_time") < ts(as_of) - F.make_dt_interval(days=F.lit(days_to_keep))
    labels = materialize(backfill_ground_truth(spark, root))
    after = sinks.maintain(spark, table, lambda known: sinks.without_rows(spark, table, known, expired),
                           lambda known: _labelled(spark, table, known, labels),
                           lambda known: sinks.with_merged_files(spark, table, known))
    days = Counter(sinks.partition_of(path).partition("=")[2] for path in after.files)
    files = spark.createDataFrame(list(days.items()) or [], "day string, files bigint")
    rows = sinks.read_versioned(spark, table).groupBy("prediction_date").agg(
        F.count("*").alias("rows"), F.count("actual_value").alias("labelled_rows"))
    return rows.join(F.broadcast(files), rows.prediction_date.eqNullSafe(F.col("day").try_cast("date"))).drop("day")


def orphaned_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows in all, and those whose request was never logged."""
    fb = read_table(spark, root, "feedback").groupBy("request_id").count()
    req = read_table(spark, root, "predictions").select("request_id", F.lit(True).alias("logged")).where(
        F.col("request_id").isNotNull()).distinct()
    return fb.join(req, "request_id", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("feedback_rows"),
        F.coalesce(F.sum(F.when(F.col("logged").isNull(), F.col("count"))), F.lit(0)).alias("orphaned_rows"))


# ------------------------------------------------------------ labelled rows

def labelled_rows(spark: SparkSession, root: str, task: str | None = "classification") -> DataFrame:
    """Validated log rows with a current label: model_id, prediction_id,
    label, prediction, probability_1, input_data, task."""
    clean, _ = validated_log(spark, root)
    labels = backfill_ground_truth(spark, root).select("prediction_id", F.col("actual_value").alias("label"))
    tasks = broadcast_small(registry(spark, root).select("model_id", "task", "feature_names"))
    x = clean.drop("actual_value").join(labels, "prediction_id").join(tasks, "model_id")
    x = x.where(F.col("label").isNotNull() & F.col("prediction_value").isNotNull())
    if task:
        x = x.where(F.col("task") == task)
    return x.withColumnRenamed("prediction_value", "prediction")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cell counts of every classification model."""
    return ev.confusion_counts(labelled_rows(spark, root), ["model_id"])


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted and positive-class precision, recall and F1."""
    conf = ev.confusion_counts(labelled_rows(spark, root), ["model_id"])
    return ev.classification_metrics(conf, ["model_id"]).drop("num_classes")


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    conf = ev.confusion_counts(labelled_rows(spark, root), ["model_id"])
    return ev.class_report(conf, ["model_id"])


def roc_auc_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC and average precision of the logged class-1 probabilities."""
    rows = labelled_rows(spark, root).where(F.col("probability_1").isNotNull())
    return ev.roc_auc_average_precision(rows, ["model_id"], "label", "probability_1")


def multiclass_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, weighted metrics and one-vs-rest AUC of the routing models.

    Class names compare without case and surrounding white space; the class
    with the highest score is the predicted one, ties by name.
    """
    def plain(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))

    cases = read_table(spark, root, "routed_cases").where("actual_class IS NOT NULL").dropDuplicates(["case_id"])
    given = F.transform(F.map_entries(parse_payload("class_scores")), lambda e: F.struct(
        plain(e["key"]).alias("name"), F.coalesce(variant_number(e["value"]), F.lit(0.0)).alias("score")))
    rows = cases.select("model_name", plain(F.col("actual_class")).alias("label"), given.alias("given")).where(F.size("given") > 0)
    scores = F.transform(F.array_distinct("given.name"), lambda n: F.struct(n.alias("name"), F.array_max(
        F.transform(F.filter("given", lambda e: e["name"] == n), lambda e: e["score"])).alias("score")))
    best = F.array_min(F.transform("scores", lambda e: F.struct((-e["score"]).alias("s"), e["name"].alias("name"))))["name"]
    rows = materialize(rows.select("model_name", "label", scores.alias("scores")).withColumn("prediction", best))
    found = ev.classification_metrics(ev.confusion_counts(rows, ["model_name"]), ["model_name"], "")
    classes = rows.groupBy("model_name").agg(F.count_distinct("label").alias("classes"))
    return found.join(classes, "model_name").join(ev.one_vs_rest_auc(rows, ["model_name"]), "model_name").select(
        "model_name", "rows", "classes", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "roc_auc")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of every regression model."""
    return ev.regression_metrics(labelled_rows(spark, root, "regression"), ["model_id"])


def fairness_slices(spark: SparkSession, root: str) -> DataFrame:
    """Count and accuracy per value of each categorical input attribute."""
    rows = labelled_rows(spark, root)
    cats = F.filter("feature_names", lambda f: f.isin(*CATEGORICAL_FEATURES))
    x = rows.select("model_id", F.col("prediction_id").alias("_rowkey"), "label", "prediction",
                    parse_payload("input_data").alias("_m"), cats.alias("_cats"))
    x = x.select("model_id", "_rowkey", "label", "prediction",
                 F.explode(F.transform("_cats", lambda f: F.struct(
                     f.alias("attribute"), variant_text(F.try_element_at(F.col("_m"), f)).alias("value")))).alias("c"))
    x = x.select("model_id", "_rowkey", "label", "prediction", "c.attribute", "c.value")
    return ev.slice_accuracy(x, ["model_id"])


def prediction_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Mean highest class probability per model, graded high/medium/low."""
    rows = distinct_predictions(spark, root, ["model_id", "prediction_probability"])
    mp = max_probability("prediction_probability")
    x = rows.select("model_id", mp.alias("_p"))
    out = x.groupBy("model_id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count("_p").alias("rows_with_probability"),
                                    F.avg(F.coalesce("_p", F.lit(1.0))).alias("mean_confidence"))
    return out.withColumn("confidence_level", F.when(F.col("mean_confidence") >= 0.8, "high")
                          .when(F.col("mean_confidence") >= 0.6, "medium").otherwise("low"))


# ------------------------------------------------------ daily performance

DAY_KEY = ["model_id", "metric_date"]


def daily_metrics(rows: DataFrame, min_labelled: int = 10) -> DataFrame:
    """Quality metrics of each model and day with enough labelled rows.

    ``rows`` has one row per prediction: model_id, task, metric_date, label,
    prediction, probability_1 and response_time_ms.
    """
    by = DAY_KEY
    day = rows.groupBy(*by).agg(
        F.first("task").alias("task"), F.count(F.lit(1)).alias("num_predictions"),
        F.count_if(F.col("label").isNotNull() & F.col("prediction").isNotNull()).alias("num_actual_values"),
        F.avg(F.when(F.col("response_time_ms") > 0, F.col("response_time_ms"))).alias("avg_response_time_ms"))
    day = day.where(F.col("num_actual_values") >= min_labelled)
    day = materialize(day)
    lab = materialize(rows.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
                      .join(day.select(*by), by, "left_semi"))
    cls = lab.where(F.col("task") == "classification")
    cm = ev.classification_metrics(ev.confusion_counts(cls, by), by).select(
        *by, "accuracy", F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1_score"))
    auc = ev.roc_auc_average_precision(cls.withColumn("probability_1", F.coalesce("probability_1", F.lit(0.5))),
                                       by, "label", "probability_1").select(*by, F.col("auc").alias("auc_roc"))
    reg = ev.regression_metrics(lab.where(F.col("task") == "regression"), by).select(
        *by, "mae", "mse", "rmse", F.col("r2").alias("r2_score"))
    out = day.join(cm, by, "left").join(auc, by, "left").join(reg, by, "left")
    return out.select(*by, "accuracy", "precision", "recall", "f1_score", "auc_roc", "mae", "mse", "rmse", "r2_score",
                     "avg_response_time_ms", "num_predictions", "num_actual_values")


def model_performance_daily(spark: SparkSession, root: str, table: str | None = None,
                            min_labelled: int = 10) -> DataFrame:
    """Daily quality metrics per model and UTC day; with ``table`` upserted
    by (model_id, metric_date)."""
    preds = distinct_predictions(spark, root, ["model_id", "prediction_time", "prediction",
                                               "prediction_probability", "response_time_ms"])
    labels = backfill_ground_truth(spark, root).select("prediction_id", F.col("actual_value").alias("label"))
    tasks = broadcast_small(registry(spark, root).select("model_id", "task"))
    x = (preds.join(labels, "prediction_id", "left").join(tasks, "model_id")
         .select("model_id", "task", F.to_date("prediction_time").alias("metric_date"), "label",
                 json_number("prediction").alias("prediction"),
                 probability_of("prediction_probability", "1").alias("probability_1"), "response_time_ms"))
    out = daily_metrics(x, min_labelled)
    if table:
        sinks.upsert(out, table, DAY_KEY)
    return out


PERF_METRICS = ("accuracy", "precision", "recall", "f1_score", "auc_roc", "mae", "rmse")


def performance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Latest daily record per model and its change from the previous one."""
    daily = model_performance_daily(spark, root)
    # One partition per model holds its daily records only (days, not rows).
    w = Window.partitionBy("model_id").orderBy("metric_date")
    x = daily.select("model_id", "metric_date", *PERF_METRICS,
                     *[F.lag(m).over(w).alias(f"_prev_{m}") for m in PERF_METRICS],
                     F.row_number().over(w.orderBy(F.col("metric_date").desc())).alias("_rn"),
                     F.count(F.lit(1)).over(Window.partitionBy("model_id")).alias("points"))
    x = x.where(F.col("_rn") == 1)
    cols = []
    for m in PERF_METRICS:
        cols += [F.col(m), (F.col(m) - F.col(f"_prev_{m}")).alias(f"{m}_delta")]
    return x.select("model_id", F.col("metric_date").alias("latest_date"), F.col("points").cast("long"), *cols)


DEGRADATION_THRESHOLDS = {"accuracy": 0.8, "f1_score": 0.75, "r2_score": 0.5}


def degraded(daily: DataFrame) -> DataFrame:
    """An alert for each daily metric below its threshold."""
    st = F.stack(F.lit(len(DEGRADATION_THRESHOLDS)),
                 *[x for m, t in DEGRADATION_THRESHOLDS.items() for x in (F.lit(m), F.col(m), F.lit(t))])
    x = daily.select("model_id", "metric_date", st.alias("metric", "value", "threshold"))
    x = x.where(F.col("value").isNotNull() & (F.col("value") < F.col("threshold")))
    return x.select("model_id", "metric_date", "metric", "value", "threshold",
                    (100.0 * (F.col("threshold") - F.col("value")) / F.col("threshold")).alias("degradation_percent"),
                    F.lit("performance_degradation").alias("alert_type"))


def degradation_alerts(spark: SparkSession, root: str, alerts_table: str | None = None) -> DataFrame:
    """Performance alerts where a daily metric falls below its threshold."""
    out = degraded(model_performance_daily(spark, root))
    if alerts_table:
        out.write.mode("append").parquet(alerts_table)
    return out


RELEASE_LIMITS = {"min_accuracy": 0.8, "min_precision": 0.75, "min_recall": 0.75, "max_prediction_ms": 100.0}


def release_gate(spark: SparkSession, root: str, limits: dict | None = None) -> DataFrame:
    """Pass or fail of every classification model against release limits."""
    from driftscope.plans.quality_jobs import schema_check
    lim = {**RELEASE_LIMITS, **(limits or {})}
    conf = ev.confusion_counts(labelled_rows(spark, root), ["model_id"])
    cm = ev.classification_metrics(conf, ["model_id"])
    two = F.col("num_classes") == 2
    cm = cm.select("model_id",
                   "accuracy", F.when(two, F.col("pos_precision")).otherwise(F.col("weighted_precision")).alias("precision"),
                   F.when(two, F.col("pos_recall")).otherwise(F.col("weighted_recall")).alias("recall"))
    cls = registry(spark, root).where(F.col("task") == "classification").select("model_id")
    lat = distinct_predictions(spark, root, ["model_id", "response_time_ms"]).join(cls, "model_id", "left_semi") \
        .groupBy("model_id").agg(F.avg(F.when(F.col("response_time_ms") > 0, F.col("response_time_ms")))
                                 .alias("mean_response_ms"))
    missing = schema_check(spark, root).where(F.col("issue") == "missing").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("_missing"))
    x = lat.join(cm, "model_id", "left").join(missing, "model_id", "left")
    has = F.col("accuracy").isNotNull()
    errors = F.array_compact(F.array(
        F.when(has & (F.col("accuracy") < lim["min_accuracy"]), F.lit("accuracy")),
        F.when(has & (F.col("precision") < lim["min_precision"]), F.lit("precision")),
        F.when(has & (F.col("recall") < lim["min_recall"]), F.lit("recall")),
        F.when(F.coalesce("_missing", F.lit(0)) > 0, F.lit("missing_features")),
        F.when(F.col("mean_response_ms") > lim["max_prediction_ms"], F.lit("prediction_time")),
        F.when(~has, F.lit("no_labelled_rows"))))
    return x.select("model_id", "accuracy", "precision", "recall", "mean_response_ms", errors.alias("errors"),
                    (F.size(errors) == 0).alias("is_valid"))
