"""Shared building blocks of the monitoring jobs.

These turn the raw monitoring tables into the frames the operators take:
deduplicated scoring rows, the active baseline of each model, and long
(row, feature, value) cells read from JSON payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftscope.functions.payload import (CATEGORICAL_FEATURES, is_categorical, parse_payload, variant_number,
                                          variant_text)
from driftscope.sources.tables import read_table

# Start of the second half of the log span, the default comparison window.
LOG_SPLIT = "2026-03-15 00:00:00"
# Default evaluation time of the scheduled jobs.
DEFAULT_AS_OF = "2026-03-29 00:00:00"

# Registry-sized tables are broadcast only below this many rows.
SMALL_TABLE_ROWS = 200_000


def ts(value: str) -> Column:
    return F.to_timestamp(F.lit(value))


def broadcast_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` after checking that it has at most ``max_rows`` rows.

    Larger inputs are returned as they are and joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "models")


def distinct_predictions(spark: SparkSession, root: str, columns: Sequence[str],
                         where: Column | None = None) -> DataFrame:
    """Scoring rows, one per prediction_id (repeated deliveries are identical).

    The filter and the projection are applied before the de-duplicating
    shuffle, so only the needed columns of the needed rows move.
    """
    cols = list(dict.fromkeys(["prediction_id", *columns]))
    df = read_table(spark, root, "predictions")
    if where is not None:
        df = df.where(where)
    return df.select(*cols).dropDuplicates(["prediction_id"])


def chosen_baselines(spark: SparkSession, root: str, active_models_only: bool = True) -> DataFrame:
    """(model_id, baseline_id, captured_at) of each model's active baseline.

    Among several active baselines the one with the latest capture wins,
    ties by the smallest baseline_id.  With ``active_models_only`` only
    models whose status is active are kept.
    """
    br = read_table(spark, root, "baseline_rows").where(F.col("is_active"))
    per = br.groupBy("model_id", "baseline_id").agg(F.max("captured_at").alias("captured_at"))
    w = Window.partitionBy("model_id").orderBy(F.col("captured_at").desc(), F.col("baseline_id").asc())
    chosen = per.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    if active_models_only:
        active = registry(spark, root).where(F.col("status") == "active").select("model_id")
        chosen = chosen.join(active, "model_id", "left_semi")
    return chosen


def feature_grid(models: DataFrame, kind: str | None = None) -> DataFrame:
    """(model_id, feature_name, kind) for every expected input feature."""
    g = models.select("model_id", F.explode("feature_names").alias("feature_name")).distinct()
    g = g.withColumn("kind", F.when(is_categorical(F.col("feature_name")), F.lit("categorical"))
                     .otherwise(F.lit("numeric")))
    return g.where(F.col("kind") == kind) if kind else g


def payload_cells(rows: DataFrame, features: DataFrame, keep: Sequence[str],
                  payload_col: str = "input_data") -> DataFrame:
    """Long cells (keep..., feature_name, kind, vnum, vstr) from JSON payloads.

    ``features`` maps each row's model_id to its ``feature_names``.  A
    missing key, JSON null, NaN or an unparseable body gives a null cell.
    Numeric features accept numeric strings and booleans (0/1);
    categorical features keep the text exactly as sent.
    """
    keep = list(keep)
    x = rows.join(broadcast_small(features.select("model_id", "feature_names")), "model_id")
    x = x.select(*keep, parse_payload(payload_col).alias("_m"), "feature_names")

    def cell(f: Column) -> Column:
        v = F.try_element_at(F.col("_m"), f)
        cat = f.isin(*CATEGORICAL_FEATURES)
        return F.struct(f.alias("feature_name"),
                        F.when(cat, F.lit("categorical")).otherwise(F.lit("numeric")).alias("kind"),
                        F.when(~cat, variant_number(v)).alias("vnum"),
                        F.when(cat, variant_text(v)).alias("vstr"))

    return x.select(*keep, F.explode(F.transform("feature_names", cell)).alias("_c")).select(*keep, "_c.*")


def family_members(spark: SparkSession, root: str) -> DataFrame:
    """(model_id, family, task, feature_names) of every registered model."""
    return registry(spark, root).select("model_id", "family", "task", "feature_names")


def family_features(spark: SparkSession, root: str) -> DataFrame:
    """(family, feature_name, kind) with each family's expected features."""
    m = registry(spark, root).select("family", F.explode("feature_names").alias("feature_name")).distinct()
    return m.withColumn("kind", F.when(is_categorical(F.col("feature_name")), F.lit("categorical"))
                        .otherwise(F.lit("numeric")))


def drift_sample_cells(spark: SparkSession, root: str, start: str | None = LOG_SPLIT, end: str | None = None,
                       start_inclusive: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reference and comparison cells of every active model with an active baseline.

    Reference: rows of the chosen baseline.  Comparison: distinct scoring
    rows of the model in the time window.  Returns (cells, grid, chosen) where
    cells carry ``model_id, side, row_id, feature_name, kind, vnum, vstr``.
    """
    from driftscope.session import materialize
    chosen = broadcast_small(materialize(chosen_baselines(spark, root)))
    models = registry(spark, root).join(chosen.select("model_id"), "model_id", "left_semi")
    ref_rows = (read_table(spark, root, "baseline_rows").select("baseline_row_id", "model_id", "baseline_id",
                                                              "input_data")
                .join(chosen.select("model_id", "baseline_id"), ["model_id", "baseline_id"], "left_semi")
                .select("model_id", F.lit("ref").alias("side"), F.col("baseline_row_id").alias("row_id"),
                        "input_data"))
    cond = None
    if start is not None:
        cond = (F.col("prediction_time") >= ts(start)) if start_inclusive else (F.col("prediction_time") > ts(start))
    if end is not None:
        c2 = F.col("prediction_time") <= ts(end)
        cond = c2 if cond is None else (cond & c2)
    cur_rows = (distinct_predictions(spark, root, ["model_id", "prediction_time", "input_data"], cond)
                .join(chosen.select("model_id"), "model_id", "left_semi")
                .select("model_id", F.lit("cur").alias("side"), F.col("prediction_id").alias("row_id"),
                        "input_data"))
    rows = ref_rows.unionByName(cur_rows)
    cells = payload_cells(rows, models, ["model_id", "side", "row_id"])
    return cells, feature_grid(models), chosen


def drift_sample_counts(spark: SparkSession, root: str, start: str | None = LOG_SPLIT, end: str | None = None,
                        start_inclusive: bool = True, with_row_counts: bool = False):
    """Value counts of the drift sample pairs, materialised once.

    Returns (counts, grid, chosen) -- plus per-model row counts of each side
    with ``with_row_counts`` -- where counts has model_id, feature_name,
    kind, vnum, vstr, n_ref, n_cur.  Every drift test reads this compact
    table instead of re-reading and re-parsing the log.
    """
    from driftscope.operators.drift import value_counts
    from driftscope.session import materialize
    cells, grid, chosen = drift_sample_cells(spark, root, start, end, start_inclusive)
    counts = materialize(value_counts(cells, ["model_id"]))
    if not with_row_counts:
        return counts, grid, chosen
    rows = materialize(cells.select("model_id", "side", "row_id").distinct().groupBy("model_id").agg(
        F.count_if(F.col("side") == "ref").alias("num_reference"),
        F.count_if(F.col("side") == "cur").alias("num_comparison")))
    return counts, grid, chosen, rows
