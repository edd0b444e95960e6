"""Feature-store jobs: validated ingest, latest and point-in-time reads,
definition-driven transforms, training sets and store counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftscope.operators import store
from driftscope.plans.frames import DEFAULT_AS_OF, broadcast_small, ts
from driftscope.sources import sinks
from driftscope.sources.tables import read_table

PIT_TOLERANCE_SECONDS = 30 * 86400
LOOKUP_TTL_SECONDS = 86400


def _values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_values", declared=True)


def _definitions(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_small(read_table(spark, root, "feature_definitions"))


def feature_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether different entities share a value, for every registered feature."""
    names = _definitions(spark, root).select("feature_name")
    found = store.value_sharing(_values(spark, root).join(names, "feature_name", "left_semi"))
    counts = ("entities", "distinct_values", "shared_values", "entities_sharing")
    return names.join(found, "feature_name", "left").select(
        "feature_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        (F.coalesce("shared_values", F.lit(0)) == 0).alias("is_unique"))


def feature_ingest_validated(spark: SparkSession, root: str, history_table: str | None = None) -> DataFrame:
    """Every distinct feature write with its rule violations; with
    ``history_table`` all rows, valid or not, are appended there."""
    vals = _values(spark, root).dropDuplicates(["value_id"])
    out = store.validate_values(vals, _definitions(spark, root)).select(
        "value_id", "feature_name", "entity_id", "event_ts", "written_at", "value", "violations", "is_valid")
    if history_table:
        sinks.append_new(out, history_table, ["value_id"])
    return out


def violations_per_feature(validated: DataFrame) -> DataFrame:
    return (validated.select("feature_name", F.explode("violations").alias("violation"))
            .groupBy("feature_name", "violation").agg(F.count(F.lit(1)).alias("count")))


def feature_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows examined and rejected per feature and check type."""
    validated = feature_ingest_validated(spark, root)
    defs = _definitions(spark, root).select(
        "feature_name", F.from_json("validation_rules", store.RULES_TYPE).alias("_r"))
    checks = defs.select("feature_name", F.explode(F.array_distinct(F.transform("_r", lambda r: r["type"])))
                         .alias("check_type"))
    registered = defs.select("feature_name")
    unknown = (validated.select("feature_name").distinct().join(registered, "feature_name", "left_anti")
               .withColumn("check_type", F.lit("unknown_feature")))
    all_checks = checks.unionByName(unknown)
    counts = validated.groupBy("feature_name").agg(F.count(F.lit(1)).alias("checked"))
    fails = (validated.select("feature_name", F.explode("violations").alias("check_type"))
             .groupBy("feature_name", "check_type").agg(F.count(F.lit(1)).alias("failed")))
    out = all_checks.join(counts, "feature_name", "left").join(fails, ["feature_name", "check_type"], "left")
    return out.select("feature_name", "check_type", F.coalesce("checked", F.lit(0)).alias("checked"),
                      F.coalesce("failed", F.lit(0)).alias("failed"),
                      (F.coalesce("failed", F.lit(0)) / F.col("checked")).alias("failed_share"))


def latest_feature_lookup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          ttl_seconds: int = LOOKUP_TTL_SECONDS) -> DataFrame:
    """Latest value of every registered feature per entity, expired after the TTL."""
    vals = _values(spark, root).join(_definitions(spark, root).select("feature_name"), "feature_name", "left_semi")
    latest = store.latest_values(vals.select("entity_id", "feature_name", "value", *store.ORDER),
                                 as_of=ts(as_of), ttl_seconds=ttl_seconds)
    return latest.select("entity_id", "feature_name", "value", "event_ts")


def point_in_time_features(spark: SparkSession, root: str,
                           tolerance_seconds: int = PIT_TOLERANCE_SECONDS) -> DataFrame:
    """Each spine request with every registered feature's latest value at or
    before its time (within the tolerance), never a later one."""
    defs = store.load_definitions(read_table(spark, root, "feature_definitions"))
    names = [d.name for d in defs]
    spine = read_table(spark, root, "entity_spine").select("spine_id", "entity_id", "as_of")
    requests = spine.select("spine_id", "entity_id", "as_of",
                            F.explode(F.array(*[F.lit(n) for n in names])).alias("feature_name"))
    requests = requests.withColumn("_req", F.struct("spine_id", "feature_name"))
    vals = _values(spark, root).where(F.col("feature_name").isin(*names))
    out = store.asof_join(requests, vals, ["entity_id", "feature_name"], "_req", "as_of", ["value"],
                          tolerance_seconds)
    return out.select("spine_id", "entity_id", "as_of", "feature_name", "value", "event_ts")


def _with_parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    v, kind = store.parsed_value(F.col(value_col))
    return df.withColumn("_pv", v).withColumn("_pk", kind)


def _transformed_columns(defs, fill_stats):
    """Per-definition (number, text, vector, raw text, raw array) expressions
    chosen by feature_name, over the parsed columns ``_pv`` and ``_pk``."""
    out = {k: None for k in ("number", "text", "vector", "raw_text", "raw_array")}
    for d in defs:
        num, txt, arr = store.typed_value(d, F.col("_pv"), F.col("_pk"))
        t = store.transform_value(d, num, txt, fill_stats.get(d.name))
        t = {**t, "raw_text": txt, "raw_array": arr}
        cond = F.col("feature_name") == d.name
        for k in out:
            out[k] = F.when(cond, t[k]) if out[k] is None else out[k].when(cond, t[k])
    return out


def definition_transforms_on_read(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Served feature values with each definition's transformation applied,
    the original value kept beside the result."""
    defs = store.load_definitions(read_table(spark, root, "feature_definitions"))
    fill_stats = store.fill_statistics(_values(spark, root), defs)
    served = _with_parsed(latest_feature_lookup(spark, root, as_of))
    t = _transformed_columns(defs, fill_stats)
    return served.select("entity_id", "feature_name", F.col("value").alias("original_value"),
                         t["number"].cast("double").alias("value_number"), t["text"].cast("string").alias("value_text"),
                         t["vector"].cast("array<int>").alias("value_vector"))


def training_set_build(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Point-in-time correct training table: one row per labelled spine
    request, one column per registered feature, transformed on read."""
    defs = store.load_definitions(read_table(spark, root, "feature_definitions"))
    fill_stats = store.fill_statistics(_values(spark, root), defs)
    pit = point_in_time_features(spark, root)
    labels = read_table(spark, root, "entity_spine").where(F.col("label").isNotNull()).select("spine_id", "label")
    pit = _with_parsed(pit.join(labels, "spine_id"))
    t = _transformed_columns(defs, fill_stats)
    per_row = pit.select("spine_id", "entity_id", "as_of", "label", "feature_name",
                         t["number"].cast("double").alias("_num"), t["text"].cast("string").alias("_txt"),
                         t["vector"].cast("array<int>").alias("_vec"), t["raw_text"].alias("_raw"),
                         t["raw_array"].cast("array<string>").alias("_arr"))
    cols = []
    for d in defs:
        kind = (d.transformation or {}).get("type")
        if kind == "one_hot_encode":
            src = F.col("_vec")
        elif kind == "binning":
            src = F.col("_txt")
        elif d.feature_type in ("INTEGER", "FLOAT"):
            src = F.col("_num")
        elif d.feature_type == "BOOLEAN":
            src = F.col("_raw").try_cast("boolean")
        elif d.feature_type == "ARRAY":
            src = F.col("_arr")
        else:
            src = F.col("_raw")
        cols.append((d.name, src))
    # One row per (spine, feature): pick the feature's row per column.
    wide = per_row.groupBy("spine_id").agg(
        F.first("entity_id").alias("entity_id"), F.first("as_of").alias("as_of"),
        F.first("label").cast("int").alias("label"),
        *[F.max_by(src, F.col("feature_name") == n).alias(n) for n, src in cols])
    out = wide.select("spine_id", "entity_id", "as_of", "label", *[n for n, _ in cols])
    if table:
        out.write.mode("overwrite").parquet(table)
    return out


def feature_store_counters(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Values stored, failing validation, served, and registered features."""
    vals = _values(spark, root)
    validated = feature_ingest_validated(spark, root)
    bad = validated.where(~F.col("is_valid"))
    by_type = bad.select(F.explode("violations").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("t", "n")))).alias("violations_by_type"))
    defs = read_table(spark, root, "feature_definitions")
    stored = vals.agg(F.count_distinct("value_id").alias("values_stored"))
    unknown = (vals.select("feature_name").distinct().join(defs.select("feature_name"), "feature_name", "left_anti")
               .agg(F.count(F.lit(1)).alias("unknown_feature_names")))
    served = latest_feature_lookup(spark, root, as_of).agg(F.count(F.lit(1)).alias("values_served"))
    from driftscope.plans.telemetry_jobs import one_row
    out = one_row(stored, bad.agg(F.count(F.lit(1)).alias("values_with_violations")), by_type, served,
                  defs.agg(F.count(F.lit(1)).alias("registered_features")), unknown)
    return out.select("values_stored", "values_with_violations",
                      F.coalesce("violations_by_type", F.create_map().cast("map<string,bigint>")).alias(
                          "violations_by_type"), "values_served", "registered_features", "unknown_feature_names")
