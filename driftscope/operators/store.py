"""Feature-store operators: rule validation, latest and point-in-time
lookups, and definition-driven transformations.

Values are JSON texts in an append-only long table
(feature_name, entity_id, value, event_ts, written_at, value_id).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES_TYPE = ("array<struct<type:string,min:double,max:double,allow_null:boolean,pattern:string>>")


# ----------------------------------------------------------- value reads

def value_kind(v: Column) -> Column:
    """JSON kind of a parsed value: null, integer, decimal, boolean, string,
    array, object (NaN and unparseable text count as null)."""
    t = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    return (F.when(v.isNull() | (t == "VOID"), F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
                  F.when(F.isnan(d), F.lit("null")).otherwise(F.lit("decimal")))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))


def type_matches(kind: Column, feature_type: Column) -> Column:
    """Whether a value kind fits a declared feature type (an integer passes
    as FLOAT; a string never passes as a number)."""
    return (F.when(feature_type == "INTEGER", kind == "integer")
            .when(feature_type == "FLOAT", kind.isin("integer", "decimal"))
            .when(feature_type == "BOOLEAN", kind == "boolean")
            .when(feature_type == "STRING", kind == "string")
            .when(feature_type == "ARRAY", kind == "array")
            .when(feature_type == "JSON", kind.isin("object", "array"))
            .otherwise(F.lit(False)))


# ------------------------------------------------------------ validation

def validate_values(values: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add ``violations`` (failed check types in rule order) and ``is_valid``.

    Rules per definition: null_check(allow_null), range_check(min, max)
    inclusive on numbers only, type_check, pattern_check anchored at the
    start, freshness_check on written_at - event_ts > max_age_seconds.  A
    name without a definition gets ['unknown_feature'].  uniqueness_check
    concerns whole features, not single values, and passes here; an unknown
    check type is an error.
    """
    defs = definitions.select(
        "feature_name", "feature_type", "max_age_seconds",
        F.from_json("validation_rules", RULES_TYPE).alias("_rules"))
    x = values.join(F.broadcast(defs), "feature_name", "left")
    v = F.try_parse_json("value")
    x = x.withColumn("_kind", value_kind(v)).withColumn("_num", F.when(
        F.col("_kind").isin("integer", "decimal"), F.try_variant_get(v, "$", "double"))).withColumn(
        "_str", F.when(F.col("_kind") == "string", F.try_variant_get(v, "$", "string")))
    is_null = F.col("_kind") == "null"
    age = F.unix_micros("written_at") - F.unix_micros("event_ts")

    def failed(r: Column) -> Column:
        t = r["type"]
        fails = (F.when(t == "null_check", is_null & ~F.coalesce(r["allow_null"], F.lit(False)))
                 .when(t == "range_check", F.col("_num").isNotNull()
                       & ((F.col("_num") < F.coalesce(r["min"], F.col("_num")))
                          | (F.col("_num") > F.coalesce(r["max"], F.col("_num")))))
                 .when(t == "type_check", is_null | ~type_matches(F.col("_kind"), F.col("feature_type")))
                 .when(t == "pattern_check", F.col("_str").isNotNull()
                       & ~F.regexp_like(F.col("_str"), F.concat(F.lit("^(?:"), r["pattern"], F.lit(")"))))
                 .when(t == "freshness_check", F.col("max_age_seconds").isNotNull()
                       & (age > F.col("max_age_seconds") * 1_000_000))
                 .when(t == "uniqueness_check", F.lit(False))
                 .otherwise(F.raise_error(F.concat(F.lit("unknown validation rule: "), F.coalesce(t, F.lit("null")))).cast("boolean")))
        return F.when(fails, t)

    viol = F.when(F.col("feature_type").isNull(), F.array(F.lit("unknown_feature"))).otherwise(
        F.array_distinct(F.array_compact(F.transform(F.coalesce("_rules", F.array()), failed))))
    return (x.withColumn("violations", viol).withColumn("is_valid", F.size("violations") == 0)
            .drop("_rules", "_kind", "_num", "_str", "feature_type", "max_age_seconds"))


def value_sharing(values: DataFrame) -> DataFrame:
    """Per feature: how many values different entities share, and how many do.

    Values compare as stored text; nulls and NaN are left out.
    """
    from driftscope.plans.frames import broadcast_small
    from driftscope.session import materialize
    stored = materialize(values.where(F.col("value").isNotNull() & ~F.trim("value").isin("null", "NaN"))
                         .select("feature_name", "value", "entity_id").distinct())
    owners = materialize(stored.groupBy("feature_name", "value").agg((F.count("*") > 1).alias("_shared")))
    shared = broadcast_small(owners.where("_shared"))
    entities = stored.join(shared, ["feature_name", "value"], "left").groupBy("feature_name", "entity_id").agg(
        F.coalesce(F.bool_or("_shared"), F.lit(False)).alias("_shares"))
    return (entities.groupBy("feature_name").agg(F.count("*").alias("entities"), F.count_if("_shares").alias("entities_sharing"))
            .join(owners.groupBy("feature_name").agg(F.count("*").alias("distinct_values"), F.count_if("_shared").alias("shared_values")),
                  "feature_name"))


# ---------------------------------------------------------------- lookups

ORDER = ("event_ts", "written_at", "value_id")


def latest_values(values: DataFrame, keys: Sequence[str] = ("entity_id", "feature_name"),
                  as_of: Column | None = None, ttl_seconds: int | None = None) -> DataFrame:
    """Latest row per key by (event_ts, written_at, value_id), with event_ts
    at or before ``as_of``; with ``ttl_seconds`` a value older than
    as_of - ttl is not served.  Partial aggregation keeps hot keys cheap."""
    v = values if as_of is None else values.where(F.col("event_ts") <= as_of)
    rest = [c for c in v.columns if c not in keys]
    latest = v.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("_l")).select(*keys, "_l.*")
    if ttl_seconds is not None and as_of is not None:
        latest = latest.where(F.col("event_ts") > as_of - F.make_dt_interval(secs=F.lit(ttl_seconds)))
    return latest


def asof_join(requests: DataFrame, values: DataFrame, keys: Sequence[str], request_key: str, request_time: str,
              value_cols: Sequence[str], tolerance_seconds: int | None = None,
              bucket_seconds: int = 3600) -> DataFrame:
    """Backward as-of join: for each request the latest value row with the
    same keys and event_ts <= request time (ties by written_at, value_id),
    within ``tolerance_seconds`` if given.  Adds the value columns and
    ``event_ts`` (null when nothing matches).  ``request_key`` must be
    unique per request.

    Skew-safe: rows are cut into time buckets.  The last row of every
    (keys, bucket) is carried forward over buckets -- a table of keys x
    buckets, bounded by the time span, not the row count -- and the exact
    lookup runs inside (keys, bucket) partitions.  A hot key is thus spread
    over many tasks, and no request is paired with every row of its key.
    """
    keys = list(keys)
    vcols = list(value_cols)
    bucket = lambda c: F.floor(F.unix_seconds(F.col(c)) / bucket_seconds)
    vals = values.select(*keys, "event_ts", "written_at", "value_id", *vcols).withColumn("_b", bucket("event_ts"))
    payload = F.struct(F.col("event_ts").alias("event_ts"), *[F.col(c) for c in vcols])
    last = vals.groupBy(*keys, "_b").agg(F.max_by(payload, F.struct(*ORDER)).alias("_last"))
    rq = requests.select(*keys, request_key, F.col(request_time).alias("_t")).withColumn("_b", bucket("_t"))
    # Carry-in of each requested bucket: the last row of the latest earlier bucket.
    marks = (rq.select(*keys, "_b").distinct().withColumn("_q", F.lit(True))
             .join(last, [*keys, "_b"], "full_outer"))
    wprev = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (marks.select(*keys, "_b", "_q", F.last("_last", ignorenulls=True).over(wprev).alias("_carry"))
             .where(F.col("_q")).drop("_q"))
    ptype = vals.select(payload.alias("p")).schema["p"].dataType
    u = (vals.select(*keys, "_b", F.col("event_ts").alias("_t"), F.lit(0).alias("_kind"), "written_at", "value_id",
                     payload.alias("_p"), F.lit(None).cast(requests.schema[request_key].dataType).alias("_rk"))
         .unionByName(rq.select(*keys, "_b", "_t", F.lit(1).alias("_kind"),
                                F.lit(None).cast("timestamp").alias("written_at"),
                                F.lit(None).cast("long").alias("value_id"),
                                F.lit(None).cast(ptype).alias("_p"), F.col(request_key).alias("_rk"))))
    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", "written_at", "value_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    hit = (u.select(*keys, "_b", "_kind", "_rk", F.last("_p", ignorenulls=True).over(w).alias("_in"))
           .where(F.col("_kind") == 1))
    found = hit.join(carry, [*keys, "_b"], "left").select(
        F.col("_rk").alias(request_key), F.coalesce("_in", "_carry").alias("_m"))
    out = requests.join(found, request_key, "left")
    ok = F.col("_m").isNotNull()
    if tolerance_seconds is not None:
        ok = ok & (F.col("_m.event_ts") >= F.col(request_time) - F.make_dt_interval(secs=F.lit(tolerance_seconds)))
    return out.select(*requests.columns, *[F.when(ok, F.col(f"_m.{c}")).alias(c) for c in vcols],
                      F.when(ok, F.col("_m.event_ts")).alias("event_ts"))


# ---------------------------------------------------- transformations

@dataclass
class FeatureDefinition:
    """A registered feature and its read-time transformation."""
    name: str
    feature_type: str
    transformation: dict | None = None
    rules: list = field(default_factory=list)
    max_age_seconds: int | None = None

    @staticmethod
    def from_row(row) -> "FeatureDefinition":
        return FeatureDefinition(row["feature_name"], row["feature_type"],
                                 json.loads(row["transformation"]) if row["transformation"] else None,
                                 json.loads(row["validation_rules"]) if row["validation_rules"] else [],
                                 row["max_age_seconds"])


def load_definitions(definitions: DataFrame, limit: int = 100_000) -> list[FeatureDefinition]:
    """Definitions as driver-side objects; the registry is bounded by ``limit``."""
    rows = definitions.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("feature registry larger than the configured limit")
    return [FeatureDefinition.from_row(r) for r in rows]


TRANSFORM_TYPES = ("normalize", "standardize", "one_hot_encode", "binning", "log_transform", "clip", "fill_na")


def parsed_value(value: Column) -> tuple[Column, Column]:
    """(variant, kind) of a JSON value text; compute once, then read typed."""
    v = F.try_parse_json(value)
    return v, value_kind(v)


def typed_value(d: FeatureDefinition, v: Column, kind: Column) -> tuple[Column, Column, Column]:
    """(number, text, array) of a parsed value read as the feature type;
    null when the value is of another type."""
    t = d.feature_type
    if t in ("INTEGER", "FLOAT"):
        ok = kind == "integer" if t == "INTEGER" else kind.isin("integer", "decimal")
        return F.when(ok, F.try_variant_get(v, "$", "double")), F.lit(None).cast("string"), F.lit(None)
    if t == "BOOLEAN":
        return (F.lit(None).cast("double"), F.when(kind == "boolean", F.try_variant_get(v, "$", "string")),
                F.lit(None))
    if t == "STRING":
        return F.lit(None).cast("double"), F.when(kind == "string", F.try_variant_get(v, "$", "string")), F.lit(None)
    if t == "ARRAY":
        return (F.lit(None).cast("double"), F.when(kind == "array", F.to_json(v)),
                F.when(kind == "array", F.try_variant_get(v, "$", "array<string>")))
    if t == "JSON":
        return F.lit(None).cast("double"), F.when(kind.isin("object", "array"), F.to_json(v)), F.lit(None)
    raise ValueError(f"unknown feature type {t}")


def transform_value(d: FeatureDefinition, number: Column, text: Column,
                    fill_stats: dict[str, float] | None = None) -> dict[str, Column]:
    """Column expressions (number, text, vector) after the definition's
    transformation.  Null passes through every transformation but fill_na."""
    cfg = d.transformation or {}
    kind = cfg.get("type")
    none_i = F.lit(None).cast("array<int>")
    if kind is None:
        return {"number": number, "text": text, "vector": none_i}
    if kind not in TRANSFORM_TYPES:
        raise ValueError(f"unknown transformation {kind}")
    if kind == "normalize":
        lo, hi = float(cfg.get("min", 0)), float(cfg.get("max", 1))
        out = F.when(number.isNull(), None).otherwise((number - lo) / (hi - lo) if hi != lo else F.lit(0.0))
    elif kind == "standardize":
        mean, std = float(cfg.get("mean", 0)), float(cfg.get("std", 1))
        out = F.when(number.isNull(), None).otherwise((number - mean) / std if std != 0 else F.lit(0.0))
    elif kind == "log_transform":
        base = cfg.get("base")
        lg = F.log(number) if base is None else F.log(float(base), number)
        out = F.when(number > 0, lg).otherwise(number)
    elif kind == "clip":
        out = number
        if cfg.get("min") is not None:
            out = F.when(out.isNull(), None).otherwise(F.greatest(out, F.lit(float(cfg["min"]))))
        if cfg.get("max") is not None:
            out = F.when(out.isNull(), None).otherwise(F.least(out, F.lit(float(cfg["max"]))))
    elif kind == "fill_na":
        strategy = cfg.get("strategy", "constant")
        fill = float(cfg.get("fill_value", 0)) if strategy == "constant" else (fill_stats or {}).get(strategy)
        out = F.coalesce(number, F.lit(fill).cast("double"))
    elif kind == "one_hot_encode":
        cats = [str(c) for c in cfg.get("categories", [])]
        vec = F.array(*[F.when(text == c, F.lit(1)).otherwise(F.lit(0)) for c in cats])
        return {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string"), "vector": vec}
    elif kind == "binning":
        edges = [float(e) for e in cfg.get("bins", [])]
        labels = [str(x) for x in cfg.get("labels", [])]
        inner = edges[1:-1]
        idx = sum((F.when(number > e, F.lit(1)).otherwise(F.lit(0)) for e in inner), F.lit(0))
        lab = F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)
        return {"number": F.lit(None).cast("double"), "text": F.when(number.isNotNull(), lab), "vector": none_i}
    return {"number": out, "text": F.lit(None).cast("string"), "vector": none_i}


def fill_statistics(values: DataFrame, definitions: list[FeatureDefinition]) -> dict[str, dict[str, float]]:
    """Mean, median and mode (the smallest of several) over all stored numeric values of each fill_na feature."""
    from driftscope.operators.ranks import quantile_columns
    names = [d.name for d in definitions if (d.transformation or {}).get("type") == "fill_na"
             and (d.transformation or {}).get("strategy") in ("mean", "median", "mode")]
    if not names:
        return {}
    v = F.try_parse_json("value")
    kind = value_kind(v)
    nums = values.where(F.col("feature_name").isin(*names)).select(
        "feature_name", F.when(kind.isin("integer", "decimal"), F.try_variant_get(v, "$", "double")).alias("x"))
    means = nums.groupBy("feature_name").agg(F.avg("x").alias("mean"))
    counts = nums.where("x IS NOT NULL").groupBy("feature_name", "x").count()
    modes = counts.groupBy("feature_name").agg(F.max_by("x", F.struct("count", -F.col("x"))).alias("mode"))
    med = quantile_columns(nums, ["feature_name"], "x", {"median": 0.5})
    # One row per fill_na feature: bounded by the registry.
    rows = means.join(med, "feature_name", "left").join(modes, "feature_name", "left").collect()
    return {r["feature_name"]: {s: r[s] for s in ("mean", "median", "mode")} for r in rows}
