"""Threshold alert rules over metric series: tick-grid evaluation, firing
episodes (gaps and islands) and alert lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftscope.operators.telemetry import MICROS, valid_value


def tick_aggregates(points: DataFrame, window_seconds: int, tick_seconds: int = 60) -> DataFrame:
    """Aggregates of each (metric_name, component) series at every tick t
    whose window [t - window, t] holds a valid point.

    Each point is copied to the at most window/tick + 1 ticks whose window
    contains it (a bucketed range join), then grouped per tick; ticks with
    an empty window produce no row.  Ticks lie between the floor of the
    series' first and last ts.
    """
    p = points.where(valid_value(F.col("value"))).select(
        "metric_name", "component", F.unix_micros("ts").alias("_t"), "value")
    span = p.groupBy("metric_name", "component").agg(
        (F.floor(F.min("_t") / (tick_seconds * MICROS)) * tick_seconds * MICROS).alias("_lo"),
        (F.floor(F.max("_t") / (tick_seconds * MICROS)) * tick_seconds * MICROS).alias("_hi"))
    first = F.ceil(F.col("_t") / (tick_seconds * MICROS)) * tick_seconds * MICROS
    last = F.floor((F.col("_t") + window_seconds * MICROS) / (tick_seconds * MICROS)) * tick_seconds * MICROS
    ticks = p.select("metric_name", "component", "value",
                     F.explode(F.sequence(first, last, F.lit(tick_seconds * MICROS))).alias("_tick"))
    agg = ticks.groupBy("metric_name", "component", "_tick").agg(
        F.avg("value").alias("avg"), F.sum("value").alias("sum"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.count(F.lit(1)).cast("double").alias("count"))
    agg = agg.join(span, ["metric_name", "component"]).where(
        F.col("_tick").between(F.col("_lo"), F.col("_hi")))
    return agg.drop("_lo", "_hi")


def _condition(value, condition, threshold):
    return (F.when(condition == "gt", value > threshold).when(condition == "lt", value < threshold)
            .when(condition == "eq", F.abs(value - threshold) < 1e-9)
            .when(condition == "ne", F.abs(value - threshold) >= 1e-9).otherwise(F.lit(False)))


def episodes(points: DataFrame, rules: DataFrame, tick_seconds: int = 60) -> DataFrame:
    """One row per firing run of each enabled rule and component.

    At each tick the rule's aggregation over its trailing window is
    compared with the threshold (gt, lt, eq and ne with tolerance 1e-9).  A
    run is a maximal sequence of evaluated ticks with the condition true;
    ticks with an empty window are not evaluated and neither break nor
    extend a run.  A run fires at its first tick at least
    ``duration_seconds`` after its start; ended_at is the first evaluated
    tick after the run.  The rules table is small and broadcast.
    """
    rules = rules.where(F.col("enabled"))
    windows = sorted(int(r[0]) for r in rules.select("window_seconds").distinct().collect())
    parts = []
    for ws in windows:
        metrics = rules.where(F.col("window_seconds") == ws).select("metric_name").distinct()
        t = tick_aggregates(points.join(metrics, "metric_name", "left_semi"), ws, tick_seconds)
        parts.append(t.withColumn("window_seconds", F.lit(ws)))
    ticks = parts[0]
    for p in parts[1:]:
        ticks = ticks.unionByName(p)
    r = rules.select("rule_id", F.col("name").alias("rule_name"), "metric_name", "condition", "threshold",
                     "duration_seconds", "severity", "aggregation", F.col("window_seconds").cast("int"))
    x = ticks.join(F.broadcast(r), ["metric_name", "window_seconds"])
    value = (F.when(F.col("aggregation") == "avg", F.col("avg")).when(F.col("aggregation") == "sum", F.col("sum"))
             .when(F.col("aggregation") == "min", F.col("min")).when(F.col("aggregation") == "max", F.col("max"))
             .when(F.col("aggregation") == "count", F.col("count")))
    x = x.select("rule_id", "rule_name", "component", "severity", "condition", "duration_seconds", "_tick",
                 value.alias("v"), _condition(value, F.col("condition"), F.col("threshold")).alias("_true"))
    # Ticks of one (rule, component): bounded by the series' time span in minutes.
    w = Window.partitionBy("rule_id", "component").orderBy("_tick")
    x = x.withColumn("_chg", F.when(F.lag("_true").over(w).isNull() | (F.lag("_true").over(w) != F.col("_true")),
                                    1).otherwise(0))
    x = x.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    x = x.withColumn("_next", F.lead("_tick").over(w)).where(F.col("_true"))
    x = x.withColumn("_start", F.min("_tick").over(Window.partitionBy("rule_id", "component", "_run")))
    runs = x.groupBy("rule_id", "rule_name", "component", "severity", "condition", "duration_seconds", "_run").agg(
        F.min("_tick").alias("_start"), F.max("v").alias("_max"), F.min("v").alias("_min"),
        F.max_by("_next", "_tick").alias("_after"),
        F.min(F.when(F.col("_tick") - F.col("_start") >= F.col("duration_seconds") * MICROS, F.col("_tick")))
        .alias("_fire"))
    runs = runs.where(F.col("_fire").isNotNull())
    to_ts = lambda c: F.timestamp_micros(c.cast("long"))
    return runs.select(
        "rule_id", "rule_name", "component", "severity", to_ts(F.col("_start")).alias("started_at"),
        to_ts(F.col("_fire")).alias("fired_at"), to_ts(F.col("_after")).alias("ended_at"),
        F.when(F.col("condition") == "lt", F.col("_min")).otherwise(F.col("_max")).alias("peak_value"))


def lifecycle(episodes_df: DataFrame, as_of) -> DataFrame:
    """Alerts as of a time: opened at fired_at, resolved at ended_at once
    that lies at or before ``as_of``."""
    e = episodes_df.where(F.col("fired_at") <= as_of)
    resolved = F.when(F.col("ended_at") <= as_of, F.col("ended_at"))
    e = e.withColumn("resolved_at", resolved)
    return e.select("rule_id", "component", "severity", F.col("fired_at").alias("opened_at"), "resolved_at",
                    F.when(F.col("resolved_at").isNull(), F.lit("open")).otherwise(F.lit("resolved")).alias("status"),
                    (F.unix_seconds(F.coalesce("resolved_at", as_of)) - F.unix_seconds("fired_at")).cast("long")
                    .alias("open_seconds"))


ALERT_KEY = ("rule_id", "component", "opened_at")


def meet_alerts(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Each action that takes effect, with the ``opened_at`` of its alert.

    An acknowledgement or resolution meets the alert of its rule and component
    that is open at ``acted_at``; after a resolution nothing more does.
    """
    spans = alerts.select(*ALERT_KEY, F.col("resolved_at").alias("_end"))
    met = actions.where(F.col("action").isin("acknowledge", "resolve")).join(spans, ["rule_id", "component"]).where(
        (F.col("opened_at") <= F.col("acted_at")) & (F.col("_end").isNull() | (F.col("acted_at") < F.col("_end"))))
    order = F.struct("acted_at", "action_id")
    # The actions of people on one alert are few.
    first = F.min(F.when(F.col("action") == "resolve", order)).over(Window.partitionBy(*ALERT_KEY))
    return met.withColumn("_first", first).where(F.col("_first").isNull() | (order <= F.col("_first"))).drop("_end", "_first")


def apply_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Alerts with the latest acknowledgement and any manual resolution."""
    met = meet_alerts(alerts, actions)
    latest = F.max_by(F.struct("acted_at", "acted_by"), F.when(F.col("action") == "acknowledge", F.struct("acted_at", "action_id")))
    done = met.groupBy(*ALERT_KEY).agg(latest.alias("_ack"), F.max(
        F.when(F.col("action") == "resolve", F.col("acted_at"))).alias("_done"))
    out = alerts.drop("status").join(done, list(ALERT_KEY), "left").withColumns({
        "acknowledged_at": F.col("_ack.acted_at"), "acknowledged_by": F.col("_ack.acted_by"),
        "resolved_at": F.coalesce("_done", "resolved_at"), "resolved_manually": F.col("_done").isNotNull()})
    status = (F.when(F.col("resolved_at").isNotNull(), "resolved").when(F.col("acknowledged_at").isNotNull(), "acknowledged")
              .otherwise("open"))
    return out.withColumn("status", status).drop("_ack", "_done")


def health_episodes(points: DataFrame, silent_seconds: int = 300, limit: float = 90.0) -> DataFrame:
    """(component, opened_at, status, resolved_at) of unhealthy or silent hosts.

    A host's status is taken at every whole minute from its first point to the
    last minute of the table: no_data if nothing came for ``silent_seconds``,
    warning if the latest CPU or memory use is above ``limit``.  Minutes with
    the same status form one episode; it has no end if it lasts to the end.
    """
    minute = 60 * MICROS
    t = F.unix_micros("ts")
    end = points.agg(F.max(F.floor(t / minute) * minute)).first()[0] or 0
    latest = {c: F.max_by(F.when(F.col("metric_name") == m, F.col("value")), F.when(F.col("metric_name") == m, F.struct("ts", "point_id")))
              for c, m in (("_cpu", "cpu_usage_percent"), ("_memory", "memory_usage_percent"))}
    x = points.where(valid_value(F.col("value"))).groupBy("component", (F.ceil(t / minute) * minute).alias("_from")).agg(
        F.max(t).alias("_seen"), *[v.alias(c) for c, v in latest.items()]).where(F.col("_from") <= end)
    # One row for each minute with points: a host's rows are bounded by its time span.
    w = Window.partitionBy("component").orderBy("_from")
    x = x.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in latest})
    x = x.withColumn("_to", F.coalesce(F.lead("_from").over(w), F.lit(end + minute)))
    silent = F.least(F.col("_to"), F.floor((F.col("_seen") + silent_seconds * MICROS) / minute) * minute + minute)
    busy = F.coalesce(F.greatest("_cpu", "_memory") > limit, F.lit(False))
    parts = F.array(F.struct(F.col("_from").alias("a"), silent.alias("b"), F.when(busy, "warning").otherwise("healthy").alias("status")),
                    F.struct(silent.alias("a"), F.col("_to").alias("b"), F.lit("no_data").alias("status")))
    x = x.select("component", F.inline(F.filter(parts, lambda p: p["a"] < p["b"])))
    w = Window.partitionBy("component").orderBy("a")
    x = x.withColumn("_new", (~F.col("status").eqNullSafe(F.lag("status").over(w))).cast("int"))
    x = x.withColumn("_run", F.sum("_new").over(w)).where("status <> 'healthy'")
    runs = x.groupBy("component", "_run", "status").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    return runs.select("component", F.timestamp_micros("a").alias("opened_at"), "status",
                       F.when(F.col("b") <= end, F.timestamp_micros("b")).alias("resolved_at"))
