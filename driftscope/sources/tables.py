"""Readers for monitoring tables and generic file and database scans.

Every reader is lazy: filters and projections applied afterwards reach the
Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the raw scoring log (read without inference).
PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("prediction_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("prediction_probability", T.StringType()),
    T.StructField("actual_value", T.StringType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("drift_score", T.DoubleType()),
])

FEATURE_VALUES_SCHEMA = T.StructType([
    T.StructField("value_id", T.LongType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("version", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

SYSTEM_METRICS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()), T.StructField("request_id", T.StringType()),
    T.StructField("actual_value", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType())])

DECLARED_SCHEMAS = {
    "feedback": FEEDBACK_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "feature_values": FEATURE_VALUES_SCHEMA,
    "system_metrics": SYSTEM_METRICS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read one monitoring table stored as ``{root}/{name}.parquet``.

    With ``declared=True`` the table is read with its declared schema rather
    than the file footer's, so a drifting writer cannot change column types.
    """
    reader = spark.read
    if declared and name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def load_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options: str) -> DataFrame:
    """CSV scan with a header row; types are given or inferred."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def load_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON scan: a top-level array gives one row per element, an object one row."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_database(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int = 8,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or SQL query result over JDBC, split across tasks.

    With ``partition_column`` the read is split into ``num_partitions`` range
    queries on that numeric column, so no single task pulls the whole result.
    Bounds default to the column's min and max, fetched with one small query.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    source = table if table is not None else f"({query}) AS q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc").option("url", url)
                      .option("dbtable", f"(SELECT MIN({partition_column}) AS lo, "
                                         f"MAX({partition_column}) AS hi FROM {source}) AS b")
                      .options(**(properties or {})).load().collect()[0])
            lower_bound = int(bounds["LO"] if "LO" in bounds.asDict() else bounds["lo"] or 0)
            upper_bound = int(bounds["HI"] if "HI" in bounds.asDict() else bounds["hi"] or 0)
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound + 1))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
