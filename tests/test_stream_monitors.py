import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

DAY = dt.datetime(2026, 3, 1)
MODELS = "model_id long, task string, status string, feature_names array<string>"


def prediction(i, value, time, inline=None, body='{"age": 1}', latency=10.0):
    return (i, f"r{i}", 1, None, time, time, body, str(value), '{"1": 0.%d}' % (9 if value else 1), inline, latency, None)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="monitors-")


def test_a_replayed_batch_is_stored_once(spark, work):
    from driftscope.sources import sinks
    rows = spark.range(3).withColumn("day", F.lit("a"))
    for batch in (0, 1, 1):
        sinks.append_batch(rows, f"{work}/rows", batch, ["day"])
    assert sinks.read_versioned(spark, f"{work}/rows").count() == 6
