"""Versioned tables: what is kept, what is written, and what a stopped job leaves."""

from glob import glob

import pytest
from pyspark.sql import functions as F

from driftscope.operators.telemetry import trailing_window_agg
from driftscope.sources import sinks


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.createDataFrame([(1, "x", None, "d1"), (2, "y", 5.0, "d2")], "id long, body string, actual double, day string")
    sinks.append_new(rows, path, ["id"], ["day"])
    return path


def test_upsert_keeps_columns_it_does_not_carry(spark, table):
    updates = spark.createDataFrame([(1, 9.0), (3, 4.0)], "id long, actual double")
    for _ in range(2):
        rows = sinks.upsert(updates, table, ["id"])
        assert {tuple(r[c] for c in ("id", "body", "actual", "day")) for r in rows.collect()} == {
            (1, "x", 9.0, "d1"), (2, "y", 5.0, "d2"), (3, None, 4.0, None)}
    assert sinks.partition_columns(spark, table) == ["day"]


def test_append_writes_only_new_rows(spark, table):
    more = spark.createDataFrame([(2, "again", 1.0, "d2"), (3, "z", None, "d3")], "id long, body string, actual double, day string")
    assert {(r.id, r.body) for r in sinks.append_new(more, table, ["id"]).collect()} == {(1, "x"), (2, "y"), (3, "z")}
    assert sorted(spark.read.parquet(folder).count() for folder in glob(table + "/data/*")) == [1, 2]
    assert sinks.append_new(more, table, ["id"]).count() == 3


def test_unfinished_version_is_invisible(spark, table):
    known = sinks.manifest(spark, table)
    sinks.without_rows(spark, table, known, F.col("id") == 1)
    sinks.with_updates(spark, table, known, spark.createDataFrame([(2, "new")], "id long, body string"), ["id"])
    assert {r.body for r in sinks.read_versioned(spark, table).collect()} == {"x", "y"}
    assert sinks.write_version(spark.range(1), table).count() == 1
    assert sinks.committed_versions(spark, table) == [1, 2]


def test_changes_write_only_files_with_such_rows(spark, table):
    before = sinks.manifest(spark, table).files
    sinks.upsert(spark.createDataFrame([(1, 7.0)], "id long, actual double"), table, ["id"])
    after = sinks.manifest(spark, table).files
    assert {sinks.partition_of(f) for f in before.keys() - after.keys()} == {"day=d1"} == {
        sinks.partition_of(f) for f in after.keys() - before.keys()}
    sinks.upsert(spark.createDataFrame([(1, 7.0)], "id long, actual double"), table, ["id"])
    assert {r.id for r in sinks.delete_rows(spark, table, F.col("actual") == 5).collect()} == {1}
    assert set(sinks.manifest(spark, table).files) == {f for f in after if "day=d1" in f}
    assert sinks.committed_versions(spark, table) == [1, 2, 3]


def test_appends_and_odd_partitions_merge_into_one_file_each(spark, tmp_path):
    path, days = str(tmp_path / "t"), ["a b", "x:y%", None]
    for i in range(4):
        rows = spark.createDataFrame([(3 * i + k, day) for k, day in enumerate(days)], "id long, day string")
        sinks.append_new(rows, path, ["id"], ["day"])
    assert len(sinks.manifest(spark, path).files) == 12
    plan = sinks.read_versioned(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    sinks.upsert(spark.createDataFrame([(0, "a b")], "id long, day string"), path, ["id"])
    merged = sinks.merge_files(spark, path)
    assert len(sinks.manifest(spark, path).files) == 3
    assert {(r.id, r.day) for r in merged.collect()} == {(i, days[i % 3]) for i in range(12)}
    assert {r.id for r in sinks.delete_rows(spark, path, F.col("day") == "x:y%").collect()} == {i for i in range(12) if i % 3 != 1}


def test_a_long_log_is_read_from_its_last_whole_list(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_LIST", 3)
    for i in range(7):
        sinks.append_new(spark.range(i, i + 1), str(tmp_path / "t"), ["id"])
    assert sinks.read_versioned(spark, str(tmp_path / "t")).count() == 7


def test_a_second_commit_at_once_fails(spark, table):
    known = sinks.manifest(spark, table)
    sinks.delete_rows(spark, table, F.col("id") == 1)
    with pytest.raises(Exception, match="exist"):
        sinks._commit(spark, table, known, known._replace(files={}))
    assert sinks.read_versioned(spark, table).count() == 1


def test_window_longer_than_a_bucket_counts_all_points(spark):
    points = spark.range(13).select("id", F.lit("s").alias("k"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"), F.lit(1.0).alias("v"))
    rows = trailing_window_agg(points, ["k"], "ts", "v", 12 * 3600, "id").collect()
    assert {r.id: r["count"] for r in rows} == {i: i + 1 for i in range(13)}


def test_backfill_keeps_the_logged_inputs(spark, data_dir, tmp_path):
    from driftscope.plans.eval_jobs import backfill_ground_truth, ingest_prediction_log
    path, root = str(tmp_path / "predictions"), data_dir + "/sf0.001"
    ingest_prediction_log(spark, root, path)
    before = sinks.read_versioned(spark, path)
    backfill_ground_truth(spark, root, path)
    after = sinks.read_versioned(spark, path)
    same = [c for c in before.columns if c != "actual_value"]
    assert after.select(same).exceptAll(before.select(same)).count() == 0 and after.count() == before.count()
    assert after.where("actual_value IS NOT NULL").count() > before.where("actual_value IS NOT NULL").count()
