"""Sinks: tables with a manifest, keyed upserts, appends, upkeep and exports.

Plain Parquet has no MERGE, and a job must not overwrite files it is reading.
A table here is a folder of data files and a log of numbered commits.  Each
commit says which files it adds and which it takes out; files never change, and
a table is what its commits list.  So a job writes only the files whose rows
change, a job stopped before its commit changes nothing, and however many
appends a table has seen, it is read by one scan.  Paths may be any Hadoop file
system URI.  Two jobs that commit at once do not lose rows: the later one fails.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: Column of the folders that hold one commit's files.
BATCH = "_batch"
#: Every so many commits the whole list of files is written again.
FULL_LIST = 50
FILE_BYTES = 128 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class Manifest(NamedTuple):
    """A table after its last commit; ``files`` maps paths below data/ to bytes."""
    number: int
    schema: StructType
    partition_by: list[str]
    files: dict[str, int]


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the table's commits, oldest first."""
    fs, p, _ = _fs(spark, f"{table.rstrip('/')}/_log")
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())


def manifest(spark: SparkSession, table: str) -> Manifest | None:
    """What the table's commits list, or None for a new table."""
    numbers, later = committed_versions(spark, table), []
    for number in reversed(numbers):
        later.append(json.loads(read_text(spark, f"{table.rstrip('/')}/_log/{number:08d}.json")))
        if later[-1]["whole"]:
            break
    if not numbers:
        return None
    files: dict[str, int] = {}
    for entry in reversed(later):
        for path in entry["removed"]:
            del files[path]
        files |= entry["added"]
    return Manifest(numbers[-1], StructType.fromJson(later[0]["schema"]), later[0]["partition_by"], files)


def _commit(spark: SparkSession, table: str, old: Manifest | None, new: Manifest) -> DataFrame:
    """Make ``new`` the table, unless nothing changed; fails if another job was first."""
    before, table = old.files if old else {}, table.rstrip("/")
    added, removed = {k: v for k, v in new.files.items() if k not in before}, [k for k in before if k not in new.files]
    if old is None or added or removed or new.schema != old.schema:
        number = old.number + 1 if old else 1
        whole = number % FULL_LIST == 1
        draft, target = f"{table}/_log/draft-{uuid.uuid4().hex}", f"{table}/_log/{number:08d}.json"
        write_text(draft, json.dumps({"whole": whole, "schema": new.schema.jsonValue(), "partition_by": new.partition_by,
                                      "added": new.files if whole else added, "removed": [] if whole else removed}), spark)
        _, p, jvm = _fs(spark, target)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        # Without an option the rename refuses to replace a file.
        files.rename(jvm.org.apache.hadoop.fs.Path(draft), p, spark.sparkContext._gateway.new_array(
            jvm.org.apache.hadoop.fs.Options.Rename, 0))
    return read_versioned(spark, table)


def _read(spark: SparkSession, table: str, known: Manifest, files: Sequence[str]) -> DataFrame:
    """Rows of some of the table's files, with hidden column ``_metadata``."""
    data = f"{table.rstrip('/')}/data"
    if not files:
        return spark.createDataFrame([], known.schema)
    return spark.read.schema(known.schema).option("basePath", data).parquet(*[f"{data}/{path}" for path in files])


def read_versioned(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as last committed, or None for a new table."""
    known = manifest(spark, table)
    return None if known is None else _read(spark, table, known, list(known.files)).select(*known.schema.names)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns by which the table's folders are divided."""
    known = manifest(spark, table)
    return known.partition_by if known else []


def _write_files(rows: DataFrame, table: str, partition_by: Sequence[str]) -> dict[str, int]:
    """Write rows as new files below data/ and list them; no commit yet."""
    spark, data, batch = rows.sparkSession, f"{table.rstrip('/')}/data", f"{BATCH}={uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{data}/{batch}")
    fs, p, _ = _fs(spark, f"{data}/{batch}")
    found, listed = {}, fs.listFiles(p, True)
    while listed.hasNext():
        status = listed.next()
        if status.getPath().getName().startswith("part-"):
            found[batch + status.getPath().toString().split(batch, 1)[1]] = status.getLen()
    return found


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows of the table; returns the table."""
    old = manifest(df.sparkSession, table)
    files = _write_files(df, table, partition_by)
    return _commit(df.sparkSession, table, old, Manifest(0, df.schema, list(partition_by), files))


def _exchanged(spark: SparkSession, table: str, known: Manifest, touched: Sequence[str], rows: DataFrame) -> Manifest:
    """``known`` with new files for ``rows`` in place of the files ``touched``."""
    gone = set(touched)
    files = {k: v for k, v in known.files.items() if k not in gone}
    return known._replace(schema=rows.schema, files=files | _write_files(rows, table, known.partition_by))


def _files_with(rows: DataFrame, known: Manifest) -> list[str]:
    """The table's files in which ``rows``, read with ``_metadata``, lie."""
    found = [r[0].split("/data/" + BATCH, 1)[1] for r in rows.select("_metadata.file_path").distinct().collect()]
    return [path if path in known.files else unquote(path) for path in (BATCH + rest for rest in found)]


def _comparable(column: Column, kind: DataType) -> Column:
    return F.to_json(column) if "map<" in kind.simpleString() else column


def with_updates(spark: SparkSession, table: str, known: Manifest, updates: DataFrame, keys: Sequence[str],
                 insert: bool = True) -> Manifest:
    """The table with ``updates``, as a manifest that is not committed yet."""
    current, types = _read(spark, table, known, list(known.files)), {f.name: f.dataType for f in known.schema}
    values = [c for c in updates.columns if c not in keys]
    new = updates.select(F.lit(True).alias("_hit"), *[
        (F.col(c).cast(types[c]) if c in types else F.col(c)).alias(f"_new_{c}") for c in updates.columns])

    def same(rows: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [rows[k].eqNullSafe(new[f"_new_{k}"]) for k in keys])

    added_columns, touched = [f for f in updates.schema if f.name not in types], list(known.files)
    if not added_columns and touched:
        changed = reduce(lambda a, b: a | b, [~_comparable(current[c], types[c]).eqNullSafe(_comparable(new[f"_new_{c}"], types[c]))
                                              for c in values], F.lit(False))
        touched = _files_with(current.join(new, same(current)).where(changed), known)
    inserts = new.join(current, same(current), "left_anti") if insert else new.limit(0)
    if not touched and (not insert or inserts.isEmpty()):
        return known
    part = _read(spark, table, known, touched).select(*known.schema.names)
    schema = StructType(known.schema.fields + added_columns)
    merged = part.join(new, same(part), "left").select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{f.name}")).otherwise(part[f.name]) if f.name in values and f.name in types
         else part[f.name] if f.name in types else F.col(f"_new_{f.name}")).alias(f.name) for f in schema])
    further = inserts.select(*[(F.col(f"_new_{f.name}") if f.name in updates.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                               for f in schema])
    return _exchanged(spark, table, known, touched, merged.union(further) if insert else merged)


def upsert(updates: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Update rows of ``table`` by ``keys`` and insert those it lacks.

    A matched row takes the columns that ``updates`` has and keeps all others;
    columns new to the table are added.  ``updates`` has one row for each key.
    Only files with a row that changes are written again, so the same updates
    a second time write nothing.  Returns the table.
    """
    spark, known = updates.sparkSession, manifest(updates.sparkSession, table)
    if known is None:
        return write_version(updates, table, partition_by)
    return _commit(spark, table, known, with_updates(spark, table, known, updates, keys))


def replace_rows(updates: DataFrame, table: str, keys: Sequence[str], known: Manifest | None) -> DataFrame:
    """Like ``upsert``, on the table as the caller has seen it in ``known``.

    Fails if the table has changed since.
    """
    spark = updates.sparkSession
    after = (with_updates(spark, table, known, updates, keys) if known else
             Manifest(0, updates.schema, [], _write_files(updates, table, ())))
    return _commit(spark, table, known, after)


def append_new(rows: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append rows whose key the table lacks; a rerun adds nothing.

    Only the new rows are written; of the table just its keys are read.
    """
    spark, known = rows.sparkSession, manifest(rows.sparkSession, table)
    if known is None:
        return write_version(rows, table, partition_by)
    fresh = rows.join(read_versioned(spark, table).select(*keys), list(keys), "left_anti").select(*rows.columns)
    schema = StructType(known.schema.fields + [f for f in rows.schema if f.name not in known.schema.names])
    files = known.files | _write_files(fresh, table, known.partition_by)
    return _commit(spark, table, known, known._replace(schema=schema, files=files))


def append_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append a stream's batch, once however often the stream replays it.

    Column ``batch`` keeps the number, so a table belongs to one checkpoint.
    Returns the rows of this batch as stored.
    """
    spark, known = rows.sparkSession, manifest(rows.sparkSession, table)
    stored, numbered = F.col("batch") == batch_id, rows.withColumn("batch", F.lit(batch_id).cast("long"))
    if known is None:
        return write_version(numbered, table, partition_by)
    if read_versioned(spark, table).where(stored).isEmpty():
        files = known.files | _write_files(numbered, table, known.partition_by)
        _commit(spark, table, known, known._replace(files=files))
    return read_versioned(spark, table).where(stored)


def without_rows(spark: SparkSession, table: str, known: Manifest, where: Column) -> Manifest:
    """The table without the rows that meet ``where``, not committed yet."""
    touched = _files_with(_read(spark, table, known, list(known.files)).where(where), known) if known.files else []
    if not touched:
        return known
    left = _read(spark, table, known, touched).select(*known.schema.names).where(~F.coalesce(where, F.lit(False)))
    return _exchanged(spark, table, known, touched, left)


def delete_rows(spark: SparkSession, table: str, where: Column) -> DataFrame:
    """Take the rows that meet ``where`` out of the table.

    Files without such a row stay as they are.  Returns the table.
    """
    known = manifest(spark, table)
    return _commit(spark, table, known, without_rows(spark, table, known, where))


def partition_of(path: str) -> str:
    """The folders, such as ``day=1``, that a file of the manifest lies in."""
    return path.split("/", 1)[1].rpartition("/")[0]


def with_merged_files(spark: SparkSession, table: str, known: Manifest, file_bytes: int = FILE_BYTES) -> Manifest:
    """The table with the small files of each partition joined, not committed yet."""
    parts: dict[str, list[str]] = {}
    for path in known.files:
        parts.setdefault(partition_of(path), []).append(path)
    needed = {part: max(1, math.ceil(sum(known.files[f] for f in files) / file_bytes)) for part, files in parts.items()}
    # Partitions that need equally many files are written together.
    for count in sorted({n for part, n in needed.items() if len(parts[part]) > n}):
        chosen = [part for part, n in needed.items() if n == count < len(parts[part])]
        files = [f for part in chosen for f in parts[part]]
        rows = _read(spark, table, known, files).select(*known.schema.names)
        keys = [c for c, t in rows.dtypes if "map<" not in t and "variant" not in t]
        share = F.pmod(F.xxhash64(*keys), F.lit(count)) if count > 1 else F.lit(0)
        known = _exchanged(spark, table, known, files, rows.repartition(len(chosen) * count, *known.partition_by, share))
    return known


def merge_files(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Join the small files of each partition into files of about ``file_bytes``.

    Partitions that already have no more files than they need stay as they are.
    Returns the table.
    """
    known = manifest(spark, table)
    return _commit(spark, table, known, with_merged_files(spark, table, known, file_bytes))


def maintain(spark: SparkSession, table: str, *steps: Callable[[Manifest], Manifest]) -> Manifest:
    """Apply ``steps`` one after another and commit their result once.

    A job stopped before the end leaves the table as it was.
    """
    known = manifest(spark, table)
    _commit(spark, table, known, reduce(lambda state, step: step(state), steps, known))
    return manifest(spark, table)


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON lines files for outside tools."""
    df.write.mode("overwrite").json(path)


def export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", "true").csv(path)


def retain(df: DataFrame, time_col: str, cutoff: F.Column) -> DataFrame:
    """Rows that are not older than ``cutoff`` (a null time is never old)."""
    return df.where(F.col(time_col).isNull() | (F.col(time_col) >= cutoff))


def write_text(path: str, text: str, spark: SparkSession | None = None) -> None:
    """Write a small text document (fitted parameters) to any Hadoop path."""
    spark = spark or SparkSession.getActiveSession()
    fs, p, jvm = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
