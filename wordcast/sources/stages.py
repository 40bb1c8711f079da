"""Stage tables of a build, written under one output root.

Stage ``name`` lives in ``<root>/<name>``.  A stage counts as complete only
when Spark's job commit left its ``_SUCCESS`` marker, written after all
data files.  A folder without it is a partial write of a run that stopped;
it is never deleted or overwritten.  A retry writes a new attempt
``<root>/<name>.attempt-<k>`` instead, and readers take the newest
complete attempt, so the partial files are simply never read.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stage_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, using the Hadoop file system of the session."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder another name, which must be free."""
    p, fs = _fs(spark, path)
    if path_exists(spark, new_path) or not fs.rename(p, _fs(spark, new_path)[0]):
        raise FileExistsError(f"{path} can't be renamed to {new_path}")


def marker_time(spark: SparkSession, path: str) -> int:
    """When a file was written, in milliseconds."""
    p, fs = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def file_states(spark: SparkSession, path: str) -> str:
    """Number of the files under ``path``, and a checksum of their names, sizes
    and times of change."""
    p, fs = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return f"{len(found)} {hashlib.sha256(chr(10).join(sorted(found)).encode()).hexdigest()}"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def attempts(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """(attempt number, path) of every attempt of a stage, oldest first."""
    pattern = re.compile(rf"^{re.escape(name)}(?:\.attempt-(\d+))?$")
    found = []
    for child in child_names(spark, root):
        m = pattern.match(child)
        if m:
            found.append((int(m.group(1) or 1), stage_path(root, child)))
    return sorted(found)


def stage_location(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete attempt of a stage, if any."""
    for _, path in reversed(attempts(spark, root, name)):
        if path_exists(spark, path + "/_SUCCESS"):
            return path
    return None


def stage_complete(spark: SparkSession, root: str, name: str) -> bool:
    return stage_location(spark, root, name) is not None


def next_attempt(spark: SparkSession, root: str, name: str) -> str:
    """Path for a new attempt of a stage, past every attempt present."""
    found = attempts(spark, root, name)
    if not found:
        return stage_path(root, name)
    return stage_path(root, f"{name}.attempt-{found[-1][0] + 1}")


def write_stage(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = (),
                retry: bool = False) -> str:
    """Write a stage; refuses an existing path unless ``retry``, which writes
    a new attempt next to earlier ones.  Returns the path written."""
    path = next_attempt(df.sparkSession, root, name) if retry else stage_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The newest complete attempt of a stage, with its declared schema and
    column order."""
    path = stage_location(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"stage {name} under {root} is not complete")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def persist_stage(df: DataFrame, root: str, name: str, schema: StructType) -> DataFrame:
    """Write ``df`` as stage ``name`` (refusing an existing one) and read it back."""
    write_stage(df, root, name)
    return read_stage(df.sparkSession, root, name, schema)


def read_json_marker(spark: SparkSession, path: str) -> dict | None:
    """A small JSON document written by ``write_json_marker``, or None."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text) if text else None


def write_json_marker(spark: SparkSession, path: str, values: dict) -> None:
    """Write a one-line JSON document; refuses an existing path."""
    p, fs = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(json.dumps(values, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()
