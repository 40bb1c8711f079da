"""Per-batch outputs of ``foreachBatch`` writers, exactly once.

Batch ``b`` of a table is written to ``<root>/<table>/batch=<b>``.  A batch
that Spark replays after a restart finds its complete output and skips the
write; output a stopped run left partial is never read or removed, the
replay writes a new attempt beside it (see ``wordcast.sources.stages``).
Readers take the newest complete attempt of every batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordcast.sources import sinks, stages

_BATCH = re.compile(r"^batch=(\d+)$")


def _name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def batch_done(spark: SparkSession, root: str, table: str, batch_id: int) -> bool:
    return stages.stage_complete(spark, f"{root.rstrip('/')}/{table}", _name(batch_id))


def write_batch(df: DataFrame, root: str, table: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's output unless a complete attempt exists."""
    spark = df.sparkSession
    if batch_done(spark, root, table, batch_id):
        return
    stages.write_stage(df, f"{root.rstrip('/')}/{table}", _name(batch_id), partition_by, retry=True)


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType,
                 before: int | None = None, only: int | None = None,
                 after: int | None = None) -> DataFrame:
    """Rows of every complete batch (only batches before ``before``, after
    ``after``, or only batch ``only``, if given)."""
    base = f"{root.rstrip('/')}/{table}"
    ids = sorted({int(m.group(1)) for n in stages.child_names(spark, base)
                  if (m := _BATCH.match(n.split(".attempt-")[0]))})
    if before is not None:
        ids = [b for b in ids if b < before]
    if only is not None:
        ids = [b for b in ids if b == only]
    if after is not None:
        ids = [b for b in ids if b > after]
    paths = [p for p in (stages.stage_location(spark, base, _name(b)) for b in ids) if p]
    # Folder names are partition values; the batch attempt stays a string.
    full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).option("basePath", base).parquet(*paths)
    return rows.select(*schema.fieldNames())


def read_latest(spark: SparkSession, root: str, table: str, schema: T.StructType,
                keys: list[str]) -> DataFrame:
    """The latest row of every key of a per-batch log whose rows carry a
    ``batch_id``: the newest compacted snapshot plus the batches after it."""
    snapshot = sinks.latest_version(spark, root, f"{table}_snapshot")
    after = None if snapshot is None else sinks.version_of(snapshot)
    rows = read_batches(spark, root, table, schema, after=after)
    if snapshot is not None:
        rows = spark.read.schema(schema).parquet(snapshot).select(*schema.fieldNames()).unionByName(rows)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, table: str, schema: T.StructType, keys: list[str],
            batch_id: int) -> None:
    """Publish the latest rows up to ``batch_id`` as a snapshot, so readers
    skip every earlier batch; a replayed batch finds its snapshot and skips."""
    snapshot = sinks.latest_version(spark, root, f"{table}_snapshot")
    if snapshot is not None and sinks.version_of(snapshot) >= batch_id:
        return
    current = read_latest(spark, root, table, schema, keys).where(F.col("batch_id") <= batch_id)
    sinks.publish_table(current, root, f"{table}_snapshot", batch_id)
