"""Stream readers of the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast import schemas
from wordcast.sources.stages import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``tables_dir`` as a file stream with its declared schema.

    A table stored as a folder streams its files as they arrive; a table
    stored as one file is picked from its folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_exists(spark, path) and _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def with_trigger(writer, trigger: dict | None):
    """Apply a trigger given as keyword arguments, e.g. ``{"processingTime":
    "1 minute"}`` for a continuously running query; by default the query
    processes everything available and stops."""
    return writer.trigger(**(trigger or {"availableNow": True}))
