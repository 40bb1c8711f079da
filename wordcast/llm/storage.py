"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordcast.session import new_run_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, which cuts its lineage
    and survives lost executors."""
    spark = df.sparkSession
    path = new_run_root(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
