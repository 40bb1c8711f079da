"""Reader of delivered Hadoop SequenceFiles of (LongWritable key, Text line).

Raw n-gram deliveries may come as SequenceFiles whose key decides the
corpus half.  Spark has no DataFrame source for them, so they are read
through the RDD API once and converted to Parquet; every later job reads
the Parquet copy.  Rows pass through Python only in this conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_sequence_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, line`` from SequenceFiles, keys kept unchanged."""
    pairs = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(pairs, RECORDS)


def convert_sequence_records(spark: SparkSession, path: str, out: str, corpus: str,
                             source_file: str | None = None) -> DataFrame:
    """Convert one corpus's SequenceFiles to ``ngram_lines`` Parquet under
    ``out`` (partitioned by corpus); refuses an existing output."""
    from pyspark.sql import functions as F
    rows = (read_sequence_records(spark, path)
            .withColumn("corpus", F.lit(corpus))
            .withColumn("source_file", F.lit(source_file or path))
            .withColumn("loaded_at", F.current_timestamp()))
    rows.write.mode("errorifexists").partitionBy("corpus").parquet(out)
    from wordcast import schemas
    return spark.read.schema(schemas.NGRAM_LINES).parquet(out)
