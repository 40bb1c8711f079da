"""Streaming jobs over delivered n-gram lines.

``stream_half_totals`` keeps per-half totals in Spark's state store and
appends each batch's updated totals under its batch id (a replayed batch
finds its output complete and skips it).  ``stream_knowledge_base``
additionally republishes every enabled corpus's knowledge base after each
batch as a new complete version.
``stream_quarantine_rejected_lines`` appends rejected rows through Spark's
exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordcast import schemas
from wordcast.plans import common
from wordcast.plans.audit import split_delivery
from wordcast.plans.incremental import half_totals, kb_from_totals
from wordcast.session import new_run_root
from wordcast.sources import sinks
from wordcast.streaming.batches import compact, read_latest, write_batch
from wordcast.streaming.sources import stream_table, with_trigger


TOTAL_ROWS = T.StructType(schemas.HALF_TOTALS.fields + [T.StructField("batch_id", T.LongType())])


TOTAL_KEYS = ["corpus", "trigram", "half"]
COMPACT_EVERY = 20


def start_totals_stream(spark: SparkSession, tables_dir: str, root: str, publish_kb: bool = False,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the lines stream that keeps the half totals under ``root``
    current (and, with ``publish_kb``, republishes the knowledge bases).

    The totals are a streaming aggregation kept in Spark's state store and
    emitted in update mode: each batch appends the new totals of the keys
    it touched, tagged with its batch id, so a batch costs work in
    proportion to its size; ``read_stream_totals`` keeps every key's
    latest total.  Every ``compact_every`` batches the current totals are
    published as a snapshot, so reads start from it.
    """
    letters = common.enabled_letters(spark, tables_dir)
    lines = stream_table(spark, tables_dir, "ngram_lines", max_files_per_trigger)
    totals = half_totals(lines, letters)

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, "totals", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, root, "totals", TOTAL_ROWS, TOTAL_KEYS, batch_id)
        if publish_kb:
            publish_stream_knowledge_bases(spark, root, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(add)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, trigger).start()


def read_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current half totals: every key's total from the latest batch that
    touched it."""
    return read_latest(spark, root, "totals", TOTAL_ROWS, TOTAL_KEYS).drop("batch_id")


def publish_stream_knowledge_bases(spark: SparkSession, root: str, batch_id: int) -> None:
    """Publish the knowledge bases of the totals up to batch ``batch_id``
    as version ``batch_id + 1``, unless that version is already published
    (a replayed batch)."""
    published = sinks.latest_version(spark, root, "knowledge_bases")
    if published is not None and sinks.version_of(published) > batch_id:
        return
    sinks.publish_table(kb_from_totals(read_stream_totals(spark, root)), root, "knowledge_bases",
                        batch_id + 1)


def stream_half_totals(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Half totals per (corpus, trigram, half) kept current from the line stream."""
    root = output_root or new_run_root(spark, "stream-totals")
    start_totals_stream(spark, tables_dir, root).awaitTermination()
    return read_stream_totals(spark, root)


def stream_knowledge_base(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Knowledge bases of every enabled corpus, refreshed after each batch."""
    root = output_root or new_run_root(spark, "stream-kb")
    start_totals_stream(spark, tables_dir, root, publish_kb=True).awaitTermination()
    if sinks.latest_version(spark, root, "knowledge_bases") is None:
        sinks.publish_table(spark.createDataFrame([], schemas.KNOWLEDGE_BASE), root, "knowledge_bases", 0)
    return sinks.read_published(spark, root, "knowledge_bases", schemas.KNOWLEDGE_BASE)


def start_quarantine_stream(spark: SparkSession, tables_dir: str, root: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start the stream appending rejected rows to ``<root>/quarantine``
    through Spark's exactly-once file sink."""
    lines = stream_table(spark, tables_dir, "ngram_lines")
    _, rejected = split_delivery(lines, common.all_letters(spark, tables_dir))
    writer = rejected.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
    return with_trigger(writer, trigger).start(f"{root}/quarantine")


def stream_quarantine_rejected_lines(spark: SparkSession, tables_dir: str,
                                     output_root: str | None = None) -> DataFrame:
    """Invalid delivered rows appended to a quarantine table, exactly once."""
    root = output_root or new_run_root(spark, "stream-quarantine")
    start_quarantine_stream(spark, tables_dir, root).awaitTermination()
    return spark.read.schema(schemas.QUARANTINE_ROWS).parquet(f"{root}/quarantine")
