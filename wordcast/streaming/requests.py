"""Streaming jobs over the request log.

``stream_predict_requests`` answers each request once: the first arrival
of every request lives in Spark's state store (a streaming aggregation in
update mode, checkpointed with the query), each batch appends the answers
of the requests it touched to a folder named by batch id (skipped when a
replayed batch finds it complete), and readers keep each request's answer
from its latest batch.  A batch costs work in proportion to its own size.

``stream_hourly_context_requests`` keeps exact distinct counts: the
(window, request) and (window, context) members are deduplicated in the
state store and counted per window in update mode, so late rows update
their window whenever they come and a batch costs work in proportion to
its size.

``stream_request_counts_with_watermark`` is Spark's windowed streaming
aggregation with a one-hour watermark in append mode: a window is emitted
once the watermark passes its end, and rows behind the watermark are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordcast import schemas
from wordcast.operators import ranking as R
from wordcast.operators import requests as Q
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import stages
from wordcast.streaming.batches import batch_done, compact, read_batches, read_latest, write_batch
from wordcast.streaming.sources import stream_table, with_trigger


# Batches between compacted snapshots of the per-batch logs.
COMPACT_EVERY = 20
ANSWER_ROWS = T.StructType(schemas.ANSWERS.fields + [T.StructField("batch_id", T.LongType())])
FIRSTS = schemas.CONTEXT_REQUESTS


def stream_predict_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers to every request, once per request_id, from fixed knowledge bases."""
    root = (output_root or new_run_root(spark, "stream-predict")).rstrip("/")
    start_predict_stream(spark, tables_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_answers(spark, root)


def start_predict_stream(spark: SparkSession, tables_dir: str, root: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream answering requests into ``<root>/answers``.

    Each request's first arrival is kept in Spark's state store by a
    streaming aggregation (``min`` over the arrival fields, update mode),
    checkpointed with the query, so a batch costs work in proportion to
    the batch, not to the history.  Every batch appends the answers of the
    requests it touched, tagged with the batch id; ``read_answers`` keeps
    each request's answer from its latest batch, whose first arrival is the
    minimum over all rows seen.  The knowledge bases' top-five lists are
    stored once under ``root``.
    """
    if not stages.stage_complete(spark, root, "prediction_lists"):
        stages.write_stage(R.prediction_lists(common.all_kbs(spark, tables_dir), 5), root,
                           "prediction_lists", retry=True)
    lists = stages.read_stage(spark, root, "prediction_lists", schemas.PREDICTION_LISTS)
    requests = stream_table(spark, tables_dir, "context_requests", max_files_per_trigger)
    firsts = Q.dedupe_requests(requests)

    def answer(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, root, "answers", batch_id):
            return
        # The batch's first arrivals are stored once and read back: the
        # skew-safe join reads them three times, and the state store is not
        # asked to replay the batch.
        write_batch(batch, root, "firsts", batch_id)
        touched = read_batches(spark, root, "firsts", FIRSTS, only=batch_id)
        answered = (Q.attach_predictions(touched, lists)
                    .select("request_id", "corpus", "predictions",
                            F.lit(batch_id).cast("bigint").alias("batch_id")))
        write_batch(answered, root, "answers", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, root, "answers", ANSWER_ROWS, ["request_id"], batch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(answer)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, trigger).start()


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """One answer per request: the one written by its latest batch."""
    return read_latest(spark, root, "answers", ANSWER_ROWS, ["request_id"]).drop("batch_id")


COUNT_ROWS = T.StructType([
    T.StructField("corpus", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("contexts", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def hourly_members(requests: DataFrame) -> DataFrame:
    """Distinct members of every (corpus, hour of request time): one per
    request_id (kind 'r') and one per context with both words (kind 'c')."""
    hour = F.window("requested_at", "1 hour").start
    member = F.explode(F.array(
        F.struct(F.lit("r").alias("kind"), F.col("request_id"),
                 F.lit(None).cast("string").alias("w1"), F.lit(None).cast("string").alias("w2")),
        F.when(F.col("w1").isNotNull() & F.col("w2").isNotNull(),
               F.struct(F.lit("c").alias("kind"), F.lit(None).cast("bigint").alias("request_id"),
                        F.col("w1"), F.col("w2")))))
    return (requests.select("corpus", hour.alias("window_start"), member.alias("m"))
            .where(F.col("m").isNotNull())
            .select("corpus", "window_start", "m.kind", "m.request_id", "m.w1", "m.w2")
            .dropDuplicates())


def stream_hourly_context_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct requests and contexts per corpus and UTC hour of request time."""
    root = (output_root or new_run_root(spark, "stream-hourly")).rstrip("/")
    start_hourly_stream(spark, tables_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return hourly_counts(spark, root)


def start_hourly_stream(spark: SparkSession, tables_dir: str, root: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream keeping hourly distinct counts under ``root``.

    Members are deduplicated in Spark's state store and counted per window
    in update mode, so late rows update their window whenever they come;
    each batch appends the new counts of the windows it touched, and
    ``hourly_counts`` keeps the latest count of every window.
    """
    requests = stream_table(spark, tables_dir, "context_requests", max_files_per_trigger)
    counts = (hourly_members(requests).groupBy("corpus", "window_start")
              .agg(F.count_if(F.col("kind") == "r").cast("bigint").alias("requests"),
                   F.count_if(F.col("kind") == "c").cast("bigint").alias("contexts")))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, "counts", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, root, "counts", COUNT_ROWS, ["corpus", "window_start"], batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(add)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, trigger).start()


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts: every window's row from the latest batch that touched it."""
    return read_latest(spark, root, "counts", COUNT_ROWS, ["corpus", "window_start"]).drop("batch_id")


def stream_request_counts_with_watermark(spark: SparkSession, tables_dir: str,
                                         output_root: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request counts behind a one-hour event-time watermark.

    Rows are stamped with their request time; a window closes (and is
    written) once the watermark, one hour behind the latest request time
    seen, passes its end.  Requests behind the watermark are dropped, so
    this undercounts late traffic by design.  A request that a client retries
    counts once.
    """
    root = (output_root or new_run_root(spark, "stream-watermark")).rstrip("/")
    start_watermark_stream(spark, tables_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return spark.read.schema(
        "corpus string, window_start timestamp, window_end timestamp, requests bigint"
    ).parquet(f"{root}/counts")


def start_watermark_stream(spark: SparkSession, tables_dir: str, root: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the watermarked hourly count stream writing closed windows to
    ``<root>/counts``."""
    requests = stream_table(spark, tables_dir, "context_requests", max_files_per_trigger)
    counts = (requests.withWatermark("requested_at", "1 hour")
              .dropDuplicatesWithinWatermark(["request_id"])
              .groupBy("corpus", F.window("requested_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
              .select("corpus", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "requests"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, trigger).start(f"{root}/counts")
