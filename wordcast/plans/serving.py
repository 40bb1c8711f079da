"""Serving and offline-quality jobs: predictions for logged requests.

Knowledge bases are those of every enabled corpus.  Each request is
answered with the ordered top-five continuations of its exact context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.text import utf16_key
from wordcast.operators import ranking as R
from wordcast.operators import requests as Q
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks, tables


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request_id: its first arrival, all columns unchanged."""
    return Q.dedupe_requests(tables.read_table(spark, tables_dir, "context_requests"))


def predict_next_words(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                       k: int = 5) -> DataFrame:
    """Top-k continuations of every context requested for ``corpus``."""
    requests = tables.read_table(spark, tables_dir, "context_requests").where(
        F.col("corpus") == F.lit(corpus))
    kb = common.corpus_kb(spark, tables_dir, corpus)
    return common.one_corpus(R.predict_next_words(kb, requests, k))


def answered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated requests with their ordered predictions."""
    # Both are read more than once by the skew-safe join.
    requests = common.materialize(dedupe_requests(spark, tables_dir))
    lists = common.materialize(R.prediction_lists(common.all_kbs(spark, tables_dir), 5))
    return Q.attach_predictions(requests, lists)


def predict_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered with the top five words of its exact context
    in its corpus (empty when unseen, a word is null or no corpus)."""
    return answered_requests(spark, tables_dir).select("request_id", "corpus", "predictions")


def prediction_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the share of requests whose typed word was predicted."""
    return Q.hit_rates(Q.scored_requests(answered_requests(spark, tables_dir)), "corpus")


def mean_reciprocal_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the mean of 1 / rank of the typed word (0 when absent)."""
    scored = Q.scored_requests(answered_requests(spark, tables_dir))
    score = F.when(F.col("hit_at") > 0, F.lit(1.0) / F.col("hit_at")).otherwise(F.lit(0.0))
    return scored.groupBy("corpus").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                        F.avg(score).alias("mrr"))


def daily_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rate per corpus and UTC day of request time."""
    scored = Q.with_day(Q.scored_requests(answered_requests(spark, tables_dir)))
    return Q.hit_rates(scored, "corpus", "day").select("corpus", "day", "requests", "hits", "hit_rate")


def unseen_context_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the share of requests that got no prediction."""
    answered = answered_requests(spark, tables_dir)
    return (answered.groupBy("corpus")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.count_if(F.size("predictions") == 0).cast("bigint").alias("unseen"))
            .withColumn("unseen_rate", F.col("unseen") / F.col("requests")))


def trending_contexts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested contexts per corpus and UTC day.

    Counts aggregate partially per (corpus, day, context); the per-day
    top-k keeps k rows per task before its shuffle.
    """
    requests = Q.with_day(dedupe_requests(spark, tables_dir)).where(
        F.col("w1").isNotNull() & F.col("w2").isNotNull())
    per = requests.groupBy("corpus", "day", "w1", "w2").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"))
    w = Window.partitionBy("corpus", "day").orderBy(F.desc("requests"), utf16_key("w1"), utf16_key("w2"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("corpus", "day", "rank", "w1", "w2", "requests"))


def late_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per corpus and day, those received over an hour late, and
    the largest delay in seconds."""
    r = Q.with_day(dedupe_requests(spark, tables_dir))
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return (r.groupBy("corpus", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.count_if(F.unix_micros("received_at") - F.unix_micros("requested_at")
                            > F.lit(3_600_000_000)).cast("bigint").alias("late"),
                 F.max(delay).cast("double").alias("max_delay_seconds")))


def compare_corpus_predictions(spark: SparkSession, tables_dir: str,
                               corpus_a: str = "eng-books", corpus_b: str = "eng-fiction") -> DataFrame:
    """Rank-1 continuations of the contexts both corpora know."""
    lines = tables.read_lines(spark, tables_dir)
    settings = tables.load_settings(spark, tables_dir)
    letters = {c: tables.letter_for(settings, c) for c in (corpus_a, corpus_b)}
    top = R.top_next_words(common.knowledge_base(lines, letters), 1)
    a = top.where(F.col("corpus") == corpus_a).select("w1", "w2", F.col("w3").alias("top_a"))
    b = top.where(F.col("corpus") == corpus_b).select("w1", "w2", F.col("w3").alias("top_b"))
    return a.join(b, ["w1", "w2"], "inner").withColumn("same", F.col("top_a") == F.col("top_b"))


def publish_prediction_table(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                             version: int | None = None) -> DataFrame:
    """Publish one lookup row per known context with its five best words and
    probabilities, as a new complete version of the served table; the next one
    unless ``version`` is given."""
    root = output_root or new_run_root(spark, "published")
    lists = R.prediction_lists(common.all_kbs(spark, tables_dir), 5)
    sinks.publish_table(lists, root, "predictions", version or sinks.next_version(spark, root, "predictions"))
    return sinks.read_published(spark, root, "predictions", schemas.PREDICTION_LISTS)


def session_context_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and typing session: requests, distinct exact contexts
    asked (both words present) and the share of requests that repeat a
    context asked before in the session, to size client-side caches of
    predictions.

    Distinct contexts are counted by Spark's distinct aggregation, which
    shuffles (session, context) pairs first, so a session holding a large
    share of all requests is spread over many tasks.
    """
    requests = dedupe_requests(spark, tables_dir)
    has_context = F.col("w1").isNotNull() & F.col("w2").isNotNull()
    per = (requests.groupBy("corpus", "session_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                F.count_if(has_context).cast("bigint").alias("with_context"),
                F.count_distinct(F.when(has_context, F.struct("w1", "w2"))).cast("bigint").alias("contexts")))
    return per.select("corpus", "session_id", "requests", "contexts",
                      F.when(F.col("with_context") > 0,
                             (F.col("with_context") - F.col("contexts")) / F.col("with_context"))
                      .alias("repeat_share"))
