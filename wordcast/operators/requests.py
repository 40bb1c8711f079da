"""Operators over the log of next-word requests from typing clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import utc_day
from wordcast.operators.joins import hot_key_join

REQUEST_COLUMNS = ["request_id", "session_id", "corpus", "w1", "w2", "next_word",
                   "requested_at", "received_at"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its first arrival.

    The earliest received_at wins, then the earliest requested_at, then the
    smallest corpus, w1, w2, next_word (nulls first).  ``min`` over a struct
    compares field by field with nulls first, and aggregates partially
    before the shuffle, so retries collapse without sorting.
    """
    first = F.min(F.struct("received_at", "requested_at", "corpus", "w1", "w2", "next_word",
                           "session_id")).alias("_first")
    return (requests.groupBy("request_id").agg(first)
            .select("request_id", *[F.col(f"_first.{c}").alias(c) for c in REQUEST_COLUMNS[1:]]))


def attach_predictions(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Each request with the ordered words of its (corpus, w1, w2) context;
    an empty array when the context is unknown or a word is null.

    ``lists`` has one row per context.  Hot contexts (one may carry a large
    share of all requests) are joined from a bounded broadcast.
    """
    keyed = requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
    unkeyed = requests.where(F.col("w1").isNull() | F.col("w2").isNull())
    found = hot_key_join(keyed, lists.select("corpus", "w1", "w2", "words"),
                         ["corpus", "w1", "w2"], "left")
    empty = F.array().cast("array<string>")
    return (found.withColumn("predictions", F.coalesce(F.col("words"), empty)).drop("words")
            .unionByName(unkeyed.withColumn("predictions", empty)))


def scored_requests(answered: DataFrame) -> DataFrame:
    """Requests with a typed next word, with the 1-based position of that
    word among the predictions (0 when absent)."""
    return (answered.where(F.col("next_word").isNotNull())
            .withColumn("hit_at", F.array_position("predictions", F.col("next_word")).cast("int")))


def hit_rates(scored: DataFrame, *keys) -> DataFrame:
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.count_if(F.col("hit_at") > 0).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("requests")))


def with_day(df: DataFrame, ts: str = "requested_at") -> DataFrame:
    return df.withColumn("day", utc_day(ts))
