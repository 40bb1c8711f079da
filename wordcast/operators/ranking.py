"""Knowledge base shaping: words, global order, top-k continuations.

The knowledge base is ``corpus, w1, w2, w3, p``.  Its global order is w1
and w2 ascending (UTF-16 code units), p descending, w3 ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import utf16_key
from wordcast.operators.joins import hot_key_join


def split_words(probs: DataFrame) -> DataFrame:
    """Split each trigram at its two single spaces into w1, w2 and w3."""
    t = F.col("trigram")
    return probs.select(
        "corpus",
        F.substring_index(t, " ", 1).alias("w1"),
        F.substring_index(F.substring_index(t, " ", 2), " ", -1).alias("w2"),
        F.substring_index(t, " ", -1).alias("w3"),
        "p")


def kb_order(with_corpus: bool = True) -> list[Column]:
    """Sort keys of the global knowledge base order."""
    keys = [utf16_key("w1").asc(), utf16_key("w2").asc(), F.col("p").desc(), utf16_key("w3").asc()]
    return ([F.col("corpus").asc()] if with_corpus else []) + keys


def top_next_words(kb: DataFrame, k: int = 5) -> DataFrame:
    """The k most probable continuations of every (corpus, w1, w2), ties by w3.

    Spark limits each context to k rows inside every map task before the
    shuffle (a partial window group limit), so a context holding a large
    share of the knowledge base moves at most k rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("corpus", "w1", "w2").orderBy(F.col("p").desc(), utf16_key("w3").asc())
    return (kb.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("corpus", "w1", "w2", F.col("rank").cast("int").alias("rank"), "w3", "p"))


def predict_next_words(kb: DataFrame, contexts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k continuations of the given (corpus, w1, w2) contexts.

    Contexts are matched exactly; unseen ones give no rows and repeated
    ones give their rows once.  The top-k runs first, so the join meets at
    most k rows per context.
    """
    wanted = contexts.select("corpus", "w1", "w2").where(
        F.col("w1").isNotNull() & F.col("w2").isNotNull()).distinct()
    return top_next_words(kb, k).join(wanted, ["corpus", "w1", "w2"], "left_semi")


def prediction_lists(kb: DataFrame, k: int = 5) -> DataFrame:
    """One row per context with its top-k words and probabilities in rank order."""
    top = top_next_words(kb, k)
    return (top.groupBy("corpus", "w1", "w2")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "w3", "p"))).alias("_top"))
            .select("corpus", "w1", "w2",
                    F.col("_top.w3").alias("words"), F.col("_top.p").alias("probs")))


def context_sums(kb: DataFrame) -> DataFrame:
    """Per context: number of continuations, summed and largest p."""
    return (kb.groupBy("corpus", "w1", "w2")
            .agg(F.count(F.lit(1)).cast("bigint").alias("continuations"),
                 F.sum("p").alias("p_sum"), F.max("p").alias("p_max")))


def normalize_context_probabilities(kb: DataFrame) -> DataFrame:
    """q = p / (sum of p in its context), null when that sum is 0.

    The context sums are aggregated partially and joined back with hot
    contexts served from a bounded broadcast, so no task holds a whole hot
    context.
    """
    sums = context_sums(kb).select("corpus", "w1", "w2", "p_sum")
    joined = hot_key_join(kb, sums, ["corpus", "w1", "w2"], "inner")
    return joined.select(
        "corpus", "w1", "w2", "w3", "p",
        F.when(F.col("p_sum") > 0, F.col("p") / F.col("p_sum")).alias("q"))
