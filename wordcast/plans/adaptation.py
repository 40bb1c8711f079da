"""Predictions that adapt to the users: the knowledge base blended with what they really typed.

A word's score after a context is ``(1 - l) * q + l * u``: its probability by the knowledge base,
and its share of the words typed there. Each corpus's ``l`` is the one by which the words typed
before a date best predict those typed after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.lines import is_word_for_corpus
from wordcast.functions.text import utf16_key
from wordcast.operators import ranking as R
from wordcast.operators.joins import hot_key_join
from wordcast.plans import common, serving

CONTEXT = ["corpus", "w1", "w2"]
# The weights tried are 0, 1 / STEPS, 2 / STEPS, ..., 1.
STEPS = 100


def typed_shares(typed: DataFrame) -> DataFrame:
    """``corpus, w1, w2, w3, n, u``: how often a word was typed after a context, and its share there.

    Words that only one session typed after the context may be private and are left out.
    """
    words = common.materialize(
        typed.groupBy(*CONTEXT, "w3").agg(F.count(F.lit(1)).alias("n"), F.min("session_id").alias("a"), F.max("session_id").alias("b"))
        .where("a < b").drop("a", "b"))
    totals = words.groupBy(*CONTEXT).agg(F.sum("n").alias("total"))
    return hot_key_join(words, totals, CONTEXT).select(*CONTEXT, "w3", "n", (F.col("n") / F.col("total")).alias("u"))


def candidates(entries: DataFrame, shares: DataFrame) -> DataFrame:
    """``corpus, w1, w2, w3, q, n, u`` of all words known or typed after a context."""
    return entries.join(shares, [*CONTEXT, "w3"], "full").select(
        *CONTEXT, "w3", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("q", "n", "u")))


def score(step: Column) -> Column:
    weight = step / STEPS
    return (1 - weight) * F.col("q") + weight * F.col("u")


def _first(rows: DataFrame, k: int, keys: list[str], *order: Column) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*CONTEXT, *keys).orderBy(*order, utf16_key("w3")))
    return rows.withColumn("place", place).where(F.col("place") <= k).drop("place")


def best_steps(entries: DataFrame, earlier: DataFrame, later: DataFrame, k: int = 5) -> DataFrame:
    """``corpus, step``: the weight, times ``STEPS``, whose k best words by ``earlier`` hold most of the words typed
    ``later``; the least of equally good ones.

    Of the words typed equally often after a context, only k can be among the best by any weight below 1, and k
    by the weight 1, so few of a context's words are ranked by every weight.
    """
    asked = common.materialize(later.groupBy(*CONTEXT, "w3").agg(F.count(F.lit(1)).alias("asked")))
    contexts = asked.select(*CONTEXT).distinct()
    words = common.materialize(candidates(entries, typed_shares(earlier)).join(contexts, CONTEXT, "left_semi"))
    few = _first(words, k, ["n"], F.desc("q")).union(_first(words, k, ["n"])).distinct()
    # Without typed words, all weights below 1 give the same order.
    adapted = F.max("n").over(Window.partitionBy(*CONTEXT)) > 0
    each = F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda i: F.struct(i.alias("step"), i.alias("last")))
    two = F.array(*(F.struct(F.lit(a).alias("step"), F.lit(b).alias("last")) for a, b in ((0, STEPS - 1), (STEPS, STEPS))))
    tried = few.withColumn("steps", F.when(adapted, each).otherwise(two)).select("*", F.inline("steps")).drop("steps")
    shown = _first(tried, k, ["step"], F.desc(score(F.col("step"))))
    hits = (shown.join(asked, [*CONTEXT, "w3"]).groupBy("corpus", "step", "last").agg(F.sum("asked").alias("hits"))
            .select("corpus", F.explode(F.sequence("step", "last")).alias("step"), "hits")
            .groupBy("corpus", "step").agg(F.sum("hits").alias("hits")))
    return hits.groupBy("corpus").agg(F.max_by("step", F.struct("hits", -F.col("step"))).alias("step"))


def learn_from_typed_words(spark: SparkSession, tables_dir: str, cutoff: datetime = common.DEFAULT_CUTOFF) -> DataFrame:
    """The five best next words of every context by the knowledge base and the words typed, and the ``weight``
    that these have in its corpus.

    The weight is chosen by how well the words typed before ``cutoff`` predict the later ones; the lists use all.
    """
    letters = common.enabled_letters(spark, tables_dir)
    typed = serving.dedupe_requests(spark, tables_dir).withColumnRenamed("next_word", "w3")
    for word in ("w1", "w2", "w3"):
        typed = typed.where(is_word_for_corpus(letters, word))
    typed = common.materialize(typed.select(*CONTEXT, "w3", "session_id", "received_at"))
    known = R.normalize_context_probabilities(common.materialize(common.all_kbs(spark, tables_dir)))
    entries = common.materialize(known.select(*CONTEXT, "w3", F.coalesce("q", F.lit(0.0)).alias("q")))
    early = F.col("received_at") < F.lit(cutoff)
    steps = common.materialize(best_steps(entries, typed.where(early), typed.where(~early)))
    # One row for each corpus.
    scored = candidates(entries, typed_shares(typed)).join(F.broadcast(steps), "corpus", "left").withColumn(
        "step", F.coalesce("step", F.lit(0)))
    weights = F.broadcast(steps.select("corpus", (F.col("step") / STEPS).alias("weight")))
    lists = R.prediction_lists(scored.withColumn("p", score(F.col("step"))), 5)
    return lists.join(weights, "corpus", "left").select(*CONTEXT, "words", F.coalesce("weight", F.lit(0.0)).alias("weight"))
