"""A next-word model by Kneser-Ney smoothing.

Trigrams count their occurrences, shorter n-grams the different words that they
follow: a word that is frequent only after one other says little about new contexts.
A discount taken from every count is shared out over all words by the model without
the context's first word, so every word gets a probability after every known context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import ranking as R
from wordcast.operators.joins import hot_key_join
from wordcast.plans import common
from wordcast.sources import tables


def discounts(counts: DataFrame) -> DataFrame:
    """``corpus, d``: n1 / (n1 + 2 * n2), where n1 and n2 n-grams count 1 and 2; 0 without any that counts 1."""
    n1, n2 = F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)
    return counts.groupBy("corpus").agg(F.when(n1 > 0, n1 / (n1 + 2 * n2)).otherwise(0.0).alias("d"))


def context_weights(counts: DataFrame, *context: str) -> DataFrame:
    """``corpus, *context, s, d, weight`` for n-grams with counts ``c``: the sum of a context's counts and
    the share that it leaves to the shorter context."""
    # One row for each corpus.
    sums = counts.groupBy("corpus", *context).agg(F.sum("c").alias("s"), F.count(F.lit(1)).alias("u"))
    return sums.join(F.broadcast(discounts(counts)), "corpus").select(
        "corpus", *context, "s", "d", (F.col("d") * F.col("u") / F.col("s")).alias("weight"))


def smoothed(counts: DataFrame, weights: DataFrame, context: list[str], lower: DataFrame, shorter: list[str]) -> DataFrame:
    """``counts`` with ``p``, the ``s``, ``d`` and ``weight`` of their context, and ``lower``, the probability of
    the ``shorter`` n-gram, which the table ``lower`` has as ``p``."""
    held = common.materialize(hot_key_join(counts, weights, ["corpus", *context]))
    lower = lower.select("corpus", *shorter, F.col("p").alias("lower"))
    return hot_key_join(held, lower, ["corpus", *shorter]).withColumn(
        "p", (F.col("c") - F.col("d")) / F.col("s") + F.col("weight") * F.col("lower"))


def fit_model(trigrams: DataFrame) -> tuple[dict[int, DataFrame], dict[int, DataFrame]]:
    """The n-grams with ``p`` and the contexts with ``weight``, both by their number of words, from
    ``corpus, w1, w2, w3, c``."""
    pairs = common.materialize(trigrams.groupBy("corpus", "w2", "w3").agg(F.count(F.lit(1)).alias("c")))
    words = common.materialize(pairs.groupBy("corpus", "w3").agg(F.count(F.lit(1)).alias("c")))
    total = words.groupBy("corpus").agg(F.sum("c").alias("s"))
    words = words.join(F.broadcast(total), "corpus").select("corpus", "w3", (F.col("c") / F.col("s")).alias("p"))
    weights = {1: common.materialize(context_weights(pairs, "w2")), 2: common.materialize(context_weights(trigrams, "w1", "w2"))}
    pairs = common.materialize(smoothed(pairs, weights[1], ["w2"], words, ["w3"]).select("corpus", "w2", "w3", "p"))
    return {1: words, 2: pairs, 3: smoothed(trigrams, weights[2], ["w1", "w2"], pairs, ["w2", "w3"])}, weights


def trigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, w1, w2, w3, c`` of the enabled corpora, computed once."""
    counts = common.counts_of(tables.read_lines(spark, tables_dir), common.enabled_letters(spark, tables_dir))
    found = R.split_words(counts.where("r0 + r1 > 0").withColumn("p", F.col("r0") + F.col("r1")))
    return common.materialize(found.withColumnRenamed("p", "c"))


def kneser_ney_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enabled corpus, the probability ``p`` of every known trigram, pair and word after its context, and the
    ``weight`` of every context: what a word unseen after it has of its probability after the shorter context."""
    ngrams, weights = fit_model(trigram_counts(spark, tables_dir))
    names = {1: ("w3",), 2: ("w2", "w3"), 3: ("w1", "w2", "w3")}
    probabilities = [ngrams[n].select("corpus", F.concat_ws(" ", *names[n]).alias("ngram"), "p") for n in names]
    contexts = [weights[n].select("corpus", F.concat_ws(" ", *names[3][2 - n:2]).alias("ngram"), "weight") for n in weights]
    short = (probabilities[0].unionByName(probabilities[1])
             .join(contexts[0].unionByName(contexts[1]), ["corpus", "ngram"], "full"))
    return short.unionByName(probabilities[2].withColumn("weight", F.lit(None).cast("double")))
