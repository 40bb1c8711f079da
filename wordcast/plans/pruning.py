"""A smaller next-word model for clients with little memory.

A trigram that is dropped leaves its word to the model without the context's first word.
Its loss is how far that moves the context's probabilities, in relative entropy times the
context's occurrences; the trigrams with the greatest losses stay.

After a context, ``rest`` is what the shorter context gives to the words that no trigram of
the context has. Before anything is dropped they have ``weight * rest`` of its probability.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.joins import hot_key_join
from wordcast.plans import common, kneser_ney
from wordcast.session import new_run_root
from wordcast.sources import sinks

CONTEXT = ["corpus", "w1", "w2"]


def with_losses(trigrams: DataFrame, words: DataFrame) -> DataFrame:
    """``trigrams`` of the smoothed model with ``rest``, ``full`` (the context has every word) and ``loss``.

    ``words`` has the model's single words.
    """
    known = words.groupBy("corpus").agg(F.count(F.lit(1)).alias("known"))
    # One row for each corpus.
    contexts = (trigrams.groupBy(*CONTEXT).agg(F.sum("lower").alias("taken"), F.count(F.lit(1)).alias("n"))
                .join(F.broadcast(known), "corpus").withColumn("full", F.col("n") == F.col("known"))
                .select(*CONTEXT, "full", F.when(F.col("full"), 0.0).otherwise(F.greatest(1 - F.col("taken"), F.lit(0.0))).alias("rest")))
    p, lower, weight, rest = (F.col(c) for c in ("p", "lower", "weight", "rest"))
    # What the trigram has beyond its share by the shorter context. Both logarithms are close to 0 where
    # that is little, so they are taken of the differences from 1.
    extra, unseen = (F.col("c") - F.col("d")) / F.col("s"), weight * rest
    own = p * F.log1p(rest * extra / (lower * (unseen + p)))
    others = F.when(unseen > 0, unseen * F.log1p(extra / (weight * (rest + lower)))).otherwise(0.0)
    return hot_key_join(trigrams, contexts, CONTEXT).withColumn("loss", F.col("s") * (own - others))


def mark_kept(rows: DataFrame, share: float, root: str) -> DataFrame:
    """``rows`` with ``kept``: whether they are among the ``share`` of their corpus with the greatest loss.

    They are sorted by all tasks together and take their places from the sorted files under ``root``.
    """
    path = f"{root}/by-loss"
    rows.orderBy("corpus", F.desc("loss"), "w1", "w2", "w3").write.parquet(path)
    placed = sinks.read_with_positions(rows.sparkSession, path, rows.schema)
    corpora = placed.groupBy("corpus").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    last = F.col("first") + F.ceil(F.lit(Decimal(str(share))) * F.col("n"))
    return (placed.join(F.broadcast(corpora), "corpus").withColumn("kept", F.col("position") < last)
            .drop("position", "first", "n"))


def prune_knowledge_base(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Per enabled corpus, the ``share`` of its trigrams that the smoothed model would miss most.

    ``p`` is unchanged. ``weight`` is what every other word has, after the context, of its probability after
    the shorter one; null if the context still has every word.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    ngrams, _ = kneser_ney.fit_model(kneser_ney.trigram_counts(spark, tables_dir))
    rows = with_losses(common.materialize(ngrams[3]), ngrams[1]).select(
        *CONTEXT, "w3", "p", "weight", "lower", "rest", "full", "loss")
    rows = mark_kept(rows, share, new_run_root(spark, "pruning"))
    dropped = ~F.col("kept")
    # Sums over dropped trigrams only: subtracting the kept ones from 1 would lose digits.
    freed, room = (F.sum(F.when(dropped, F.col(c)).otherwise(0.0)) for c in ("p", "lower"))
    weight, rest = F.first("weight"), F.first("rest")
    contexts = rows.groupBy(*CONTEXT).agg(
        F.when(F.bool_or(dropped), (weight * rest + freed) / (rest + room))
        .when(~F.first("full"), weight).alias("weight"))
    kept = rows.where("kept").select(*CONTEXT, "w3", "p")
    return hot_key_join(kept, contexts, CONTEXT).select(*CONTEXT, "w3", "p", "weight")
