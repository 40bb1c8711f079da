"""How far to trust the context, the last word and plain word frequency.

A knowledge base gives unseen trigrams no probability.  Interpolation does:
the probability of w after a b is l3 f3 + l2 f2 + l1 f1, the shares of w after
a b, after b, and among all words.  The weights that fit held-out sentences best
are found by Newton steps; each step is one aggregation over the sentences'
different trigrams, and only its sums reach Spark's driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.joins import hot_key_join
from wordcast.operators.ranking import split_words
from wordcast.plans import common
from wordcast.plans.evaluation import sentence_trigrams
from wordcast.sources import tables

SHARES = ("f3", "f2", "f1")
# Least weight of each share, so that every scored trigram has a probability.
FLOOR = 1e-6


def continuation_shares(counts: DataFrame, trigrams: DataFrame) -> DataFrame:
    """``corpus, n, f3, f2, f1`` for the different ``trigrams`` whose last word
    the corpus holds; ``n`` is how often each occurs among them."""
    seen = common.materialize(split_words(counts.withColumn("p", F.col("r0") + F.col("r1")).where("p > 0"))
                              .withColumnRenamed("p", "c"))
    pairs = seen.groupBy("corpus", "w2", "w3").agg(F.sum("c").alias("c23"))
    contexts = seen.groupBy("corpus", "w1", "w2").agg(F.sum("c").alias("c12"))
    middle = seen.groupBy("corpus", "w2").agg(F.sum("c").alias("c2"))
    last = seen.groupBy("corpus", "w3").agg(F.sum("c").alias("c3"))
    total = seen.groupBy("corpus").agg(F.sum("c").alias("c0"))  # one row per configured corpus

    asked = common.materialize(trigrams.groupBy("corpus", "w1", "w2", "w3").agg(F.count(F.lit(1)).alias("n")))
    # Frequent words stand in a large share of all trigrams.
    known = common.materialize(hot_key_join(asked, last, ["corpus", "w3"]))
    known = hot_key_join(known, middle, ["corpus", "w2"], "left")
    joined = (known.join(pairs, ["corpus", "w2", "w3"], "left").join(contexts, ["corpus", "w1", "w2"], "left")
              .join(seen, ["corpus", "w1", "w2", "w3"], "left").join(F.broadcast(total), "corpus"))

    def share(part: str, whole: str):
        return F.coalesce(F.col(part) / F.col(whole), F.lit(0.0))

    return joined.select("corpus", "n", share("c", "c12").alias("f3"), share("c23", "c2").alias("f2"),
                         share("c3", "c0").alias("f1"))


def newton_target(weights: np.ndarray, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Where the quadratic model around ``weights`` is least among non-negative
    weights that sum to 1: the best of the optima on each set of positive ones."""
    linear = slope - curvature @ weights
    best, least = weights, np.inf
    for size in (1, 2, 3):
        for used in map(list, combinations(range(3), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = curvature[np.ix_(used, used)], 0
            x = np.zeros(3)
            x[used] = np.linalg.lstsq(system, np.append(-linear[used], 1), rcond=None)[0][:size]
            value = linear @ x + x @ curvature @ x / 2
            if x.min() >= 0 and abs(x.sum() - 1) < 1e-6 and value < least:
                best, least = x, value
    return FLOOR + (1 - 3 * FLOOR) * best


def fit_weights(shares: DataFrame, tolerance: float = 1e-4, max_steps: int = 100) -> list[tuple]:
    """(corpus, scored, l3, l2, l1, perplexity) for each corpus of ``shares``.

    The mean log-likelihood is concave, so no weights exceed that of the current
    ones by more than the log of the largest mean of share / probability; the
    search ends when that is at most ``tolerance``.
    """
    spark = shares.sparkSession
    start = np.full(3, 1 / 3)
    trial = {r.corpus: start for r in shares.select("corpus").distinct().collect()}
    best: dict[str, tuple] = {}
    for _ in range(max_steps):
        if not trial:
            break
        weights = spark.createDataFrame([(c, *map(float, w)) for c, w in trial.items()],
                                        "corpus string, l3 double, l2 double, l1 double")
        rows = shares.join(F.broadcast(weights), "corpus").withColumn("p", F.expr("l3 * f3 + l2 * f2 + l1 * f1"))
        sums = rows.groupBy("corpus").agg(
            F.sum("n").alias("scored"), F.sum(F.col("n") * F.log("p")).alias("log_p"),
            *(F.sum(F.col("n") * F.col(a) / F.col("p")).alias(a) for a in SHARES),
            *(F.sum(F.col("n") * F.col(a) * F.col(b) / F.col("p") / F.col("p")).alias(a + b) for a in SHARES for b in SHARES))
        for r in sums.collect():
            now, loss = trial[r.corpus], -r.log_p / r.scored
            if r.corpus in best and loss > best[r.corpus][0]:
                trial[r.corpus] = (now + best[r.corpus][1]) / 2
                continue
            gain = np.array([r[a] for a in SHARES]) / r.scored
            best[r.corpus] = loss, now, r.scored
            if np.log(gain.max()) <= tolerance:
                del trial[r.corpus]
                continue
            curvature = np.array([[r[a + b] for b in SHARES] for a in SHARES]) / r.scored
            trial[r.corpus] = newton_target(now, -gain, curvature)
    return [(corpus, n, *map(float, w), float(np.exp(loss))) for corpus, (loss, w, n) in best.items()]


def fit_interpolation_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enabled corpus, the weights that give its evaluation sentences the
    least perplexity, and that perplexity."""
    counts = common.counts_of(tables.read_lines(spark, tables_dir), common.enabled_letters(spark, tables_dir))
    trigrams = sentence_trigrams(tables.read_table(spark, tables_dir, "eval_sentences"))
    shares = common.materialize(continuation_shares(counts, trigrams))
    return spark.createDataFrame(fit_weights(shares),
                                 "corpus string, scored bigint, l3 double, l2 double, l1 double, perplexity double")
