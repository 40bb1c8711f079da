"""Adjusted counts: what each estimator believes a trigram seen r times
will be seen in a new sample of the same size.

Per corpus half h and count r > 0, from the held-out statistics:

* ``held_out``    t_r(h, r) / n_r(h, r): the other half's average count of
  the trigrams seen r times in half h;
* ``deleted``     (t_r(0, r) + t_r(1, r)) / (n_r(0, r) + n_r(1, r)): both
  directions pooled, the adjusted count behind the knowledge base's p
  (p = deleted / N for a trigram with equal counts r in both halves);
* ``good_turing`` (r + 1) * n_r(h, r + 1) / n_r(h, r): the Good-Turing
  estimate from half h alone, null when no trigram has count r + 1 there.

Comparing the columns shows where the two smoothing methods disagree,
which is the comparison the deleted-estimation method was proposed with.
Everything here works on the statistics table, which has fewer than
sqrt(2N) rows per half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import estimation as E
from wordcast.plans import common


def adjusted_counts(stats: DataFrame) -> DataFrame:
    """Adjusted counts per (corpus, half, r) from held-out statistics."""
    pooled = (stats.groupBy("corpus", "r")
              .agg((F.sum("t_r").cast("double") / F.sum("n_r").cast("double")).alias("deleted")))
    nxt = stats.select("corpus", "half", (F.col("r") - 1).alias("r"), F.col("n_r").alias("_n_next"))
    return (stats.join(pooled, ["corpus", "r"], "inner")
            .join(nxt, ["corpus", "half", "r"], "left")
            .select("corpus", "half", "r", "n_r", "t_r",
                    (F.col("t_r").cast("double") / F.col("n_r").cast("double")).alias("held_out"),
                    "deleted",
                    ((F.col("r") + 1).cast("double") * F.col("_n_next").cast("double")
                     / F.col("n_r").cast("double")).alias("good_turing")))


def adjusted_count_table(spark: SparkSession, tables_dir: str,
                         corpus: str = common.DEFAULT_CORPUS) -> DataFrame:
    """Held-out, deleted and Good-Turing adjusted counts of one corpus."""
    counts = common.corpus_counts(spark, tables_dir, corpus)
    return common.one_corpus(adjusted_counts(E.held_out_stats(E.unpivot_halves(counts))))
