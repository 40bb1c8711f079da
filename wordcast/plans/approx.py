"""Approximate summaries for quick looks at very large corpora.

All use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles), which aggregate partially in every
task, so no step ever holds a corpus whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.plans import common
from wordcast.sources import tables

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_trigrams(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct valid trigrams per enabled corpus (HLL++, relative
    standard deviation ``rsd``)."""
    lines = tables.read_lines(spark, tables_dir)
    valid = common.assigned_rows(lines, common.enabled_letters(spark, tables_dir))
    return valid.groupBy("corpus").agg(
        F.approx_count_distinct("trigram", rsd).cast("bigint").alias("distinct_trigrams"))


def approx_heavy_contexts(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                          share: float = 0.01) -> DataFrame:
    """Contexts carrying at least ``share`` of the corpus's occurrences.

    Occurrences are summed per context with partial aggregation, so each
    context is one row per task whatever its weight; N is a one-row
    aggregate, and the threshold keeps every context at or above ``share``
    (the sums are exact, so nothing below it passes).
    """
    lines = tables.select_corpus(tables.read_lines(spark, tables_dir), corpus)
    valid = common.assigned_rows(lines, common.corpus_letters(spark, tables_dir, corpus))
    t = F.col("trigram")
    per = valid.groupBy(F.substring_index(t, " ", 1).alias("w1"),
                        F.substring_index(F.substring_index(t, " ", 2), " ", -1).alias("w2")) \
        .agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
    per = common.materialize(per)
    total = per.agg(F.sum("occurrences").alias("_n"))
    return (per.crossJoin(F.broadcast(total))
            .where(F.col("occurrences") >= F.lit(share) * F.col("_n"))
            .select("w1", "w2", "occurrences"))


def approx_count_quantiles(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                           accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of whole-corpus trigram totals r0 + r1.

    ``percentile_approx`` with accuracy A has rank error at most M / A.
    """
    counts = common.corpus_counts(spark, tables_dir, corpus)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    row = counts.agg(F.percentile_approx((F.col("r0") + F.col("r1")), qs, accuracy).alias("v"))
    return (row.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("bigint").alias("value")))


def sampled_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                           fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Knowledge base estimated from a Bernoulli sample of records.

    The sample is taken per record before parsing, so halves, statistics
    and N are all those of the sample; probabilities estimate the full
    build's at a fraction of its cost.  Sampling is the purpose here.
    """
    lines = tables.select_corpus(tables.read_lines(spark, tables_dir), corpus)
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    kb = common.knowledge_base(sample, common.corpus_letters(spark, tables_dir, corpus))
    return common.one_corpus(kb)
