"""Which predictions a delivery changed, so that serving caches are updated in place.

Within a context, N cancels: its words are ordered by the quotients t_sum / n_sum of their
counts (r0, r1).  So a context can change only if one of its trigrams was delivered,
or if a delivery elsewhere changed the statistics so that two of its pairs of counts
swapped places.  Pairs of small counts, which nearly all trigrams have, are few and are
compared with each other once; contexts with a delivered trigram, a pair that moved or
a larger count are ranked again, all others are left alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks, tables

# Pairs of counts up to this one are compared: 65,000 pairs a corpus at most.
SMALL_COUNT = 255
CONTEXT = ["corpus", "w1", "w2"]


def exact_order(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """``corpus, trigram, r0, r1, p``, where ``p`` orders the trigrams of a corpus like their exact probabilities."""
    pooled = E.pooled_counts(counts, stats, E.has_large_counts(stats))
    return pooled.select("corpus", "trigram", "r0", "r1", E.exact_quotient().alias("p"))


def exact_lists(counts: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    """``corpus, w1, w2, words``: each context's k best next words, without ties by rounding."""
    entries = R.split_words(exact_order(counts, stats))
    return R.prediction_lists(entries, k).select(*CONTEXT, "words")


def moved_pairs(pairs: DataFrame, old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``corpus, r0, r1``) that order otherwise against another one by the new
    statistics than by the old ones."""
    named = pairs.withColumn("trigram", F.concat_ws(" ", "r0", "r1"))
    old, new = (exact_order(named, stats).select("corpus", "r0", "r1", F.col("p").alias(name))
                for stats, name in ((old_stats, "old"), (new_stats, "new")))
    places = old.join(new, ["corpus", "r0", "r1"]).select(
        "corpus", "r0", "r1", *(F.dense_rank().over(Window.partitionBy("corpus").orderBy(c)).alias(c) for c in ("old", "new")))
    by_old, first, last = Window.partitionBy("corpus").orderBy("old"), Window.unboundedPreceding, Window.unboundedFollowing
    same = Window.partitionBy("corpus", "old")
    return (places.select("*", F.max("new").over(by_old.rangeBetween(first, -1)).alias("before"),
                          F.min("new").over(by_old.rangeBetween(1, last)).alias("after"),
                          F.min("new").over(same).alias("least"), F.max("new").over(same).alias("most"))
            .where("before >= new OR after <= new OR least < most").select("corpus", "r0", "r1"))


def changed_lists(counts: DataFrame, k: int = 5) -> DataFrame:
    """``corpus, w1, w2, words``: the new list of every context whose k best next words changed.

    ``counts`` has one row per trigram with its counts before the delivery (``b0, b1``) and after it
    (``a0, a1``).
    """
    counts = common.materialize(counts)

    def version(rows: DataFrame, letter: str) -> DataFrame:
        return rows.select("corpus", "trigram", F.col(f"{letter}0").alias("r0"), F.col(f"{letter}1").alias("r1"))

    old_stats, new_stats = (common.materialize(E.held_out_stats(E.unpivot_halves(version(counts, v)))) for v in "ba")
    delivered = (F.col("a0") != F.col("b0")) | (F.col("a1") != F.col("b1"))
    small = F.greatest("a0", "a1") <= SMALL_COUNT
    pairs = version(counts.where(~delivered & small & (F.col("a0") + F.col("a1") > 0)), "a").select("corpus", "r0", "r1").distinct()
    moved = moved_pairs(pairs, old_stats, new_stats).withColumnsRenamed({"r0": "a0", "r1": "a1"}).withColumn("moved", F.lit(True))
    words = F.split("trigram", " ")
    rows = counts.withColumns({"w1": words[0], "w2": words[1]})
    open_contexts = common.materialize(
        rows.join(F.broadcast(moved), ["corpus", "a0", "a1"], "left")
        .where(delivered | ~small | F.col("moved")).select(*CONTEXT).distinct())
    touched = common.materialize(rows.join(open_contexts, CONTEXT, "left_semi"))
    old = exact_lists(version(touched, "b"), old_stats, k).withColumnRenamed("words", "old_words")
    return (exact_lists(version(touched, "a"), new_stats, k).join(old, CONTEXT, "left")
            .where(F.col("old_words").isNull() | (F.col("old_words") != F.col("words"))).select(*CONTEXT, "words"))


def refresh_changed_contexts(spark: SparkSession, tables_dir: str, cutoff: datetime = common.DEFAULT_CUTOFF,
                             output_root: str | None = None) -> DataFrame:
    """The prediction lists that the lines loaded from ``cutoff`` on changed.

    The lists of the lines before it are stored first; then those of the changed contexts
    replace them, and no others are written.
    """
    root = output_root or new_run_root(spark, "changed-contexts")
    letters = common.enabled_letters(spark, tables_dir)
    lines = tables.read_lines(spark, tables_dir)
    stored = common.materialize(common.counts_of(lines.where(F.col("loaded_at") < F.lit(cutoff)), letters))
    stats = common.materialize(E.held_out_stats(E.unpivot_halves(stored)))
    sinks.upsert_rows(exact_lists(stored, stats), root, "prediction_lists")
    new = common.counts_of(lines.where(F.col("loaded_at") >= F.lit(cutoff)), letters)
    before = {f"b{h}": F.coalesce(f"s.r{h}", F.lit(0)) for h in (0, 1)}
    after = {f"a{h}": F.coalesce(f"s.r{h}", F.lit(0)) + F.coalesce(f"n.r{h}", F.lit(0)) for h in (0, 1)}
    counts = stored.alias("s").join(new.alias("n"), ["corpus", "trigram"], "full").select(
        "corpus", "trigram", *(c.cast("bigint").alias(name) for name, c in (before | after).items()))
    changed = common.materialize(changed_lists(counts))
    sinks.upsert_rows(changed, root, "prediction_lists")
    return changed


def read_prediction_lists(spark: SparkSession, output_root: str) -> DataFrame:
    """The stored lists, with all changes so far."""
    return sinks.read_upserted(spark, output_root, "prediction_lists", CONTEXT)
