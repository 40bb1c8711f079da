"""Hit rate of the predictions that were live when each request arrived.

Every day of loads gives a version of all knowledge bases.  They aren't built one by
one: a trigram's counts change only on days when it was delivered, so it has one row
for each stretch of versions with equal counts.  Statistics follow from where these
stretches begin and end, and only contexts that were requested are ranked, for the versions
that were live then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.text import utc_day
from wordcast.operators import corpus as C
from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.operators import requests as Q
from wordcast.operators.joins import hot_key_join
from wordcast.plans import common, serving
from wordcast.sources import tables


def count_stretches(lines: DataFrame, letters: dict[str, str]) -> DataFrame:
    """``corpus, trigram, r0, r1, since, until``: a trigram's counts from one day of its loads
    until the next one; ``until`` is null for the last stretch."""
    parsed = C.split_corpus(C.parse_lines(lines, letters, keep=("corpus", "loaded_at")))
    daily = (parsed.groupBy("corpus", "trigram", utc_day("loaded_at").alias("since"))
             .agg(*(F.sum(F.when(F.col("half") == h, F.col("occurrences")).otherwise(0)).alias(f"d{h}") for h in (0, 1))))
    days = Window.partitionBy("corpus", "trigram").orderBy("since")
    return daily.select("corpus", "trigram", *(F.sum(f"d{h}").over(days).cast("bigint").alias(f"r{h}") for h in (0, 1)),
                        "since", F.lead("since").over(days).alias("until"))


def stats_of_versions(stretches: DataFrame, versions: Column) -> DataFrame:
    """Held-out statistics ``corpus, version, half, r, t_r, n_r`` of every version."""
    halves = (stretches.select("corpus", "since", "until", F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (half, r, r_other)"))
              .where("r > 0"))
    # A stretch adds its trigram to the statistics where it begins and takes it out where it ends.
    steps = halves.select("corpus", "half", "r", F.explode(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("n"), F.col("r_other").alias("t")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("r_other")).alias("t")))).alias("step"))
    daily = (steps.where("step.day IS NOT NULL").groupBy("corpus", "half", "r", "step.day")
             .agg(F.sum("step.n").alias("n"), F.sum("step.t").alias("t")))
    days = Window.partitionBy("corpus", "half", "r").orderBy("day")
    running = daily.select("corpus", "half", "r", "day", F.lead("day").over(days).alias("until"),
                           F.sum("n").over(days).alias("n_r"), F.sum("t").over(days).alias("t_r"))
    valid = F.filter(versions, lambda v: (v >= F.col("day")) & (F.col("until").isNull() | (v < F.col("until"))))
    return running.where("n_r > 0").select("corpus", F.explode(valid).alias("version"), "half", "r", "t_r", "n_r")


def score_versions(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """``counts`` (``corpus, version, r0, r1`` and other columns) with the probability ``p`` of each row
    by the statistics of its version."""
    keys = ["corpus", "version"]
    total = stats.groupBy(*keys).agg(F.sum(F.col("r") * F.col("n_r")).cast("bigint").alias("n"))
    # One row for each corpus and day of loads.
    scored = counts.join(F.broadcast(total), keys)
    for h in (0, 1):
        side = stats.where(F.col("half") == h).select(
            *keys, F.col("r").alias(f"r{h}"), F.col("t_r").alias(f"t{h}"), F.col("n_r").alias(f"n{h}"))
        # Most trigrams have the same few counts.
        scored = hot_key_join(common.materialize(scored), side, [*keys, f"r{h}"], "left")
    for c in "tn":
        scored = scored.withColumn(f"{c}_sum", F.coalesce(f"{c}0", F.lit(0)) + F.coalesce(f"{c}1", F.lit(0)))
    return scored.withColumn("p", E.probability("t_sum", "n", "n_sum"))


def hit_rate_by_live_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and version, named by the last day of its loads, the hit rate of the requests received
    while it was live, which is from the next midnight (UTC) until the next version's.  ``version`` is
    null for requests before the first one."""
    lines = tables.read_lines(spark, tables_dir)
    loaded = sorted(r.day for r in lines.select(utc_day("loaded_at").alias("day")).distinct().collect())
    versions = F.array(*map(F.lit, loaded)).cast("array<date>")
    live = F.array_max(F.filter(versions, lambda v: v < utc_day("received_at")))
    requests = common.materialize(serving.dedupe_requests(spark, tables_dir).where("next_word IS NOT NULL")
                                  .withColumn("version", live))
    stretches = common.materialize(count_stretches(lines, common.enabled_letters(spark, tables_dir)))
    stats = common.materialize(stats_of_versions(stretches, versions))
    wanted = requests.where("version IS NOT NULL").select("corpus", "w1", "w2", "version").distinct()
    words = F.split("trigram", " ")
    counts = (stretches.where("r0 + r1 > 0").select("corpus", words[0].alias("w1"), words[1].alias("w2"), words[2].alias("w3"),
                                                    "r0", "r1", "since", "until")
              .join(wanted, ["corpus", "w1", "w2"]).where("version >= since AND (until IS NULL OR version < until)"))
    # From here on, a version of a corpus is treated like a corpus of its own.
    name = F.concat(F.coalesce(F.col("version").cast("string"), F.lit("")), F.lit("|"), "corpus")
    lists = R.prediction_lists(score_versions(counts, stats).withColumn("corpus", name), 5)
    answered = Q.attach_predictions(requests.withColumn("corpus", name), common.materialize(lists))
    version = F.nullif(F.substring_index("corpus", "|", 1), F.lit("")).cast("date")
    return Q.hit_rates(Q.scored_requests(answered), "corpus").select(
        F.expr("substring(corpus, instr(corpus, '|') + 1)").alias("corpus"), version.alias("version"), "requests", "hits", "hit_rate")
