"""Hit rates with intervals that show what may be chance.

Requests of one typing session depend on each other, so sessions are drawn again, not requests.
Only sessions with different numbers of requests and hits need to be told apart: drawing
sessions with replacement draws how many there are of each such kind.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import ranking as R
from wordcast.operators import requests as Q
from wordcast.plans import common, serving
from wordcast.sources import tables

DRAWS = 4000
INTERVALS = ("corpus string, requests bigint, hit_rate double, low double, high double, gain double, gain_low double, "
             "gain_high double")


def draw_intervals(kinds: pd.DataFrame) -> pd.DataFrame:
    """One corpus's row of ``INTERVALS`` from its kinds of sessions: ``corpus, requests, hits, gained, sessions``."""
    values, sessions = kinds[["requests", "hits", "gained"]].to_numpy(np.float64), kinds["sessions"].to_numpy(np.int64)
    rng, totals = np.random.default_rng(0), np.empty((DRAWS, 3))
    step = max(1, 1_000_000 // len(kinds))
    for i in range(0, DRAWS, step):
        size = min(step, DRAWS - i)
        totals[i:i + size] = rng.multinomial(sessions.sum(), sessions / sessions.sum(), size) @ values
    bounds = np.quantile(totals[:, 1:] / totals[:, :1], [0.025, 0.975], axis=0)
    requests, hits, gained = sessions @ values
    return pd.DataFrame([(kinds["corpus"].iloc[0], int(requests), hits / requests, *bounds[:, 0], gained / requests, *bounds[:, 1])],
                        columns=[c.split()[0] for c in INTERVALS.split(", ")])


def hit_rate_intervals(spark: SparkSession, tables_dir: str, cutoff: datetime = common.DEFAULT_CUTOFF) -> DataFrame:
    """Per corpus, the hit rate of today's knowledge bases and its gain over those of the lines loaded before
    ``cutoff``, each with a 95% interval."""
    lines, letters = tables.read_lines(spark, tables_dir), common.enabled_letters(spark, tables_dir)
    requests = common.materialize(serving.dedupe_requests(spark, tables_dir).where("next_word IS NOT NULL"))
    scored = requests
    for name, rows in (("earlier", lines.where(F.col("loaded_at") < F.lit(cutoff))), ("now", lines)):
        lists = common.materialize(R.prediction_lists(common.knowledge_base(rows, letters), 5))
        answered = Q.attach_predictions(scored, lists)
        scored = common.materialize(Q.scored_requests(answered).withColumn(name, (F.col("hit_at") > 0).cast("int"))
                                    .drop("predictions", "hit_at"))
    sessions = scored.groupBy("corpus", "session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("now").alias("hits"), F.sum(F.col("now") - F.col("earlier")).alias("gained"))
    kinds = sessions.groupBy("corpus", "requests", "hits", "gained").agg(F.count(F.lit(1)).alias("sessions"))
    # As many rows as there are different sessions by these three small numbers.
    return kinds.groupBy("corpus").applyInPandas(draw_intervals, INTERVALS)
