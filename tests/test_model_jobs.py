"""Changed contexts, corrections, live versions, smoothing and intervals on small rows.

All lines, requests and words below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.operators import estimation as E
from wordcast.plans import changes, common, corrections, intervals, kneser_ney, serving
from wordcast.sources import tables

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
CUTOFF = START + timedelta(days=10)


def deliver(spark, folder, early, late=(), requests=()):
    """Tables with ``(trigram, occurrences, half)`` lines loaded before and after the cutoff."""
    rows = [(2 * i + 1 - half, f"{t}\t2000\t{n}\t1\t1", "eng-books", "f", day)
            for day, part in ((START, early), (CUTOFF, late)) for i, (t, n, half) in enumerate(part)]
    spark.createDataFrame(rows, schemas.TABLES["ngram_lines"]).write.parquet(f"{folder}/ngram_lines.parquet")
    spark.createDataFrame([("eng-books", "[a-zA-Z]", "en", 3, True, None)],
                          schemas.TABLES["corpus_settings"]).write.parquet(f"{folder}/corpus_settings.parquet")
    asked = [(i, i % 3, "eng-books", *r, START, START) for i, r in enumerate(requests)]
    spark.createDataFrame(asked, schemas.TABLES["context_requests"]).write.parquet(f"{folder}/context_requests.parquet")
    return folder


def random_lines(rng, n, words="abcd"):
    return [(" ".join(rng.choice(words) for _ in range(3)), rng.randrange(1, 4), rng.randrange(2)) for _ in range(n)]


@pytest.mark.parametrize("small_count, late", [(255, 6), (255, 40), (2, 6), (255, 0)])
def test_changed_lists_turn_the_old_ones_into_the_new_ones(spark, scratch, monkeypatch, small_count, late):
    monkeypatch.setattr(changes, "SMALL_COUNT", small_count)
    rng = random.Random(late)
    folder = deliver(spark, scratch, random_lines(rng, 150), random_lines(rng, late))
    changed = changes.refresh_changed_contexts(spark, folder, CUTOFF, f"{folder}/out").collect()

    def lists(lines):
        counts = common.materialize(common.counts_of(lines, {"eng-books": "[a-zA-Z]"}))
        return set(map(str, changes.exact_lists(counts, E.held_out_stats(E.unpivot_halves(counts))).collect()))

    lines = tables.read_lines(spark, folder)
    old, new = lists(lines.where(F.col("loaded_at") < F.lit(CUTOFF))), lists(lines)
    assert set(map(str, changed)) == new - old
    assert set(map(str, changes.read_prediction_lists(spark, f"{folder}/out").collect())) == new
    assert bool(changed) == bool(late)


def test_quotients_compare_exactly(spark):
    # Doubles can't tell the first two apart.
    pairs = [(10**17 + 1, 10**17), (10**17 + 2, 10**17 + 1), (1, 3), (2, 6), (0, 5), (10**17, 3)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, t_sum long, n_sum long") \
        .select("i", E.exact_quotient().alias("q")).collect()
    q = {r.i: tuple(r.q) for r in rows}
    assert q[4] < q[2] == q[3] < q[1] < q[0] < q[5]


def one_error(a, b):
    letters = sorted(set(a + b))
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    found = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters}
    found |= {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    return a != b and b in found


def test_words_one_error_away_match_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abש\U0001f600") for _ in range(rng.randrange(6))) for _ in range(150)} | {"x" * 900, "x" * 899 + "y"}
    typed, known = sorted(words)[::2], sorted(words)[1::2] + sorted(words)[::8]
    frames = [spark.createDataFrame([("c", w) for w in part], "corpus string, word string") for part in (typed, known)]
    found = [(r.typed, r.known) for r in corrections.words_one_error_away(*frames).collect()]
    assert sorted(found) == sorted((a, b) for a in typed for b in known if one_error(a, b))


def test_typing_errors_lead_to_the_most_frequent_context(spark, scratch):
    lines = [("cat sat on", 5, 0), ("cat sat on", 5, 1), ("bat sat by", 9, 0), ("bat sat by", 8, 1), ("cat sit in", 2, 0)]
    asked = [("rat", "sat", "x"), ("rat", "sat", None), ("cat", "sat", "x"), ("act", "sat", "x"), ("rat", "sit", "x"),
             ("dog", "sat", "x"), (None, "sat", "x"), ("Rat", "sat ", "x"), ("cat", "sat ", "x")]
    got = corrections.correct_unseen_contexts(spark, deliver(spark, scratch, lines, requests=asked)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        ("act", "sat", 1, "cat", "sat", ["on"]), ("cat", "sat ", 1, "cat", "sat", ["on"]),
        ("rat", "sat", 2, "bat", "sat", ["by"]), ("rat", "sit", 1, "cat", "sit", ["in"])]


def test_smoothed_probabilities_of_a_context_sum_to_one(spark, scratch):
    folder = deliver(spark, scratch, random_lines(random.Random(5), 40, "abcdefg"))
    rows = kneser_ney.kneser_ney_knowledge_base(spark, folder).collect()
    p, weight = ({r.ngram: r[c] for r in rows if r[c] is not None} for c in ("p", "weight"))
    words = [n for n in p if " " not in n]
    assert len(rows) == len({r.ngram for r in rows}) and sum(p[w] for w in words) == pytest.approx(1)

    def probability(context, word):
        shorter = probability(context[1:], word) if context else None
        return p.get(" ".join([*context, word]), context and weight[" ".join(context)] * shorter)

    for context in weight:
        assert sum(probability(context.split(), w) for w in words) == pytest.approx(1)


def test_intervals_match_plain_resampling_of_sessions():
    rng = np.random.default_rng(4)
    requests = rng.integers(1, 9, 400)
    now, earlier = rng.binomial(requests, 0.3), rng.binomial(requests, 0.25)
    sessions = pd.DataFrame({"corpus": "c", "requests": requests, "hits": now, "gained": now - earlier})
    row = intervals.draw_intervals(sessions.groupby(list(sessions), as_index=False).size().rename(columns={"size": "sessions"})).iloc[0]
    drawn = rng.integers(0, 400, (4000, 400))
    for values, low, high in ((now, row.low, row.high), (now - earlier, row.gain_low, row.gain_high)):
        expected = np.quantile(values[drawn].sum(axis=1) / requests[drawn].sum(axis=1), [0.025, 0.975])
        assert np.abs(expected - [low, high]).max() < 0.1 * (expected[1] - expected[0])
    assert (row.requests, row.hit_rate) == (requests.sum(), now.sum() / requests.sum())


def test_interval_rates_agree_with_the_hit_rate(spark, scratch):
    lines = [("cat sat on", 5, 0), ("cat sat on", 5, 1)]
    asked = [("cat", "sat", "on"), ("cat", "sat", "off"), ("cat", "sat", "by"), ("no", "no", "x"), ("cat", "sat", None)]
    folder = deliver(spark, scratch, lines, [("cat sat by", 1, 0), ("cat sat by", 1, 1)], asked)
    (row,) = intervals.hit_rate_intervals(spark, folder, CUTOFF).collect()
    (rate,) = serving.prediction_hit_rate(spark, folder).collect()
    assert (row.requests, row.hit_rate, row.gain) == (rate.requests, rate.hit_rate, 0.25) == (4, 0.5, 0.25)
    assert row.low <= row.high and row.gain_low <= row.gain_high
