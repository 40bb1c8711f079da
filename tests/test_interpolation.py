"""Interpolation weights against a plain search in Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.conftest import duck
from wordcast.plans import common, interpolation
from wordcast.sources import tables


def test_weights_are_best_for_every_corpus(spark, sf0001):
    counts = common.counts_of(tables.read_lines(spark, sf0001), common.enabled_letters(spark, sf0001)).collect()
    seen = {}
    for r in counts:
        a, b, w = r.trigram.split(" ")
        c = seen.setdefault(r.corpus, Counter())
        for key in ((a, b, w), (a, b, None), (None, b, w), (None, b, None), (None, None, w), None):
            c[key] += r.r0 + r.r1
    shares = {}
    for corpus, text in duck(sf0001).execute("SELECT corpus, text FROM eval_sentences").fetchall():
        c, words = seen.get(corpus, Counter()), [w for w in (text or "").replace("\t", " ").split(" ") if w]
        for a, b, w in zip(words, words[1:], words[2:]):
            if c[None, None, w]:
                shares.setdefault(corpus, []).append((c[a, b, w] / max(c[a, b, None], 1),
                                                      c[None, b, w] / max(c[None, b, None], 1), c[None, None, w] / c[None]))

    def perplexity(rows, weights):
        return math.exp(-sum(math.log(sum(x * y for x, y in zip(weights, f))) for f in rows) / len(rows))

    rows = {r.corpus: r for r in interpolation.fit_interpolation_weights(spark, sf0001).collect()}
    assert rows.keys() == shares.keys()
    for corpus, r in rows.items():
        weights = (r.l3, r.l2, r.l1)
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert r.scored == len(shares[corpus])
        assert r.perplexity == pytest.approx(perplexity(shares[corpus], weights))
        grid = [(i / 40, j / 40, (40 - i - j) / 40) for i in range(40) for j in range(40 - i)]
        assert r.perplexity <= 1.001 * min(perplexity(shares[corpus], g) for g in grid)


def test_best_weights_on_the_edge_are_reached(spark):
    shares = spark.createDataFrame([("x", 9, 0.5, 0.0, 0.1), ("x", 1, 0.4, 0.3, 0.2), ("y", 5, 0.0, 0.0, 0.1)],
                                   "corpus string, n long, f3 double, f2 double, f1 double")
    rows = {r[0]: r for r in interpolation.fit_weights(shares)}
    assert rows["x"][2] == pytest.approx(1, abs=1e-4) and rows["y"][4] == pytest.approx(1, abs=1e-4)
