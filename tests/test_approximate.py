"""Jobs without an exact statement, checked against brute-force answers."""

from __future__ import annotations


from tests.conftest import duck
from wordcast.operators.joins import hot_key_join
from wordcast.plans import approx, steps
from wordcast.plans.reference_sql import ORACLES, chain, ENABLED, HEB


def test_distinct_trigrams_within_two_percent(spark, sf001):
    exact = dict(duck(sf001).execute(chain(ENABLED) + "\nSELECT corpus, count(*) FROM counts GROUP BY 1").fetchall())
    got = {r.corpus: r.distinct_trigrams for r in approx.approx_distinct_trigrams(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.02 * n


def test_heavy_contexts_cover_every_one_percent_context(spark, sf001):
    con = duck(sf001)
    shares = con.execute(chain(HEB) + """
        SELECT split_part(trigram, ' ', 1), split_part(trigram, ' ', 2), sum(r0 + r1),
               sum(r0 + r1) / (SELECT sum(r0 + r1) FROM counts)
        FROM counts GROUP BY 1, 2""").fetchall()
    n = con.execute(chain(HEB) + "\nSELECT sum(r0 + r1) FROM counts").fetchall()[0][0]
    got = {(r.w1, r.w2): r.occurrences for r in approx.approx_heavy_contexts(spark, sf001).collect()}
    for w1, w2, occ, share in shares:
        if share >= 0.01:
            assert (w1, w2) in got
            assert abs(got[(w1, w2)] - occ) <= 0.001 * n
        if share < 0.005:
            assert (w1, w2) not in got


def test_count_quantiles_within_rank_error(spark, sf001):
    totals = sorted(r[0] for r in duck(sf001).execute(chain(HEB) + "\nSELECT r0 + r1 FROM counts").fetchall())
    m = len(totals)
    for r in approx.approx_count_quantiles(spark, sf001).collect():
        v = r.value
        assert v in set(totals)
        at_most = sum(1 for t in totals if t <= v)
        below = sum(1 for t in totals if t < v)
        assert at_most >= (r.q - 0.001) * m and below <= (r.q + 0.001) * m


def test_full_sample_equals_the_build(spark, sf001):
    full = sorted(map(tuple, approx.sampled_knowledge_base(spark, sf001, fraction=1.0).collect()))
    exact = sorted(map(tuple, steps.split_words(spark, sf001).collect()))
    assert full == exact
    part = approx.sampled_knowledge_base(spark, sf001, fraction=0.3)
    words = {(r.w1, r.w2, r.w3) for r in part.collect()}
    assert words and words <= {k[:3] for k in exact}


def test_formatted_lines_read_back_as_the_same_values(spark, sf001):
    rows = steps.format_entries(spark, sf001).collect()
    expected = {(w1, w2, w3): p for w1, w2, w3, p in duck(sf001).execute(ORACLES["split_words"]).fetchall()}
    assert len(rows) == len(expected)
    for r in rows:
        words, value = r.line.split("\t")
        assert words == f"{r.w1} {r.w2} {r.w3}"
        assert float(value) == expected[(r.w1, r.w2, r.w3)]
        assert ("E" in value) == (not (value == "0.0" or 1e-3 <= float(value) < 1e7))


def test_hot_keys_join_like_a_plain_join(spark):
    # Made-up rows: key 1 is hot, the others are cold, key 9 has no partner.
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(k, 0) for k in (2, 3, 9)] + [(None, 5)],
                                "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, s string")
    for how in ("inner", "left"):
        got = sorted(map(tuple, hot_key_join(big, small, ["k"], how, min_rows=100).select("k", "v", "s").collect()),
                     key=str)
        want = sorted(map(tuple, big.join(small, ["k"], how).select("k", "v", "s").collect()), key=str)
        assert got == want
