"""Property tests: random small corpora against a brute-force estimate."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordcast.functions.lines import ENGLISH
from wordcast.operators import corpus as C
from wordcast.operators import estimation as E

WORDS = ["a", "b", "Ab", "c"]

records = st.lists(
    st.tuples(st.integers(-50, 50), st.sampled_from(WORDS), st.sampled_from(WORDS), st.sampled_from(WORDS),
              st.integers(0, 6)),
    min_size=0, max_size=40)


def brute_force(rows):
    """The estimate computed directly from its definition, in fractions."""
    r = defaultdict(lambda: [0, 0])
    for key, w1, w2, w3, n in rows:
        half = 0 if key % 2 == 1 and key >= 0 else 1
        r[f"{w1} {w2} {w3}"][half] += n
    total = sum(a + b for a, b in r.values())
    n_r, t_r = defaultdict(int), defaultdict(int)
    for a, b in r.values():
        if a:
            n_r[(0, a)] += 1
            t_r[(0, a)] += b
        if b:
            n_r[(1, b)] += 1
            t_r[(1, b)] += a
    out = {}
    for tri, (a, b) in r.items():
        if a + b == 0:
            continue
        t = (t_r[(0, a)] if a else 0) + (t_r[(1, b)] if b else 0)
        n = (n_r[(0, a)] if a else 0) + (n_r[(1, b)] if b else 0)
        out[tri] = Fraction(t, total * n)
    return out


def spark_estimate(spark, rows, partitions=3):
    lines = [(k, f"{w1} {w2} {w3}\t2000\t{n}\t1\t1") for k, w1, w2, w3, n in rows]
    df = spark.createDataFrame(lines, "record_id bigint, line string").repartition(partitions)
    df = df.withColumn("corpus", F.lit("c"))
    counts = C.count_trigrams(C.split_corpus(C.parse_lines(df, {"c": ENGLISH})))
    stats = E.held_out_stats(E.unpivot_halves(counts))
    return counts, stats, {r.trigram: r.p for r in E.score_counts(counts, stats).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_matches_brute_force(spark, rows):
    _, _, got = spark_estimate(spark, rows)
    want = brute_force(rows)
    assert set(got) == set(want)
    for tri, p in want.items():
        assert abs(got[tri] - float(p)) <= 1e-15 * max(1.0, float(p))
        assert 0.0 <= got[tri] <= 1.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, partitions=st.integers(1, 5))
def test_laws_and_symmetry(spark, rows, partitions):
    counts, stats, got = spark_estimate(spark, rows, partitions)
    n = sum(r.n for r in C.corpus_total(counts).collect())
    assert n == sum(r.r * r.n_r for r in stats.collect())
    assert sum(r.n_r for r in stats.collect()) == E.unpivot_halves(counts).count()
    # Swapping the halves (odd non-negative keys <-> the rest) leaves p unchanged.
    swapped = [((k + 1) if k >= 0 else (-2 * k + 1), w1, w2, w3, c) for k, w1, w2, w3, c in rows]
    _, _, again = spark_estimate(spark, swapped, 6 - partitions)
    assert again == got


# Made-up request rows: few ids, coarse timestamps and tiny word lists, so
# retries, exact ties and nulls are common.
request_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.sampled_from(["c1", "c2"]),
              st.sampled_from([None, "x", "y"]), st.sampled_from([None, "x", "y"]),
              st.sampled_from([None, "x", "z"]), st.integers(0, 3), st.integers(0, 3)),
    min_size=0, max_size=30)


def _ts(sec):
    from datetime import datetime, timedelta, timezone
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=sec)


def _nulls_first(v):
    return (v is not None, v)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=request_rows)
def test_dedupe_matches_brute_force(spark, rows):
    from wordcast.operators.requests import dedupe_requests
    data = [(rid, sid, c, w1, w2, nw, _ts(req), _ts(req + rec)) for rid, sid, c, w1, w2, nw, req, rec in rows]
    df = spark.createDataFrame(data, "request_id bigint, session_id bigint, corpus string, w1 string, "
                                     "w2 string, next_word string, requested_at timestamp, received_at timestamp")
    got = {r.request_id: (r.corpus, r.w1, r.w2, r.next_word, r.session_id) for r in dedupe_requests(df).collect()}
    want = {}
    for rid, sid, c, w1, w2, nw, req, rec in data:
        key = (rec, req, _nulls_first(c), _nulls_first(w1), _nulls_first(w2), _nulls_first(nw), sid)
        if rid not in want or key < want[rid][0]:
            want[rid] = (key, (c, w1, w2, nw, sid))
    assert got == {k: v[1] for k, v in want.items()}


kb_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["a", "b"]),
                             st.sampled_from(["p", "q", "r", "s", "t", "u", "v"]),
                             st.sampled_from([0.0, 0.1, 0.2, 0.3])),
                   min_size=0, max_size=30, unique_by=lambda r: r[:3])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=kb_rows, k=st.integers(1, 4))
def test_top_k_matches_brute_force(spark, rows, k):
    from wordcast.operators.ranking import top_next_words
    kb = spark.createDataFrame([("c", *r) for r in rows], "corpus string, w1 string, w2 string, w3 string, p double")
    got = sorted((r.w1, r.w2, r.rank, r.w3) for r in top_next_words(kb, k).collect())
    want = []
    for ctx in {(r[0], r[1]) for r in rows}:
        ranked = sorted((r for r in rows if (r[0], r[1]) == ctx), key=lambda r: (-r[3], r[2]))
        want += [(ctx[0], ctx[1], i + 1, r[2]) for i, r in enumerate(ranked[:k])]
    assert got == sorted(want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from([1, 2, 3, 4, None]), min_size=0, max_size=60),
       how=st.sampled_from(["inner", "left"]), min_rows=st.integers(1, 10))
def test_hot_key_join_equals_plain_join(spark, keys, how, min_rows):
    from wordcast.operators.joins import hot_key_join
    big = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], "k int, s string")
    got = sorted(map(tuple, hot_key_join(big, small, ["k"], how, min_rows=min_rows, max_hot=2)
                     .select("k", "v", "s").collect()), key=str)
    want = sorted(map(tuple, big.join(small, ["k"], how).select("k", "v", "s").collect()), key=str)
    assert got == want
