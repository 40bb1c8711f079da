"""Hand-worked corpus and edge cases, built in the test itself."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from wordcast.functions.lines import ENGLISH, HEBREW, check_letter_regex
from wordcast.operators import corpus as C
from wordcast.operators import estimation as E
from wordcast.operators import ranking as R

# A small invented corpus: 14 records over the alphabet [a-zA-Z].
GOLDEN = [
    (1, "the cat sat\t2000\t2\t1\t1"),
    (2, "the cat sat\t2001\t3\t1\t1"),
    (3, "the cat sat\t2002\t1\t1\t1"),
    (4, "the cat ran\t2000\t1\t1\t1"),
    (5, "the cat ran\t2001\t1\t1\t1"),
    (6, "the cat ate\t2000\t1\t1\t1"),
    (7, "the cat ate\t2001\t1\t1\t1"),
    (8, "the dog sat\t2000\t2\t1\t1"),
    (9, "the dog sat\t2001\t1\t1\t1"),
    (10, "a dog ran\t2000\t1\t1\t1"),
    (11, "The cat sat\t2000\t5\t1\t1"),
    (12, "no count here\t2000\t0\t1\t1"),
    (13, "the cat ,\t2000\t9\t1\t1"),
    (14, "the cat\t2000\t9\t1\t1"),
]


def records(spark, rows, corpus="c"):
    return spark.createDataFrame(rows, "record_id bigint, line string").withColumn("corpus", F.lit(corpus))


def build(spark, rows, letter=ENGLISH):
    lines = records(spark, rows)
    counts = C.count_trigrams(C.split_corpus(C.parse_lines(lines, {"c": letter})))
    halves = E.unpivot_halves(counts)
    stats = E.held_out_stats(halves)
    return counts, halves, stats, E.score_counts(counts, stats)


def test_golden_stages(spark):
    counts, halves, stats, probs = build(spark, GOLDEN)
    assert counts.count() == 7
    assert halves.count() == 10
    assert sorted(tuple(r)[1:] for r in stats.collect()) == [
        (0, 1, 4, 3), (0, 3, 3, 1), (0, 5, 0, 1), (1, 1, 2, 3), (1, 2, 1, 1), (1, 3, 3, 1)]
    assert C.corpus_total(counts).collect()[0].n == 19
    p = {r.trigram: r.p for r in probs.collect()}
    expected = {"The cat sat": Fraction(0), "a dog ran": Fraction(2, 57), "the cat sat": Fraction(3, 19),
                "the cat ate": Fraction(1, 19), "the cat ran": Fraction(1, 19), "the dog sat": Fraction(5, 76)}
    assert set(p) == set(expected)
    for k, v in expected.items():
        assert p[k] == pytest.approx(float(v), rel=1e-15)


def test_stepwise_equals_fused(spark):
    counts, halves, stats, probs = build(spark, GOLDEN)
    pooled = E.pool_stats(E.attach_stats(halves, stats))
    stepwise = E.deleted_estimate(pooled, C.corpus_total(counts))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, probs.collect()))


def test_golden_order_and_top_k(spark):
    *_, probs = build(spark, GOLDEN)
    kb = R.split_words(probs)
    top = R.top_next_words(kb, 2).where("w1 = 'the' AND w2 = 'cat'").orderBy("rank").collect()
    assert [r.w3 for r in top] == ["sat", "ate"]
    ordered = kb.orderBy(*R.kb_order()).collect()
    assert [(r.w1, r.w2, r.w3) for r in ordered] == [
        ("The", "cat", "sat"), ("a", "dog", "ran"), ("the", "cat", "sat"), ("the", "cat", "ate"),
        ("the", "cat", "ran"), ("the", "dog", "sat")]


@pytest.mark.parametrize("letter,line,expected", [
    (ENGLISH, "a b c\t2000\t7", 7),
    (ENGLISH, "a b c\t0000\t007\tx", 7),
    (ENGLISH, "a b c\t2000\t12abc", 12),
    (ENGLISH, "a b c\t2000\t1.5", 1),
    (ENGLISH, "a b c\t2000\t-1", None),
    (ENGLISH, "a b c\t999\t1", None),
    (ENGLISH, "a b c\t20000\t1", None),
    (ENGLISH, "a b c d\t2000\t1", None),
    (ENGLISH, "a  b c\t2000\t1", None),
    (ENGLISH, "it's a cat\t2000\t1", None),
    (ENGLISH, "a b é\t2000\t1", None),
    (ENGLISH, "a b c\t2000\t1\n", None),
    (ENGLISH, "a b c\t2000\t1\r", None),
    (ENGLISH, "a b c\t2000\t1\t2 ", None),
    (ENGLISH, "a b c\t2000\t1\t2\u0085", None),
    (ENGLISH, " a b c\t2000\t1", None),
    (ENGLISH, "", None),
    (ENGLISH, None, None),
    (HEBREW, "שלום לך עולם\t1999\t4\t1\t1", 4),
    (HEBREW, "שלום לך world\t1999\t4\t1\t1", None),
    (HEBREW, "שָלום לך עולם\t1999\t4\t1\t1", None),
])
def test_filter_and_parse(spark, letter, line, expected):
    parsed = C.parse_records(spark.createDataFrame([(1, line)], "record_id bigint, line string"), letter)
    got = [r.occurrences for r in parsed.collect()]
    assert got == ([] if expected is None else [expected])


def test_count_overflow_fails(spark):
    df = spark.createDataFrame([(1, "a b c\t2000\t99999999999999999999")], "record_id bigint, line string")
    with pytest.raises(Exception, match="64-bit"):
        C.parse_records(df, ENGLISH).collect()


def test_halves_follow_truncated_parity(spark):
    rows = [(-3, "a b c\t2000\t1"), (3, "a b c\t2000\t1"), (4, "a b c\t2000\t1"), (-4, "a b c\t2000\t1")]
    assigned = C.split_corpus(C.parse_records(
        spark.createDataFrame(rows, "record_id bigint, line string"), ENGLISH))
    assert dict((r.record_id, r.half) for r in assigned.collect()) == {-3: 1, 3: 0, 4: 1, -4: 1}


def test_huge_counts_do_not_wrap(spark):
    rows = [(1, "a b c\t2000\t3000000000000000000"), (2, "a b c\t2000\t3000000000000000000")]
    *_, probs = build(spark, rows)
    assert [r.p for r in probs.collect()] == [0.5]


def test_empty_and_degenerate_inputs(spark):
    for rows in ([], [(1, None)], [(1, "x y\t2000\t1")], [(1, "a b c\t2000\t0"), (2, "a b d\t2000\t0")]):
        counts, halves, stats, probs = build(spark, rows)
        assert probs.count() == 0
        assert halves.count() == 0
    *_, probs = build(spark, [(2, "a b c\t2000\t1"), (4, "a b d\t2000\t2")])
    assert {r.p for r in probs.collect()} == {0.0}


def test_check_stats_finds_missing_and_duplicate(spark):
    counts, halves, stats, _ = build(spark, GOLDEN)
    broken = stats.where("NOT (half = 0 AND r = 3)").unionByName(stats.where("half = 1 AND r = 2"))
    found = sorted(tuple(r)[1:] for r in E.check_stats(halves, broken).collect())
    assert found == [(0, 3, "missing"), (1, 2, "duplicate")]
    assert E.check_stats(halves, stats).count() == 0
    with pytest.raises(RuntimeError):
        E.require_sound_stats(E.check_stats(halves, broken))


def test_merged_shards_equal_one_pass(spark):
    lines = records(spark, GOLDEN)
    assigned = C.split_corpus(C.parse_lines(lines, {"c": ENGLISH}))
    whole = C.sum_half_totals(assigned)
    shards = [C.sum_half_totals(assigned.where(F.col("record_id") % 3 == i)) for i in range(3)]
    assert sorted(map(tuple, C.sum_half_totals(*shards).collect())) == sorted(map(tuple, whole.collect()))
    counts = C.count_trigrams(whole)
    parts = [E.held_out_stats(E.unpivot_halves(counts.where(F.length("trigram") % 2 == i))) for i in range(2)]
    assert (sorted(map(tuple, E.merge_held_out_stats(*parts).collect()))
            == sorted(map(tuple, E.held_out_stats(E.unpivot_halves(counts)).collect())))


def test_large_counts_take_the_shuffle_path(spark, monkeypatch):
    monkeypatch.setattr(E, "BROADCAST_MAX_R", 2)
    counts, halves, stats, probs = build(spark, GOLDEN)
    monkeypatch.undo()
    _, _, _, reference = build(spark, GOLDEN)
    assert sorted(map(tuple, probs.collect())) == sorted(map(tuple, reference.collect()))
    assert E.attach_stats(halves, stats).count() == 10


@pytest.mark.parametrize("letter", ["[a-z]", "\\p{L}", ".", "x", "[א-ת]", "\\w"])
def test_one_character_patterns_accepted(letter):
    assert check_letter_regex(letter) == letter


@pytest.mark.parametrize("letter", ["[a-z]+", "(a)", "a|bc", "ab", "", "[a-z]{2}"])
def test_other_patterns_rejected(letter):
    with pytest.raises(ValueError):
        check_letter_regex(letter)


def test_utf16_order(spark):
    df = spark.createDataFrame([("\ue000",), ("\U0001F600",), ("Zeta",), ("alpha",)], "w string")
    from wordcast.functions.text import utf16_key
    assert [r.w for r in df.orderBy(utf16_key("w")).collect()] == ["Zeta", "alpha", "\U0001F600", "\ue000"]


def test_java_double_notation(spark):
    from wordcast.functions.text import java_double
    df = spark.createDataFrame([(0.0,), (0.25,), (7.874418037545503e-7,), (0.001,), (1e7,)], "p double")
    assert [r.s for r in df.select(java_double("p").alias("s")).collect()] == [
        "0.0", "0.25", "7.874418037545503E-7", "0.001", "1.0E7"]


def test_adjusted_counts_on_golden_corpus(spark):
    from wordcast.plans.smoothing import adjusted_counts
    _, _, stats, _ = build(spark, GOLDEN)
    rows = {(r.half, r.r): r for r in adjusted_counts(stats).collect()}
    # Half 0 has n_r = 3 at r = 1 and 1 at r = 3 and 5; half 1 has 3, 1, 1 at r = 1, 2, 3.
    assert rows[(0, 1)].held_out == pytest.approx(4 / 3)
    assert rows[(0, 1)].deleted == pytest.approx((4 + 2) / (3 + 3))
    assert rows[(0, 1)].good_turing is None
    assert rows[(1, 1)].good_turing == pytest.approx(2 * 1 / 3)
    assert rows[(1, 2)].good_turing == pytest.approx(3 * 1 / 1)
    assert rows[(0, 5)].deleted == 0.0
