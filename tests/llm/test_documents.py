"""Document operators against brute force on small rows with odd cases.

All texts, names, numbers and insults below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordcast.llm import decontamination, language_model, line_dedup, mixing, near_duplicates, quality_rules, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, _id string, document string, text_hash string, n long"


def documents(spark, texts, sources=("a",)):
    """Rows with the columns of documents and some whose names operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty texts, repeated rows and one long text."""
    return spark.createDataFrame([
        (1, "same words in this text\nshared line", "en", "a", None, None, None, None),
        (1, "same words in this text\nshared line", "en", "a", None, None, None, None),
        (None, "same words in this text\nshared line", None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
        (2, "", "en", "a", None, None, None, None),
        (3, " \t\n\n ", "en", None, None, None, None, None),
        (4, "long words " * 30_000, "en", "b", None, None, None, None),
    ], SCHEMA)


def labels(spark, toxic):
    return spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


# Lines shared by many documents

def test_common_lines_are_dropped_by_document_count(spark):
    texts = [f"Menu \nline {i}\n\nTwice\nTwice" if i < 3 else f" menu\r\nown {i}" for i in range(5)]
    rows = {r.doc_id: r for r in line_dedup.drop_common_lines(documents(spark, texts), min_docs=4).collect()}
    assert rows[0].text == "line 0\n\nTwice\nTwice"
    assert rows[4].text == "own 4"
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in (0, 4)] == [(5, 1), (2, 1)]


@pytest.mark.parametrize("batches", [1, 5])
def test_line_runs_agree_for_any_number_of_batches(spark, batches):
    rng = random.Random(1)
    texts = ["\n".join(f"l{rng.randrange(40)}" for _ in range(8)) for _ in range(60)]
    held = Counter(line for t in texts for line in set(t.split("\n")))
    got = line_dedup.drop_common_lines(documents(spark, texts).repartition(5), min_docs=12, batches=batches)
    want = {i: "\n".join(x for x in t.split("\n") if held[x] < 12) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in got.collect()} == want


# Near duplicates

def test_masks_cover_every_pair_within_the_radius():
    masks = np.array(near_duplicates.covering_masks(2**64 - 1, 3), dtype=np.uint64)
    flipped = np.array([1 << a | 1 << b | 1 << c for a, b, c in combinations(range(64), 3)], dtype=np.uint64)
    assert len(masks) == 15 and len(flipped) == 41_664
    assert ((flipped & masks[:, None]) == 0).any(axis=0).all()


def test_fingerprints_follow_their_definition():
    rng = random.Random(9)
    for text in ["", " \t", "One", "one TWO", "É é É é", *(" ".join(rng.choice("a b C d".split()) for _ in range(n)) for n in range(3, 40))]:
        words = "".join(c.lower() if c < "\x80" else c for c in text).split()
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text.encode()) % 2**64 == bits


@pytest.mark.parametrize("block", [4, 4096])
def test_links_connect_what_brute_force_connects(monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    values = np.array(sorted(prints), dtype=np.uint64)

    def groups(edges):
        root = {int(v): int(v) for v in values}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in edges:
            root[find(int(a))] = find(int(b))
        return {frozenset(v for v in root if find(v) == r) for r in map(find, list(root))}

    brute = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3]
    found = [(m, c) for members, c in near_duplicates.links(values, 3) for m in members]
    assert groups(found) == groups(brute)


def test_heavy_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HEAVY_ROWS", 5)
    chain = [0]
    for bit in range(0, 60, 2):
        chain.append(chain[-1] | 3 << bit)
    prints = spark.createDataFrame([(p,) for p in chain], "print long")
    found = near_duplicates.components(near_duplicates.near_links(prints, 3)).collect()
    assert {r.root for r in found} == {0} and len(found) == len(chain) - 1


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(400)) for _ in range(4)]
    texts = [t + end for end in ("", " one more", "") for t in base]
    docs = documents(spark, texts)
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i % 4 for i in range(12)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


# Toxicity

def test_toxicity_learns_words_and_grades(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choice("the river runs over quiet stones at night".split()) for _ in range(20)) for _ in range(300)]
    texts = [t + (" Blorgish" if i % 3 == 0 else "") + (" snurfed!" if i % 6 == 0 else "") for i, t in enumerate(plain)]
    docs = documents(spark, texts)
    model = toxicity.fit_severity(docs, labels(spark, [int(i % 3 == 0) for i in range(250)]))
    rows = {r.doc_id: r for r in toxicity.rate_toxicity(docs, model).collect()}
    assert all(rows[i].toxic == (i % 3 == 0) for i in range(250, 300))
    assert rows[294].severity > rows[297].severity > rows[298].severity


def test_grades_come_from_models_of_other_labels():
    # The first feature marks toxic rows in both parts, the second only in part 0, where no model that grades it saw it.
    x = np.array([[1.0, 0, 0], [1, 1, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]] * 40)
    toxic, part = np.array([1, 1, 1, 0, 0] * 40), np.repeat([0, 1], 100)
    x[part == 1, 1] = 0
    toxic[(part == 1) & (x[:, 0] == 0)] = 0
    grade = toxicity.grade_toxic(x, toxic, part, 2)
    assert (grade[toxic == 0] == 0).all() and (grade[toxic == 1] > 0).all()
    unsure = (part == 0) & (x[:, 0] == 0) & (x[:, 1] == 1)
    assert grade[unsure].max() <= grade[(part == 0) & (x[:, 0] == 1)].min()


def test_words_that_differ_after_many_letters_count(spark):
    texts = [f"some plain text {'undergroundling' if i % 3 == 0 else 'undergroundwork'}" for i in range(120)]
    docs = documents(spark, texts)
    model = toxicity.fit_severity(docs, labels(spark, [int(i % 3 == 0) for i in range(90)]))
    assert all(r.toxic == (r.doc_id % 3 == 0) for r in toxicity.rate_toxicity(docs, model).collect())


@pytest.mark.parametrize("toxic", [0, 1])
def test_without_both_labels_nothing_is_toxic(spark, toxic):
    docs = documents(spark, ["a b", "c d"])
    model = toxicity.fit_severity(docs, labels(spark, [toxic, toxic]))
    assert not any(r.toxic for r in toxicity.rate_toxicity(docs, model).collect())


# Mixing

def test_targets_follow_weights_and_caps(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30
    rest = 1210 - 30
    assert got["b"] == pytest.approx(min(300, rest * 2 / 8))
    assert got["b"] / got["c"] == pytest.approx(2)
    assert sum(got.values()) == pytest.approx(1210)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    texts = ["w " * rng.randrange(1, 9) for _ in range(900)]
    docs = documents(spark, texts, ("a", "b", "c"))
    plan = mixing.plan_mix(docs).toPandas()
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"]).sum()
    assert all(abs(taken - plan.groupby("source")["target"].first()) <= 16)
    assert plan["copies"].max() <= 3
    again = mixing.plan_mix(docs.repartition(7)).toPandas()
    assert dict(zip(plan["doc_id"], plan["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mix(docs).count() == plan["copies"].sum()


# Benchmark passages

@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1))
def test_index_finds_every_occurrence(text, phrases):
    symbols = np.array([*text, 0])
    table = np.array([[0] * (4 - len(p)) + p for p in phrases])
    phrase, at = decontamination.FmIndex(symbols, 3, sample=3).find(table)
    want = sorted((i, k) for i, p in enumerate(phrases) for k in range(len(text)) if text[k:k + len(p)] == p)
    assert sorted(zip(phrase.tolist(), at.tolist())) == want


@pytest.mark.parametrize("block_words", [2_000_000, 3])
def test_passages_are_found_and_removed(spark, block_words):
    passage = "one two three four five six"
    docs = documents(spark, [f"Before, {passage.upper()}; after.", "nothing here", f"{passage} {passage}", "short item"])
    items = benchmark(spark, [passage, "Short item", None, ""])
    found = {r.doc_id: r.found for r in decontamination.mark_benchmark(docs, items, 4, block_words).collect()}
    assert [(s.start, s.end) for s in found[0].spans] == [(1, 7)] and found[0].n_words == 8
    assert found[1].spans == [] and found[2]["items"] == ["0"] and found[3]["items"] == ["1"]
    clean = {r.doc_id: r.text for r in decontamination.remove_benchmark(docs, items, 4).collect()}
    assert clean == {0: "Before, ; after.", 1: "nothing here", 2: "", 3: ""}


def test_passages_are_cut_at_code_points_in_any_shard(spark):
    assert [len(s) for s in decontamination.shards([b"", b"ab", b"c", b"", b""], 2)] == [2, 3]
    docs = documents(spark, ["\U0001f600 é ONE two, three! \U0001f600ü; one two three é", "", None, "one two three"])
    clean = decontamination.remove_benchmark(docs, benchmark(spark, ["one two three"]), 3)
    assert {r.doc_id: r.text for r in clean.collect()} == {
        0: "\U0001f600 é ! \U0001f600ü;  é", 1: "", 2: None, 3: ""}


def test_repeated_rows_are_taken_one_by_one(spark):
    # Half of source "a" is one row, repeated; its target is an odd share of its size.
    rows = [(0, "same words here", "a")] * 250 + [(i, f"w{i} x y", "a") for i in range(1, 251)]
    rows += [(i, f"w{i} x y", "b") for i in range(1000, 1100)] + [(None, None, None)] * 3
    docs = spark.createDataFrame([(*r, "clash", 5, "z") for r in rows],
                                 "doc_id long, text string, source string, document string, _copy int, _id string")
    plan = mixing.plan_mix(docs, weights=(1, 3)).toPandas()
    taken = (plan["size"] * plan["copies"] * plan["rows"]).groupby(plan["source"]).sum()
    assert plan["rows"].sum() == len(rows)
    assert all(abs(taken - plan.groupby("source")["target"].first()) <= 6)
    mixed = mixing.mix(docs, weights=(1, 3))
    assert mixed.columns == [*docs.columns, "finish"]
    counts = Counter(r.doc_id for r in mixed.collect())
    expected = (plan["copies"] * plan["rows"]).groupby(plan["doc_id"]).sum()
    assert counts == {int(i): int(n) for i, n in expected.items() if n}


# Language model

def test_scores_beat_word_frequencies(spark):
    rng = random.Random(6)
    sides = ["red blue green".split(), "runs walks swims".split()]
    texts = [" ".join(rng.choice(sides[k % 2]) for k in range(30)) for _ in range(60)]
    counts = Counter(w for t in texts[:50] for w in [*t.split(), ""])
    texts += ["red unseen", None, "RED  red"]
    rows = language_model.score_texts(documents(spark, texts), F.col("doc_id") < 50, classes=4).collect()
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").lower().split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), 50 * 31)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (50 * 31 + len(counts) + 1)) for t in tokens))
        assert r.score < 0
    assert len(rows) == len(texts)
    assert all(r.score > r.base_score + 5 for r in rows if 50 <= r.doc_id < 60)


def test_probabilities_of_all_words_after_each_class_sum_to_one():
    # Two rare words, the end of texts and four words in two classes; the last one is unseen.
    count = np.array([1, 1, 9, 5, 3, 8, 2, 0])
    own = np.array([0, 0, 1, 2, 2, 3, 3, 0])
    table = np.random.default_rng(1).multinomial(1, np.full(4, 0.25), 0).sum(axis=0) + np.diag([2, 9, 8, 10])
    model = language_model.ClassModel.of(table, 2, int(count.sum()), 7, 0.9)
    for before in range(4):
        assert [p.sum() for p in model.probabilities(np.full(8, before), own, count)] == pytest.approx([1, 1])


def test_exchange_raises_the_likelihood_until_no_single_move_does():
    rng = np.random.default_rng(2)
    context, word = np.divmod(np.unique(rng.integers(0, 900, 400)), 30)
    n = rng.integers(1, 50, len(word))
    start = np.append([0, 1], 2 + np.arange(28) % 4)

    def score(word_class):
        return language_model.likelihood(language_model.class_table(6, word_class, context, word, n))

    sweeps = list(language_model.exchange(6, start, context, word, n, sweeps=100))
    scores = [score(start), *map(score, sweeps)]
    assert all(b >= a - 1e-6 for a, b in zip(scores, scores[1:])) and scores[-1] > scores[0]
    assert (sweeps[-1][:2] == [0, 1]).all() and len(sweeps) < 100
    for w in range(2, 30):
        for other in range(2, 6):
            moved = sweeps[-1].copy()
            moved[w] = other
            assert score(moved) <= scores[-1] + 1e-4


@pytest.mark.parametrize("block_tokens", [1 << 19, 1])
def test_words_outside_the_core_have_classes_and_are_contexts(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(language_model, "CORE_WORDS", 10)
    monkeypatch.setattr(language_model, "SHARED_WORDS", 15)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    rng = random.Random(8)
    # Made-up words: of each kind, 5 are frequent and 30 have a share of less than 0.01.
    kinds = [[f"{kind}{i}" for i in range(35)] for kind in ("noun", "verb")]
    texts = [" ".join(rng.choice(rng.choice((kinds[k % 2][:5], kinds[k % 2][5:]))) for k in range(40)) for _ in range(120)]
    tries = ["noun11 verb12", "noun11 noun12", "noun11 unseen"]
    rows = {r.doc_id: r for r in language_model.score_texts(
        documents(spark, tries + texts), F.col("doc_id") > 2, classes=4).collect()}
    assert rows[0].score > rows[1].score + 1
    assert [rows[i].n_known for i in range(3)] == [3, 3, 2]


# Quality

def test_quality_counts_match_brute_force(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("ab cd ef# gh".split()) for _ in range(rng.randrange(60))) for _ in range(40)]
    texts += ["a\na\n \n b\na", "x " * 9, "Same line here\nSame line here"]
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = t.split()
        at = defaultdict(list)
        for k in range(len(w) - 7):
            at[tuple(w[k:k + 8])].append(k)
        repeated = {k + d for places in at.values() if len(places) > 1 for k in places for d in range(8)}
        lines = [x for x in t.split("\n") if x.strip()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(w), sum(map(len, w)), t.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_quality_thresholds_follow_each_group(spark):
    plain = "these words are of quite usual length and there are more than twenty of them in this one text so it stays in"
    texts = [f"{plain} {i}" for i in range(40)] + [f"{plain} {i}".replace(" ", "# ") for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(documents(spark, texts), min_docs=10).collect()}
    assert [i for i, k in kept.items() if not k] == [40, 41, 42]


# Odd rows and empty tables

OPERATORS = {
    "lines": lambda s, d: line_dedup.drop_common_lines(d, min_docs=2),
    "groups": lambda s, d: near_duplicates.near_duplicate_groups(d),
    "toxicity": lambda s, d: toxicity.rate_toxicity(d, toxicity.fit_severity(d, labels(s, [0, 1, 0]))),
    "benchmark": lambda s, d: decontamination.remove_benchmark(d, benchmark(s, ["same words", None])),
    "scores": lambda s, d: language_model.score_texts(d, F.lit(True), classes=2),
    "quality": lambda s, d: quality_rules.judge_quality(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_odd_row_gets_a_result(spark, name):
    docs = odd_documents(spark)
    assert OPERATORS[name](spark, docs).count() == docs.count()


@pytest.mark.parametrize("name", [*OPERATORS, "mix", "one of each group"])
def test_empty_tables_give_empty_results(spark, name):
    more = {"mix": lambda s, d: mixing.mix(d), "one of each group": lambda s, d: near_duplicates.drop_near_duplicates(d)}
    docs = odd_documents(spark).limit(0)
    assert (OPERATORS | more)[name](spark, docs).collect() == []


def test_odd_rows_in_groups_and_mixes(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 4]
    plan = mixing.plan_mix(docs)
    assert plan.agg({"rows": "sum"}).first()[0] == docs.count()
    assert plan.where("size = 0 AND copies * size > 0").count() == 0
