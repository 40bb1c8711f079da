"""Pruned models, completions while typing and adapted predictions against brute force.

All lines, requests and words below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.test_model_jobs import CUTOFF, START, deliver, random_lines
from wordcast import schemas
from wordcast.plans import adaptation, completions, kneser_ney, pruning, steps


@pytest.mark.parametrize("share, words, lines", [(0.5, "abcdefg", 60), (0.3, "abc", 60), (0, "abc", 9), (1, "abc", 60)])
def test_the_trigrams_that_stay_have_the_greatest_losses(spark, scratch, share, words, lines):
    folder = deliver(spark, scratch, random_lines(random.Random(7), lines, words))
    model = {r.ngram: r for r in kneser_ney.kneser_ney_knowledge_base(spark, folder).collect()}
    counts = {r.trigram: r.r0 + r.r1 for r in steps.count_trigrams(spark, folder, "eng-books").collect()}
    singles = [n for n in model if " " not in n and model[n].p is not None]
    contexts = defaultdict(set)
    for t in counts:
        contexts[t[:3]].add(t[4:])

    def short(h, w):
        pair = model.get(f"{h[2:]} {w}")
        return pair.p if pair and pair.p is not None else model[h[2:]].weight * model[w].p

    def weight(h, kept):
        rest = [w for w in singles if w not in kept]
        return (1 - sum(model[f"{h} {w}"].p for w in kept)) / sum(short(h, w) for w in rest) if rest else None

    def all_probabilities(h, kept):
        return {w: model[f"{h} {w}"].p if w in kept else weight(h, kept) * short(h, w) for w in singles}

    losses = {}
    for h, following in contexts.items():
        before, total = all_probabilities(h, following), sum(counts[f"{h} {w}"] for w in following)
        for w in following:
            after = all_probabilities(h, following - {w})
            losses[f"{h} {w}"] = total * sum(p * math.log(p / after[v]) for v, p in before.items() if p > 1e-15)
    rows = pruning.prune_knowledge_base(spark, folder, share).collect()
    kept = {f"{r.w1} {r.w2} {r.w3}": r for r in rows}
    assert len(rows) == len(kept) == math.ceil(share * len(counts))
    least = min((losses[t] for t in kept), default=math.inf)
    assert all(losses[t] <= least + 1e-9 for t in counts if t not in kept)
    for t, r in kept.items():
        assert r.p == pytest.approx(model[t].p)
        expected = weight(t[:3], {k[4:] for k in kept if k[:3] == t[:3]})
        assert r.weight is None if expected is None else r.weight == pytest.approx(expected, abs=1e-12)


def test_completions_match_brute_force(spark):
    rng = random.Random(11)
    known = {(c, "".join(rng.choice("ab\U0001f600") for _ in range(rng.randrange(1, 7)))) for c in "xyz" for _ in range(90)}
    known |= {("x", "q" * 800 + letter) for letter in "abcdefg"} | {("few", w) for w in ("a", "ab", "abc")}
    kb = [("c", "w", c, w, rng.randrange(4) / 4) for c, w in sorted(known)]
    got = completions.completion_lists(spark.createDataFrame(kb, "corpus string, w1 string, w2 string, w3 string, p double"))
    expected = {}
    for c in {r[2] for r in kb}:
        ranked = [r[3] for r in sorted(kb, key=lambda r: (-r[4], r[3].encode("utf-16-be"))) if r[2] == c]
        for prefix in {w[:i] for w in ranked for i in range(len(w) + 1)}:
            if not prefix or sum(w.startswith(prefix[:-1]) for w in ranked) > 5:
                expected[c, prefix] = [w for w in ranked if w.startswith(prefix)][:5]
    rows = got.collect()
    assert len(rows) == len(expected) and {(r.w2, r.prefix): r.words for r in rows} == expected


def test_completion_table_is_replaced_whole(spark, scratch):
    folder = deliver(spark, scratch, random_lines(random.Random(2), 80))
    first, second = (completions.publish_completion_table(spark, folder, f"{folder}/out") for _ in range(2))
    assert sorted(first.collect()) == sorted(second.collect()) and first.inputFiles() != second.inputFiles()


def ranked(entries, typed, weight):
    """The five best words of each context, by ``{(context, word): q}`` and typed ``(context, word, session)``."""
    sessions, n, total = defaultdict(set), Counter(), Counter()
    for context, word, session in typed:
        sessions[context, word].add(session)
    for context, word, _ in typed:
        if len(sessions[context, word]) > 1:
            n[context, word] += 1
            total[context] += 1
    lists = defaultdict(list)
    for context, word in {*entries, *n}:
        u = n[context, word] / total[context] if n[context, word] else 0
        lists[context].append((-((1 - weight) * (entries.get((context, word)) or 0) + weight * u), word))
    return {context: [word for _, word in sorted(words)[:5]] for context, words in lists.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_adapted_lists_match_brute_force(spark, scratch, seed):
    rng = random.Random(seed)
    folder = deliver(spark, scratch, random_lines(rng, 250, "abcdefghij"[:4 + 3 * seed]))
    log = [(i, rng.randrange(9), "eng-books", rng.choice("ab"), rng.choice("abz"), rng.choice("aaabbcdefghijklmn"), START,
            START + timedelta(days=rng.randrange(20))) for i in range(900)]
    log += [(1000, 1, "eng-books", "a", "a", "no word", START, START), (1001, 1, "eng-books", None, "a", "a", START, START),
            (1002, 1, "other", "a", "a", "a", START, START), (1003, 77, "eng-books", "only", "once", "private", START, START)]
    spark.createDataFrame(log, schemas.TABLES["context_requests"]).write.mode("append").parquet(f"{folder}/context_requests.parquet")
    entries = {((r.w1, r.w2), r.w3): r.q for r in steps.normalize_context_probabilities(spark, folder, "eng-books").collect()}
    typed = [((r[3], r[4]), r[5], r[1], r[7]) for r in log if r[2] == "eng-books" and r[3] and " " not in r[5]]
    early, late = [t[:3] for t in typed if t[3] < CUTOFF], [t for t in typed if t[3] >= CUTOFF]

    def hits(weight):
        lists = ranked(entries, early, weight)
        return sum(t[1] in lists.get(t[0], ()) for t in late)

    rows = adaptation.learn_from_typed_words(spark, folder, CUTOFF).collect()
    (weight,) = {r.weight for r in rows}
    assert weight > 0 and hits(weight) == max(hits(i / 100) for i in range(101))
    assert {(r.w1, r.w2): r.words for r in rows} == ranked(entries, [t[:3] for t in typed], weight)
    assert len(rows) == len({(r.w1, r.w2) for r in rows})


def test_without_requests_the_knowledge_base_stays_as_it_is(spark, scratch):
    folder = deliver(spark, scratch, random_lines(random.Random(2), 80))
    rows = adaptation.learn_from_typed_words(spark, folder).collect()
    assert rows and {r.weight for r in rows} == {0}
