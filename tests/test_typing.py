"""Jobs for typing clients on a small knowledge base worked out by hand.

Every trigram has counts of its own in both halves, so its probability is
proportional to its occurrences and predictions are ordered by them.  All
requests and texts are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.plans import build, loading, serving, steps, typing
from wordcast.sources import tables

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
COUNTS = {"a b cat": 30, "a b cab": 28, "a b can": 26, "a b cap": 24, "a b car": 22, "a b dog": 6, "x b cow": 2,
          "b cat sat": 40}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    # Half 0 (odd keys) has n occurrences and half 1 has n + 1.
    lines = [(2 * i + 1 - half, f"{t}\t2000\t{n + half}\t1\t1", "eng-books", "f", DAY)
             for i, (t, n) in enumerate(COUNTS.items()) for half in (0, 1)]
    spark.createDataFrame(lines, "record_id long, line string, corpus string, source_file string, loaded_at timestamp") \
        .write.parquet(f"{out}/ngram_lines.parquet")
    spark.createDataFrame([("eng-books", "[a-zA-Z]", "en", 3, True, None)],
                          schemas.TABLES["corpus_settings"]).write.parquet(f"{out}/corpus_settings.parquet")
    asked = [(1, 7, "a", "b", "dog"), (2, 7, "z", "b", "cat"), (3, 7, "a", "b", None), (4, 7, "a", "b", "cat"),
             (5, 8, None, "b", "cow"), (6, 8, "z", "z", "no"), (7, 8, "a", None, "x"), (4, 7, "a", "b", "cat")]
    rows = [(r, s, "eng-books", w1, w2, w, DAY + timedelta(seconds=r), DAY + timedelta(seconds=r + i))
            for i, (r, s, w1, w2, w) in enumerate(asked)]
    spark.createDataFrame(rows, "request_id long, session_id long, corpus string, w1 string, w2 string, next_word string, "
                                "requested_at timestamp, received_at timestamp").write.parquet(f"{out}/context_requests.parquet")
    return out


def test_predictions_are_ordered_by_probability(spark, folder):
    got = {r.request_id: r.predictions for r in serving.predict_for_requests(spark, folder).collect()}
    assert got[1] == ["cat", "cab", "can", "cap", "car"] and got[2] == [] and len(got) == 7


def test_fallback_uses_the_last_word_alone(spark, folder):
    got = {r.request_id: (r.basis, r.predictions) for r in typing.predict_with_fallback(spark, folder).collect()}
    five = ["cat", "cab", "can", "cap", "car"]
    assert got == {1: ("context", five), 2: ("last_word", five), 3: ("context", five), 4: ("context", five),
                   5: ("last_word", five), 6: ("none", []), 7: ("none", [])}


def test_positions_count_every_request_of_a_session(spark, folder):
    got = sorted(map(tuple, typing.predictions_by_session_position(spark, folder).collect()))
    assert got == [(1, 2, 0, 0.0), (2, 2, 0, 0.0), (3, 1, 0, 0.0), (4, 1, 1, 1.0)]


def test_letters_are_saved_once_a_word_shows(spark, folder):
    # dog shows after d, cat at once; cat, cow, no and x must be typed out.
    (row,) = typing.keystroke_savings(spark, folder).collect()
    assert tuple(row) == ("eng-books", 6, 15, 10, pytest.approx(5 / 15))


def test_words_are_typed_on_without_repeating_entries_for_each_letter(spark, monkeypatch):
    plans, materialize = [], typing.common.materialize
    monkeypatch.setattr(typing.common, "materialize",
                        lambda df: plans.append(df._jdf.queryExecution().toString()) or materialize(df))
    words = ["cat", "catb", "catc", "catd", "cate", "cats", "dog", "catsup", "do"]
    kb = spark.createDataFrame([("en", "a", "b", w, 1.0 / (i + 1)) for i, w in enumerate(words)],
                               "corpus string, w1 string, w2 string, w3 string, p double")
    asked = kb.where("w3 != 'catb'").drop("p").unionByName(kb.drop("p"))
    got = {r.w3: r.needed for r in typing.letters_needed(kb, asked).collect()}
    # cat begins with c, a, t itself, so five words stay before cats until it is typed out.
    assert got == {"cat": 0, "catb": 0, "catc": 0, "catd": 0, "cate": 0, "dog": 1, "do": 1, "catsup": 4}
    assert plans and not any("Generate explode" in plan for plan in plans)


def test_phrases_follow_the_first_prediction(spark, folder):
    got = {(r.w1, r.w2): r.phrase for r in typing.complete_phrases(spark, folder).collect()}
    assert got == {("a", "b"): ["cat", "sat"], ("x", "b"): ["cow"], ("b", "cat"): ["sat"]}


def test_chosen_contexts_keep_their_order(spark, folder):
    got = typing.look_up_chosen_contexts(spark, folder, "eng-books", 2, ("x b", "no no", "a b", "x b")).orderBy("position")
    assert [(r.position, r.w1, r.w2, r.words, len(r.probs)) for r in got.collect()] == [
        (1, "x", "b", ["cow"], 1), (2, "no", "no", [], 0), (3, "a", "b", ["cat", "cab"], 2), (4, "x", "b", ["cow"], 1)]
    assert typing.look_up_chosen_contexts(spark, folder, "eng-books").count() == 13


def test_counts_beyond_64_bits_fail_the_filter(spark, scratch):
    spark.createDataFrame([(1, f"a b c\t2000\t{2**63}", "eng-books", "f", DAY)], schemas.TABLES["ngram_lines"]) \
        .write.parquet(f"{scratch}/ngram_lines.parquet")
    spark.createDataFrame([("eng-books", "[a-z]", "en", 3, True, None)], schemas.TABLES["corpus_settings"]) \
        .write.parquet(f"{scratch}/corpus_settings.parquet")
    with pytest.raises(Exception, match="out of 64-bit range"):
        steps.filter_trigrams(spark, scratch, "eng-books").collect()


def test_knowledge_base_from_own_documents(spark, scratch):
    docs = [(1, "We like tea, we like tea\nwe like tea", "en"), (2, "we like tea we", "en"), (3, None, "en"), (5, "a b c", "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    got = {(r.w1, r.w2, r.w3): r.p for r in
           build.build_knowledge_base_from_text(spark, scratch, output_root=f"{scratch}/out").collect()}
    # Counts in the halves: we like tea (2, 1), like tea we (1, 1), tea we like (1, 0); N = 6.
    assert got == {("we", "like", "tea"): pytest.approx(4 / 18), ("like", "tea", "we"): pytest.approx(4 / 24),
                   ("tea", "we", "like"): pytest.approx(1 / 12)}
    with pytest.raises(FileExistsError):
        build.build_knowledge_base_from_text(spark, scratch, output_root=f"{scratch}/out")


def test_sequence_files_are_loaded_corpus_by_corpus(spark, scratch):
    # Keys above 32 bits are stored as 64-bit keys.
    shift = 1 << 40
    for corpus in ("one", "two"):
        pairs = [(shift + i, f"{corpus} line {i}\r") for i in range(3)] + [(shift, "")]
        spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(f"{scratch}/in/{corpus}")
    for corpus in ("two", "one", "two"):
        loaded = loading.load_sequence_corpus(spark, f"{scratch}/tables", corpus, f"{scratch}/in/{corpus}")
    assert loaded.count() == 8
    assert sorted(r.line for r in tables.read_lines(spark, f"{scratch}/tables").where(F.col("corpus") == "one").collect()) == [
        "", "one line 0\r", "one line 1\r", "one line 2\r"]


def test_a_stopped_load_can_be_run_again(spark, scratch, monkeypatch):
    spark.sparkContext.parallelize([(1 << 40, "a line")], 1).saveAsSequenceFile(f"{scratch}/in")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(loading.stages, "rename", stop)
        loading.load_sequence_corpus(spark, f"{scratch}/tables", "one", f"{scratch}/in")
    for _ in range(2):
        assert loading.load_sequence_corpus(spark, f"{scratch}/tables", "one", f"{scratch}/in").count() == 1
