"""Predictions for contexts with a typing error.

An index of the known words, each with one character left out, finds those that are one
error away from a typed word: an error leaves both words equal once one character is
taken out of the longer one, or the same place out of both.  Only words are compared in this way;
contexts are then looked up with the corrected word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import utf16_key
from wordcast.operators import ranking as R
from wordcast.plans import common, serving
from wordcast.sources import tables


def _keys(word: str, typed: bool) -> Column:
    """What two words share if they are one error apart: (kind of error, place, hash)."""
    w = F.col(word)

    def key(kind, place, value):
        return F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place"), value.alias("hash"))

    def hashed(*parts):
        return F.xxhash64(F.concat(*parts))

    places = F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>"))

    def without(i):
        return hashed(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))

    whole = F.array(key("missing" if typed else "extra", F.lit(0), hashed(w)))
    shorter = F.transform(places, lambda i: key("extra" if typed else "missing", F.lit(0), without(i)))
    replaced = F.transform(places, lambda i: key("replaced", i, without(i)))
    swaps = F.filter(places, lambda i: i < F.length(w))
    swapped = F.array(key("swapped", F.lit(0), hashed(w)))
    if typed:
        swapped = F.transform(swaps, lambda i: key("swapped", F.lit(0), hashed(
            F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.lit(1)), F.substring(w, i, F.lit(1)),
            F.substring(w, i + 2, F.length(w)))))
    return F.array_distinct(F.concat(whole, shorter, replaced, swapped))


def words_one_error_away(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``corpus, typed, known``: pairs of words of a corpus that differ by one character
    inserted, deleted or replaced, or by two neighbours swapped.

    ``typed`` and ``known`` have different ``corpus, word``.  Rows carry hashes of the shortened words;
    pairs that only share a hash are dropped by comparing the words.
    """
    a = typed.select("corpus", F.col("word").alias("typed"), F.explode(_keys("word", True)).alias("key"))
    b = known.select("corpus", F.col("word").alias("known"), F.explode(_keys("word", False)).alias("key"))
    return (a.join(b, ["corpus", "key"]).where(F.levenshtein("typed", "known", 2).between(1, 2))
            .select("corpus", "typed", "known").distinct())


def correct_contexts(unseen: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``corpus, w1, w2`` of ``unseen``, the context of ``known`` one error away with the most
    ``occurrences``, ties by its words: ``known_w1, known_w2``.  Others give no row."""
    found = []
    for wrong, right in (("w1", "w2"), ("w2", "w1")):
        pairs = words_one_error_away(unseen.select("corpus", F.col(wrong).alias("word")).distinct(),
                                     known.select("corpus", F.col(wrong).alias("word")).distinct())
        tried = unseen.select("corpus", "w1", "w2", F.col(wrong).alias("typed")).join(pairs, ["corpus", "typed"])
        meant = known.select("corpus", F.col(wrong).alias("known"), right, "occurrences")
        found.append(tried.join(meant, ["corpus", "known", right]).select(
            "corpus", "w1", "w2", "occurrences", *(F.col("known" if w == wrong else w).alias(f"known_{w}") for w in ("w1", "w2"))))
    best = F.min_by(F.struct("known_w1", "known_w2"), F.struct(-F.col("occurrences"), utf16_key("known_w1"), utf16_key("known_w2")))
    return (found[0].unionByName(found[1]).groupBy("corpus", "w1", "w2").agg(best.alias("best"))
            .select("corpus", "w1", "w2", "best.*"))


def correct_unseen_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every requested context that is unknown, the known one that the user probably meant and its
    five best next words."""
    letters = common.enabled_letters(spark, tables_dir)
    counts = common.materialize(common.counts_of(tables.read_lines(spark, tables_dir), letters))
    entries = R.split_words(counts.where("r0 + r1 > 0").withColumn("p", F.col("r0") + F.col("r1")))
    known = common.materialize(entries.groupBy("corpus", "w1", "w2").agg(F.sum("p").cast("bigint").alias("occurrences")))
    asked = (serving.dedupe_requests(spark, tables_dir)
             .where(F.col("corpus").isin(sorted(letters)) & F.col("w1").isNotNull() & F.col("w2").isNotNull())
             .groupBy("corpus", "w1", "w2").agg(F.count(F.lit(1)).cast("bigint").alias("requests")))
    unseen = common.materialize(asked.join(known, ["corpus", "w1", "w2"], "left_anti"))
    corrected = common.materialize(correct_contexts(unseen, known).join(unseen, ["corpus", "w1", "w2"]))
    meant = corrected.select("corpus", F.col("known_w1").alias("w1"), F.col("known_w2").alias("w2")).distinct()
    kb = R.split_words(common.scored(counts, materialized=True)).join(meant, ["corpus", "w1", "w2"], "left_semi")
    lists = R.prediction_lists(kb, 5).select("corpus", F.col("w1").alias("known_w1"), F.col("w2").alias("known_w2"), "words")
    return corrected.join(lists, ["corpus", "known_w1", "known_w2"]).select(
        "corpus", "w1", "w2", "requests", "known_w1", "known_w2", "words")
