"""Held-out evaluation of knowledge bases on sentences.

Sentences are tokenized on runs of characters other than space, tab, \\n
and \\r; every three consecutive tokens form one trigram occurrence.
Trigram occurrences are exploded in Spark and joined to the knowledge base
by (corpus, w1, w2, w3), so a long sentence is just more rows, and every
sentence is scored whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import tokens
from wordcast.operators.joins import hot_key_join
from wordcast.plans import common
from wordcast.sources import tables


def sentence_trigrams(sentences: DataFrame) -> DataFrame:
    """One row per trigram occurrence: sentence_id, corpus, pos, w1, w2, w3.

    The trigrams are built inside each row as an array of small structs and
    only then exploded, so an exploded row never carries the sentence's
    whole token list and long sentences cost time linear in their length.
    """
    toks = sentences.select("sentence_id", "corpus", tokens("text").alias("t"))
    grams = F.transform(
        F.sequence(F.lit(0), F.size("t") - 3),
        lambda i: F.struct(F.element_at("t", i + 1).alias("w1"), F.element_at("t", i + 2).alias("w2"),
                           F.element_at("t", i + 3).alias("w3")))
    return (toks.where(F.size("t") >= 3)
            .select("sentence_id", "corpus", F.posexplode(grams).alias("pos", "g"))
            .select("sentence_id", "corpus", "pos", "g.w1", "g.w2", "g.w3"))


def _scored_occurrences(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    sentences = tables.read_table(spark, tables_dir, "eval_sentences")
    # Tokenized once: the skew-safe join reads the occurrences three times.
    occ = common.materialize(sentence_trigrams(sentences))
    kb = common.materialize(common.all_kbs(spark, tables_dir))
    # Left join on the full trigram: the knowledge base has one row per key,
    # so the join multiplies nothing.  A common phrase may occur in a large
    # share of all sentences; such hot trigrams are served by broadcast.
    return sentences, hot_key_join(occ, kb, ["corpus", "w1", "w2", "w3"], "left")


def eval_trigram_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the share of held-out trigram occurrences the knowledge
    base contains."""
    _, occ = _scored_occurrences(spark, tables_dir)
    return (occ.groupBy("corpus")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trigrams"),
                 F.count("p").cast("bigint").alias("known"))
            .withColumn("coverage", F.col("known") / F.col("trigrams")))


def sentence_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sentence: trigram occurrences, those scored (p > 0) and the sum of
    their log10 p."""
    sentences, occ = _scored_occurrences(spark, tables_dir)
    per = occ.groupBy("sentence_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trigrams"),
        F.count_if(F.col("p") > 0).cast("bigint").alias("n_scored"),
        F.sum(F.when(F.col("p") > 0, F.log10("p"))).alias("log10_p"))
    return (sentences.select("sentence_id", "corpus").join(per, "sentence_id", "left")
            .select("sentence_id", "corpus",
                    F.coalesce("n_trigrams", F.lit(0)).cast("bigint").alias("n_trigrams"),
                    F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                    F.coalesce("log10_p", F.lit(0.0)).cast("double").alias("log10_p")))


def corpus_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, 10 ^ (-mean log10 p) over the trigrams it can score."""
    per = sentence_log_probability(spark, tables_dir)
    return (per.groupBy("corpus")
            .agg(F.sum("n_scored").cast("bigint").alias("scored"), F.sum("log10_p").alias("_lp"))
            .where(F.col("scored") > 0)
            .select("corpus", "scored",
                    F.pow(F.lit(10.0), -F.col("_lp") / F.col("scored")).alias("perplexity")))
