"""The document operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm import (decontamination, language_model, line_dedup, mixing, near_duplicates, neighbours, page_text,
                          personal_data, quality_rules, token_lengths, toxicity, whitening)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them ten or more documents share,
    and the SHA-256 of what stays without those."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the expected severity of its toxicity and the verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, _table(spark, tables_dir, "labels"))
    return toxicity.rate_toxicity(docs, model).select("doc_id", "severity", "p_toxic", "toxic")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash over three-word shingles and the smallest
    ``doc_id`` reachable over fingerprints three or fewer bits apart."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, radius=3)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources to the weights 5, 2, 1
    takes from it, with its source's size and target."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    each = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), each).drop("row")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words inside any ten-word window of a benchmark item,
    and the items those come from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark(docs, _table(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort("found.items"), ",")
    return (found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                         F.sha2(items.cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its main text without what it shares with its neighbour."""
    return page_text.extract_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def context_limit_table(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per encoded length, what the corpus holds when texts are cut there.
    The vocabulary defaults to the multilingual one in ``TOKENIZER_DIR``."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_lengths.context_limits(token_lengths.length_histogram(_table(spark, tables_dir, "documents"), rank_file))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality measures and whether the rules keep it."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability by a class-based model that learned
    from six sevenths of the documents, chosen by a checksum of their ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how often each kind of personal data occurs by the fixed
    patterns, a digest of those spans, and all spans found."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def count(kind):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its coordinates on the four whitened directions of most variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4, steps=256)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
