"""Shared plan pieces: corpus selection and the lazy knowledge base plan."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import corpus as C
from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.session import checkpoint_root
from wordcast.sources import tables

DEFAULT_CORPUS = "heb-books"
DEFAULT_PAIR = ("eng-books", "eng-fiction")
# Default cutoff between the older deliveries and the newest window.
DEFAULT_CUTOFF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def corpus_letters(spark: SparkSession, tables_dir: str, corpus: str) -> dict[str, str]:
    """{corpus: letter pattern}; a corpus without settings has no valid rows."""
    settings = tables.load_settings(spark, tables_dir)
    return {s.corpus: s.letter_regex for s in settings if s.corpus == corpus}


def enabled_letters(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return tables.letters_of(tables.load_settings(spark, tables_dir), enabled_only=True)


def all_letters(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return tables.letters_of(tables.load_settings(spark, tables_dir))


def assigned_rows(lines: DataFrame, letters: dict[str, str]) -> DataFrame:
    """Valid rows with trigram, count and half, for the corpora in ``letters``."""
    return C.split_corpus(C.parse_lines(lines, letters))


def counts_of(lines: DataFrame, letters: dict[str, str]) -> DataFrame:
    return C.count_trigrams(assigned_rows(lines, letters))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and read it
    from there: later uses neither recompute it nor depend on its lineage,
    and it keeps its partitioning."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scored(counts: DataFrame, materialized: bool = False) -> DataFrame:
    """``corpus, trigram, p`` straight from counts.

    Counts (unless ``materialized`` already) and statistics are
    materialized once, so the statistics and the scoring read the one
    trigram shuffle's result instead of recomputing it, and the rare
    large-count path is planned only when needed.
    """
    if not materialized:
        counts = materialize(counts)
    stats = materialize(E.held_out_stats(E.unpivot_halves(counts)))
    return E.score_counts(counts, stats, large_counts=E.has_large_counts(stats))


def knowledge_base(lines: DataFrame, letters: dict[str, str]) -> DataFrame:
    """Lazy plan of the knowledge bases ``corpus, w1, w2, w3, p``."""
    return R.split_words(scored(counts_of(lines, letters)))


def corpus_kb(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT_CORPUS) -> DataFrame:
    lines = tables.read_lines(spark, tables_dir)
    return knowledge_base(lines, corpus_letters(spark, tables_dir, corpus))


def all_kbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge bases of every enabled corpus, each estimated on its own."""
    lines = tables.read_lines(spark, tables_dir)
    return knowledge_base(lines, enabled_letters(spark, tables_dir))


def corpus_counts(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT_CORPUS,
                  loaded_before: datetime | None = None) -> DataFrame:
    lines = tables.read_lines(spark, tables_dir)
    if loaded_before is not None:
        lines = lines.where(F.col("loaded_at") < F.lit(loaded_before))
    return counts_of(lines, corpus_letters(spark, tables_dir, corpus))


def counts_before_and_all(lines: DataFrame, letters: dict[str, str], cutoff: datetime) -> DataFrame:
    """Counts of the lines loaded before ``cutoff`` and of all lines, from
    one scan and one trigram shuffle.

    Rows are ``corpus, trigram, r0, r1`` with ``corpus`` replaced by the
    version label ``before`` or ``all``, so every later step (statistics,
    N, scoring) keeps the two versions apart by its usual corpus key.  A
    trigram without earlier rows gets zero counts in ``before``, which no
    estimate or knowledge base entry includes.
    """
    if len(letters) > 1:
        raise ValueError("counts_before_and_all takes the lines of one corpus")
    early = F.col("loaded_at") < F.lit(cutoff)
    rows = C.split_corpus(C.parse_lines(lines, letters, keep=("corpus", "loaded_at")))
    occ, h0, h1 = F.col("occurrences"), F.col("half") == 0, F.col("half") == 1

    def total(cond):
        return F.sum(F.when(cond, occ).otherwise(F.lit(0))).cast("bigint")

    both = rows.groupBy("trigram").agg(
        total(h0 & early).alias("b0"), total(h1 & early).alias("b1"),
        total(h0).alias("a0"), total(h1).alias("a1"))
    return both.select(F.expr("stack(2, 'before', b0, b1, 'all', a0, a1) AS (corpus, r0, r1)"), "trigram") \
        .select("corpus", "trigram", "r0", "r1")


def one_corpus(df: DataFrame) -> DataFrame:
    """Drop the corpus column of a single-corpus result."""
    return df.drop("corpus")
