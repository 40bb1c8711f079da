"""Each step of the build as its own job over the delivered tables.

These are lazy plans: nothing runs until the caller acts on the result.
All take ``corpus`` (default heb-books) and return one corpus's rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.text import entry_line, utf16_key
from wordcast.operators import corpus as C
from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks, tables

DEFAULT = common.DEFAULT_CORPUS


def read_ngram_records(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Stored records of one corpus: ``record_id, line`` exactly as delivered."""
    return tables.read_ngram_records(tables.read_lines(spark, tables_dir), corpus)


def select_corpus(spark: SparkSession, tables_dir: str, corpus: str = "eng-books") -> DataFrame:
    """All columns of one corpus's rows; the corpus filter reaches the scan."""
    return tables.select_corpus(tables.read_lines(spark, tables_dir), corpus)


def _records(spark, tables_dir, corpus):
    letters = common.corpus_letters(spark, tables_dir, corpus)
    lines = tables.select_corpus(tables.read_lines(spark, tables_dir), corpus)
    return lines, letters


def filter_trigrams(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Records whose line is valid for the corpus alphabet, unchanged."""
    lines, letters = _records(spark, tables_dir, corpus)
    if not letters:
        return lines.select("record_id", "line").where(F.lit(False))
    return C.filter_trigrams(lines.select("record_id", "line"), letters[corpus])


def parse_records(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """``record_id, trigram, occurrences`` of every valid record."""
    lines, letters = _records(spark, tables_dir, corpus)
    return C.parse_lines(lines, letters, keep=()).select("record_id", "trigram", "occurrences")


def split_corpus(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Valid records with their half (0 for odd non-negative keys)."""
    return C.split_corpus(parse_records(spark, tables_dir, corpus))


def sum_half_totals(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Occurrences per trigram and half."""
    lines, letters = _records(spark, tables_dir, corpus)
    return common.one_corpus(C.sum_half_totals(common.assigned_rows(lines, letters)))


def count_trigrams(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """``trigram, r0, r1`` for every trigram with at least one valid row."""
    return common.one_corpus(common.corpus_counts(spark, tables_dir, corpus))


def corpus_total(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """One row ``n``: all valid occurrences of the corpus (0 when none)."""
    counts = common.corpus_counts(spark, tables_dir, corpus)
    return counts.agg(F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n"))


def unpivot_halves(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """One row per half a trigram occurs in: its count there and in the other half."""
    return common.one_corpus(E.unpivot_halves(common.corpus_counts(spark, tables_dir, corpus)))


def _stats(spark, tables_dir, corpus, loaded_before: datetime | None = None):
    counts = common.corpus_counts(spark, tables_dir, corpus, loaded_before)
    return E.held_out_stats(E.unpivot_halves(counts))


def held_out_stats(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """n_r and t_r per half and count r > 0: how many trigrams have count r in
    the half, and their total count in the other half."""
    return common.one_corpus(_stats(spark, tables_dir, corpus))


def merge_held_out_stats(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                         shards: int = 4) -> DataFrame:
    """Statistics computed per shard of complete trigrams (sharded by first
    word) and added up; equal to ``held_out_stats``."""
    counts = common.corpus_counts(spark, tables_dir, corpus)
    shard = F.pmod(F.xxhash64(F.substring_index("trigram", " ", 1)), F.lit(shards)).alias("shard")
    per_shard = E.held_out_stats(E.unpivot_halves(counts), shard)
    return common.one_corpus(E.merge_held_out_stats(per_shard.drop("shard")))


def attach_stats(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Every trigram-half row with the statistics of its half and count."""
    counts = common.corpus_counts(spark, tables_dir, corpus)
    halves = E.unpivot_halves(counts)
    return common.one_corpus(E.attach_stats(halves, E.held_out_stats(halves)))


def check_stats(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                stale_before: datetime = common.DEFAULT_CUTOFF, strict: bool = False) -> DataFrame:
    """Keys of the current halves missing from, or repeated in, statistics
    stored from the lines loaded before ``stale_before``; in strict mode
    any such key fails the run.  Both versions come from one count pass."""
    lines, letters = _records(spark, tables_dir, corpus)
    versions = common.counts_before_and_all(lines, letters, stale_before)
    halves = E.unpivot_halves(versions.where(F.col("corpus") == "all"))
    stored = E.held_out_stats(E.unpivot_halves(versions.where(F.col("corpus") == "before")))
    keys = ["half", "r"]
    problems = E.check_stats(halves.drop("corpus").withColumn("corpus", F.lit(corpus)),
                             stored.drop("corpus").withColumn("corpus", F.lit(corpus)))
    if strict:
        E.require_sound_stats(problems)
    return problems.select(*keys, "problem")


def pool_stats(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Per trigram, the summed t_r and n_r of its one or two halves: the
    numerator and denominator sums of its estimate."""
    counts = common.materialize(common.corpus_counts(spark, tables_dir, corpus))
    stats = common.materialize(E.held_out_stats(E.unpivot_halves(counts)))
    return common.one_corpus(E.pooled_counts(counts, stats, E.has_large_counts(stats)).select(
        "corpus", "trigram", "t_sum", "n_sum"))


def deleted_estimate(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """``trigram, p`` for every trigram seen in either half."""
    return common.one_corpus(common.scored(common.corpus_counts(spark, tables_dir, corpus)))


def split_words(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """The knowledge base: context words w1, w2, continuation w3 and p."""
    return common.one_corpus(common.corpus_kb(spark, tables_dir, corpus))


def sort_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                        output_root: str | None = None) -> DataFrame:
    """The knowledge base with its 1-based position in global order.

    The sort runs once, range-partitioned, into a Parquet copy; positions
    come from file and row order of that copy.
    """
    path = (output_root or new_run_root(spark, "sorted")).rstrip("/") + "/kb"
    sinks.write_sorted_stage(common.corpus_kb(spark, tables_dir, corpus), path)
    return common.one_corpus(sinks.read_with_positions(spark, path, schemas.KNOWLEDGE_BASE))


def format_entries(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Each entry with its text line 'w1 w2 w3<TAB>p' (p in Java notation)."""
    kb = common.corpus_kb(spark, tables_dir, corpus)
    return kb.select("w1", "w2", "w3", entry_line().alias("line"))


def top_next_words(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT, k: int = 5) -> DataFrame:
    """The k most probable continuations of every context, ties by w3."""
    return common.one_corpus(R.top_next_words(common.corpus_kb(spark, tables_dir, corpus), k))


def normalize_context_probabilities(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Joint p turned into next-word probabilities q summing to one per context."""
    kb = common.corpus_kb(spark, tables_dir, corpus)
    return common.one_corpus(R.normalize_context_probabilities(kb))


def context_fanout(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Per context: number of continuations, their summed and largest p."""
    return common.one_corpus(R.context_sums(common.corpus_kb(spark, tables_dir, corpus)))


def top_contexts_by_occurrences(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                                k: int = 100) -> DataFrame:
    """The k contexts (first two words) with the most valid occurrences.

    Per-context sums aggregate partially; the global top-k is Spark's
    distributed take-ordered, which keeps k rows per task.
    """
    counts = common.corpus_counts(spark, tables_dir, corpus)
    t = F.col("trigram")
    per = (counts.groupBy(F.substring_index(t, " ", 1).alias("w1"),
                          F.substring_index(F.substring_index(t, " ", 2), " ", -1).alias("w2"))
           .agg(F.sum(F.col("r0") + F.col("r1")).cast("bigint").alias("occurrences"),
                F.count(F.lit(1)).cast("bigint").alias("trigrams")))
    top = per.orderBy(F.desc("occurrences"), utf16_key("w1"), utf16_key("w2")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("occurrences"), utf16_key("w1"), utf16_key("w2"))
    # ``top`` holds at most k rows, so numbering them in one partition is cheap.
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "w1", "w2", "occurrences", "trigrams")


def zero_probability_trigrams(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Entries with p = 0, with their counts in both halves."""
    counts = common.materialize(common.corpus_counts(spark, tables_dir, corpus))
    stats = common.materialize(E.held_out_stats(E.unpivot_halves(counts)))
    zero = E.pooled_counts(counts, stats, E.has_large_counts(stats)).where("t_sum = 0")
    t = F.col("trigram")
    return zero.select(F.substring_index(t, " ", 1).alias("w1"),
                         F.substring_index(F.substring_index(t, " ", 2), " ", -1).alias("w2"),
                         F.substring_index(t, " ", -1).alias("w3"), "r0", "r1")


def total_count_histogram(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Frequency of frequencies of whole-corpus counts r0 + r1."""
    counts = common.corpus_counts(spark, tables_dir, corpus)
    return (counts.groupBy((F.col("r0") + F.col("r1")).cast("bigint").alias("total"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trigrams")))


def half_balance(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Records, occurrences and trigrams of each half; both halves always."""
    lines, letters = _records(spark, tables_dir, corpus)
    per_trigram = common.assigned_rows(lines, letters).groupBy("trigram", "half").agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences"))
    per_half = per_trigram.groupBy("half").agg(
        F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"),
        F.count_if(F.col("occurrences") > 0).alias("trigrams"))
    both = spark.createDataFrame([(0,), (1,)], "half int")
    return (both.join(per_half, "half", "left")
            .select("half",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
                    F.coalesce("trigrams", F.lit(0)).cast("bigint").alias("trigrams")))


def knowledge_base_drift(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                         cutoff: datetime = common.DEFAULT_CUTOFF) -> DataFrame:
    """p before (lines loaded before ``cutoff``) and after (all lines).

    Both knowledge bases come from one scan and one trigram shuffle, scored
    together with the version as the corpus key.
    """
    lines, letters = _records(spark, tables_dir, corpus)
    kb = R.split_words(common.scored(common.counts_before_and_all(lines, letters, cutoff)))

    def version(name):
        return F.max(F.when(F.col("corpus") == name, F.col("p")))

    return kb.groupBy("w1", "w2", "w3").agg(version("before").alias("p_old"), version("all").alias("p_new"))


def check_estimation_invariants(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                                strict: bool = True) -> DataFrame:
    """The laws of deleted estimation, one pass-or-fail row each; in strict
    mode a failed law fails the run."""
    lines, letters = _records(spark, tables_dir, corpus)
    parsed = C.parse_lines(lines, letters)
    counts = common.materialize(C.count_trigrams(C.split_corpus(parsed)))
    halves = E.unpivot_halves(counts)
    stats = common.materialize(E.held_out_stats(halves))
    joined = E.attach_stats(halves, stats)
    probs = E.score_counts(counts, stats)
    zero = F.lit(0).cast("bigint")
    one = (parsed.agg(F.coalesce(F.sum("occurrences"), zero).alias("parsed_sum"))
           .crossJoin(counts.agg(
               F.coalesce(F.sum(F.col("r0") + F.col("r1")), zero).alias("n"),
               F.count_if(F.col("r0") + F.col("r1") > 0).alias("seen")))
           .crossJoin(stats.agg(F.coalesce(F.sum(F.col("r") * F.col("n_r")), zero).alias("stats_sum"),
                                F.coalesce(F.sum("n_r"), zero).alias("n_r_sum")))
           .crossJoin(halves.agg(F.count(F.lit(1)).alias("halves")))
           .crossJoin(joined.agg(F.count(F.lit(1)).alias("joined")))
           .crossJoin(probs.agg(F.count(F.lit(1)).alias("probs"),
                                F.coalesce(F.min((F.col("p") >= 0) & (F.col("p") <= 1)), F.lit(True))
                                .alias("unit"))))
    checks = one.select(F.expr(
        "stack(6, 'n_is_parsed_sum', n = parsed_sum, 'n_is_stats_sum', n = stats_sum, "
        "'halves_is_n_r_sum', halves = n_r_sum, 'joined_is_halves', joined = halves, "
        "'probs_is_seen_trigrams', probs = seen, 'p_in_unit_interval', unit) AS (check, passed)"))
    rows = checks.collect()
    failed = [r.check for r in rows if not r.passed]
    if strict and failed:
        raise RuntimeError(f"deleted estimation laws broken: {failed}")
    return spark.createDataFrame([tuple(r) for r in rows], "check string, passed boolean")


def year_window_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT,
                               first_year: int = 1900, last_year: int = 1999) -> DataFrame:
    """The knowledge base estimated only from records of the publication
    years ``first_year`` to ``last_year``, to compare the continuations of
    different eras.  Halves, statistics and N are those of the window."""
    lines, letters = _records(spark, tables_dir, corpus)
    rows = C.parse_lines(lines, letters, with_year=True)
    rows = rows.where(F.col("year").between(first_year, last_year)).drop("year")
    return common.one_corpus(R.split_words(common.scored(C.count_trigrams(C.split_corpus(rows)))))


def context_entropy(spark: SparkSession, tables_dir: str, corpus: str = DEFAULT) -> DataFrame:
    """Per context with a positive probability mass: its continuations and
    the entropy in bits of its normalized next-word distribution q, to see
    how predictable each context is (0 when one continuation carries all
    the mass).  Aggregated partially, so a hot context is one row per task."""
    q = R.normalize_context_probabilities(common.corpus_kb(spark, tables_dir, corpus)).where(
        F.col("q").isNotNull())
    term = F.when(F.col("q") > 0, -F.col("q") * F.log2("q")).otherwise(F.lit(0.0))
    return common.one_corpus(
        q.groupBy("corpus", "w1", "w2").agg(F.count(F.lit(1)).cast("bigint").alias("continuations"),
                                            F.sum(term).alias("entropy_bits")))
