"""Audits of the delivered lines: validity, repeats, volume, and ingestion.

Validity of a row is always judged with its own corpus's alphabet from
``corpus_settings``; rows of corpora without settings are never valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions import lines as L
from wordcast.operators.corpus import parse_lines
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import tables


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    letters = common.all_letters(spark, tables_dir)
    return tables.read_lines(spark, tables_dir).withColumn("valid", L.is_valid_for_corpus(letters))


def find_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once per corpus, with how alike the copies are."""
    lines = tables.read_lines(spark, tables_dir)
    cols = ["record_id", "line", "corpus", "source_file", "loaded_at"]
    # Repeated keys are found from the keys alone; only their rows carry text.
    repeated = (lines.groupBy("corpus", "record_id").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
                .select("corpus", "record_id"))
    return (lines.join(repeated, ["corpus", "record_id"], "left_semi").groupBy("corpus", "record_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 (F.count_distinct(F.col("line")) + F.max(F.col("line").isNull().cast("int")))
                 .cast("bigint").alias("distinct_lines"),
                 F.count_distinct(F.struct(*cols)).alias("_variants"))
            .where(F.col("copies") >= 2)
            .select("corpus", "record_id", "copies", "distinct_lines",
                    (F.col("_variants") == 1).alias("identical")))


def rejection_rate_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: rows, valid rows, rejected rows and the valid share."""
    rows = _flagged(spark, tables_dir)
    return (rows.groupBy("corpus")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if("valid").cast("bigint").alias("valid"))
            .withColumn("rejected", F.col("rows") - F.col("valid"))
            .withColumn("valid_share", F.col("valid") / F.col("rows")))


def yearly_occurrence_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records and occurrences per corpus and publication year."""
    letters = common.all_letters(spark, tables_dir)
    valid = parse_lines(tables.read_lines(spark, tables_dir), letters, with_year=True)
    return (valid.groupBy("corpus", "year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.sum("occurrences").cast("bigint").alias("occurrences")))


def source_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered chunk: rows, valid rows, occurrences, first and last load."""
    letters = common.all_letters(spark, tables_dir)
    rows = _flagged(spark, tables_dir).withColumn(
        "_occ", F.when(F.col("valid"), L.count_of()))
    return (rows.groupBy("corpus", "source_file")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if("valid").cast("bigint").alias("valid_rows"),
                 F.coalesce(F.sum("_occ"), F.lit(0)).cast("bigint").alias("occurrences"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def split_delivery(lines: DataFrame, letters: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected raw rows) of delivered lines; every
    input row lands in exactly one of the two."""
    flagged = lines.withColumn("_valid", L.is_valid_for_corpus(letters))
    accepted = flagged.where(F.col("_valid")).select(
        "record_id", "corpus", "source_file", "loaded_at",
        L.trigram_of().alias("trigram"),
        L.year_of().alias("year"),
        L.count_of().alias("occurrences"))
    rejected = flagged.where(~F.col("_valid")).select(
        "record_id", "corpus", "source_file", "loaded_at", "line")
    return accepted, rejected


def ingest_ngram_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Load delivered lines into a typed table partitioned by corpus and a
    quarantine table of rejects; returns the typed table read back.

    Each output scans the lines once; at scale that is cheaper than
    caching the raw lines between the two writes.
    """
    root = (output_root or new_run_root(spark, "ingest")).rstrip("/")
    accepted, rejected = split_delivery(tables.read_lines(spark, tables_dir),
                                        common.all_letters(spark, tables_dir))
    accepted.write.mode("errorifexists").partitionBy("corpus").parquet(f"{root}/trigram_counts")
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    typed = spark.read.schema(schemas.TRIGRAM_COUNTS).parquet(f"{root}/trigram_counts")
    return typed.select("record_id", "corpus", "source_file", "loaded_at", "trigram", "year", "occurrences")


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every row that fails validation, unchanged, to a quarantine
    table; returns it read back."""
    root = (output_root or new_run_root(spark, "quarantine")).rstrip("/")
    _, rejected = split_delivery(tables.read_lines(spark, tables_dir),
                                 common.all_letters(spark, tables_dir))
    # Not partitioned by corpus: a folder name would turn an empty one into null.
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    back = spark.read.schema(schemas.QUARANTINE).parquet(f"{root}/quarantine")
    return back.select("record_id", "corpus", "source_file", "loaded_at", "line")


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enabled corpus, trigram position (1 to 3) and valid word: its
    occurrences and the number of distinct trigrams holding it there, to
    audit alphabet settings and spot changes in how deliveries split words.

    Built from the trigram counts (one row per trigram), exploded into its
    three positions and aggregated partially, so a very frequent word is
    one row per task before the shuffle.
    """
    letters = common.enabled_letters(spark, tables_dir)
    counts = common.counts_of(tables.read_lines(spark, tables_dir), letters)
    t = F.col("trigram")
    words = F.array(F.substring_index(t, " ", 1), F.substring_index(F.substring_index(t, " ", 2), " ", -1),
                    F.substring_index(t, " ", -1))
    exploded = counts.select("corpus", (F.col("r0") + F.col("r1")).alias("n"),
                             F.posexplode(words).alias("pos", "word"))
    return (exploded.groupBy("corpus", (F.col("pos") + 1).cast("int").alias("position"), "word")
            .agg(F.sum("n").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).cast("bigint").alias("trigrams")))
