"""Readers of the delivered tables, always with a declared schema.

Paths are arguments: ``tables_dir`` is a folder holding one Parquet dataset
per table (``<tables_dir>/<name>.parquet``), either a single file or a
folder, optionally partitioned by ``corpus``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.lines import check_letter_regex


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table, read with its declared schema (no inference),
    columns in declared order also when stored partitioned by a column."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_lines")


def select_corpus(lines: DataFrame, corpus: str) -> DataFrame:
    """Rows of one corpus, compared exactly.

    The equality filter reaches the scan: on storage partitioned by corpus
    it prunes every other corpus's folder, on plain Parquet it is a pushed
    row-group filter.  An unknown corpus gives no rows.
    """
    return lines.where(F.col("corpus") == F.lit(corpus))


def read_ngram_records(lines: DataFrame, corpus: str) -> DataFrame:
    """Stored records of one corpus, ``record_id`` and ``line`` unchanged."""
    return select_corpus(lines, corpus).select("record_id", "line")


@dataclass(frozen=True)
class CorpusSetting:
    corpus: str
    letter_regex: str
    language: str | None
    gram_size: int | None
    enabled: bool


def load_settings(spark: SparkSession, tables_dir: str) -> list[CorpusSetting]:
    """The run configuration: one entry per row of ``corpus_settings``.

    The table holds one row per configured corpus, so it is read on the
    driver; every letter setting is checked to be a one-character pattern.
    """
    rows = (read_table(spark, tables_dir, "corpus_settings")
            .select("corpus", "letter_regex", "language", "gram_size", "enabled")
            .collect())
    seen: set[str] = set()
    out = []
    for r in rows:
        if r.corpus in seen:
            raise ValueError(f"corpus {r.corpus!r} is configured twice")
        seen.add(r.corpus)
        if r.gram_size is not None and r.gram_size != 3:
            raise ValueError(f"corpus {r.corpus!r}: only 3-grams are supported")
        out.append(CorpusSetting(r.corpus, check_letter_regex(r.letter_regex),
                                 r.language, r.gram_size, bool(r.enabled)))
    return out


def letters_of(settings: list[CorpusSetting], enabled_only: bool = False) -> dict[str, str]:
    """Map corpus name to its letter pattern."""
    return {s.corpus: s.letter_regex for s in settings if s.enabled or not enabled_only}


def letter_for(settings: list[CorpusSetting], corpus: str) -> str:
    for s in settings:
        if s.corpus == corpus:
            return s.letter_regex
    raise ValueError(f"corpus {corpus!r} has no row in corpus_settings")
