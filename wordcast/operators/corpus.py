"""Filtering, parsing, splitting and counting of delivered trigram records.

Shapes (see ``wordcast.schemas``):

* records   ``record_id, line`` (plus any passthrough columns)
* parsed    ``record_id, corpus, trigram, occurrences``
* assigned  parsed plus ``half``
* half totals ``corpus, trigram, half, occurrences``
* counts    ``corpus, trigram, r0, r1``
* total     ``corpus, n``

The one large shuffle of a build is the grouping by trigram in
``count_trigrams``; Spark aggregates partially before it, so a trigram that
holds a large share of all rows leaves every map task as one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions import lines as L


def filter_trigrams(records: DataFrame, letter: str) -> DataFrame:
    """Records whose line is valid for the alphabet ``letter``; rows unchanged.
    A valid line whose count exceeds 64 bits fails the job."""
    return records.where(L.is_valid_line(letter)).where(L.count_of() >= 0)


def parse_records(records: DataFrame, letter: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records as ``record_id, trigram, occurrences`` (plus ``keep``).

    Year, pages and books are dropped; zero counts are kept.
    """
    return (records.where(L.is_valid_line(letter))
            .select("record_id", *keep, L.trigram_of().alias("trigram"), L.count_of().alias("occurrences")))


def parse_lines(lines: DataFrame, letters: Mapping[str, str],
                keep: tuple[str, ...] = ("corpus",), with_year: bool = False) -> DataFrame:
    """Valid rows of several corpora, each checked against its own alphabet.

    ``letters`` maps corpus to letter pattern; rows of other corpora are
    dropped.  The corpus filter is a literal IN list, so it reaches the scan.
    """
    names = sorted(letters)
    rows = lines.where(F.col("corpus").isin(names)) if names else lines.where(F.lit(False))
    rows = rows.where(L.is_valid_for_corpus(letters))
    cols = ["record_id", *keep, L.trigram_of().alias("trigram")]
    if with_year:
        cols.append(L.year_of().alias("year"))
    cols.append(L.count_of().alias("occurrences"))
    return rows.select(*cols)


def split_corpus(parsed: DataFrame) -> DataFrame:
    """Add ``half``: 0 for odd non-negative keys, 1 otherwise (truncated %)."""
    return parsed.withColumn("half", L.half_of("record_id"))


def sum_half_totals(*parts: DataFrame) -> DataFrame:
    """Occurrences per (corpus, trigram, half).

    Inputs may be assigned rows or already summed half totals, in any mix,
    so shards summed separately merge into the same result.
    """
    cols = ["corpus", "trigram", "half", "occurrences"]
    rows = parts[0].select(*cols)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*cols))
    return (rows.groupBy("corpus", "trigram", "half")
            .agg(F.sum("occurrences").cast("bigint").alias("occurrences")))


def count_trigrams(assigned: DataFrame) -> DataFrame:
    """One row per trigram with its counts ``r0`` and ``r1`` in the two halves.

    Accepts assigned rows or half totals; a missing half counts 0.
    """
    occ = F.col("occurrences")
    return (assigned.groupBy("corpus", "trigram")
            .agg(F.sum(F.when(F.col("half") == 0, occ).otherwise(F.lit(0))).cast("bigint").alias("r0"),
                 F.sum(F.when(F.col("half") == 1, occ).otherwise(F.lit(0))).cast("bigint").alias("r1")))


def corpus_total(counts: DataFrame) -> DataFrame:
    """N per corpus: every occurrence that passed the filter."""
    return (counts.groupBy("corpus")
            .agg(F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n")))
