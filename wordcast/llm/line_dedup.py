"""Drop lines that many documents share.

The lines seen so far are kept as sorted runs of (line hash, documents), on
levels like those of a log-structured merge tree.  A new batch of documents
is merged against the runs: hashes already known to be common are left out,
the rest become a run of their own.  When a level is full, its runs are
merged into one run of the next level.  All runs share one bucketing, so
these merges need no shuffle of stored runs.

A line is known by the 64-bit hash of its key (stripped, A-Z lower-cased).
Among 10^12 different lines and 10^6 common ones, the odds that any rare line
shares the hash of a common one are about 5 %.
"""

from __future__ import annotations

import string
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordcast.llm.storage import stored
from wordcast.session import new_run_root

SPACES = " \t\n\x0b\x0c\r"


class LineRuns:
    """Levelled sorted runs of line hashes with the documents that hold them."""

    def __init__(self, spark: SparkSession, min_docs: int, runs_per_level: int = 2):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.root = new_run_root(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.tables: list[str] = []

    def _write_run(self, counts: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.write.option("path", f"{self.root}/{name}").format("parquet")
         .bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name))
        self.tables.append(name)
        return self.spark.table(name)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        """Merge joins of the sorted runs, adding up documents."""
        rows = runs[0]
        for run in runs[1:]:
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            rows = rows.join(run.withColumnRenamed("docs", "more"), "line", "full").select("line", docs.alias("docs"))
        return rows

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row ``line`` for each document and different line."""
        new = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        for run in (r for level in self.levels for r in level):
            new = new.join(run.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        self.levels[0].append(self._write_run(new))
        for i, level in enumerate(self.levels):
            if len(level) < self.runs_per_level:
                break
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write_run(self._merged(level)))
            self.levels[i] = []

    def common(self) -> DataFrame:
        """The hashes ``line`` found in at least ``min_docs`` documents."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs).select("line")

    def forget(self) -> None:
        """Take the runs out of the catalog, where they are needed for their bucketing only."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")


def _line_hashes(text):
    """Hash of each line's key; null for lines without a key."""
    def hashed(line):
        key = F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)
        return F.when(key != "", F.xxhash64(key))
    return F.transform(F.split(text, "\n", -1), hashed)


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(t, d):
        if d is None:
            return t
        gone = set(d)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)
    return pd.Series([kept(t, d) for t, d in zip(text, dropped)], dtype=object)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with every line removed that at least ``min_docs`` documents hold.

    Adds ``n_lines`` and ``n_dropped``; other columns pass through, except
    that columns of these two names are replaced.  Each row counts as one
    document, also when it repeats another or has no ``doc_id``.  A null or
    empty text is one empty line and becomes an empty text.  Lines of white
    space only are never dropped.
    """
    # Rows are recognised by id and text: equal rows lose the same lines.
    columns, text = docs.columns, F.coalesce("text", F.lit(""))
    docs = docs.select(F.struct("*").alias("document"), "doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    row = ["doc_id", "text_hash"]
    lines = stored(docs.select(*row, _line_hashes(F.col("text")).alias("lines"),
                               F.pmod(F.xxhash64(*row), F.lit(batches)).alias("batch")), "line-hashes")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch)
                 .select(F.explode(F.array_distinct("lines")).alias("line")).where("line IS NOT NULL"))
    common = stored(runs.common(), "common-lines")
    runs.forget()
    dropped = (lines.select(*row, F.posexplode("lines").alias("at", "line"))
               .join(common, "line", "left_semi")
               .groupBy(*row).agg(F.collect_set("at").alias("dropped")))
    joined = docs.alias("d").join(dropped.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc_id"))
                                  & (F.col("d.text_hash") == F.col("g.text_hash")), "left")
    n_lines = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    new = {"text": _without_lines("text", "dropped"), "n_lines": n_lines.cast("long"),
           "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    return joined.select(*(new.get(c, F.col("document")[c]).alias(c) for c in columns),
                         *(new[c].alias(c) for c in ("n_lines", "n_dropped") if c not in columns))
