"""Writers of the ordered knowledge base and of published tables.

``write_ordered_text`` writes the 'w1 w2 w3<TAB>p' lines either as one
file or as many part files whose name order is the global order.  Global
positions are computed from a sorted Parquet copy: Spark names part files
by task index, range partitioning gives task i the i-th range, and each
row keeps its index within its file, so position = rows in earlier files
plus the row index, with no single-task numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.text import entry_line
from wordcast.operators.ranking import kb_order


def write_ordered_text(kb: DataFrame, path: str, single_file: bool = True,
                       with_corpus: bool = False) -> None:
    """Write the knowledge base as ordered text lines; refuses an existing path.

    One file needs one writing task, as a single ordered file always does;
    for large outputs use ``single_file=False``, which sorts and writes in
    parallel.  With ``with_corpus`` the output is one folder per corpus.
    """
    keys = kb_order(with_corpus)
    ordered = kb.repartition(1).sortWithinPartitions(*keys) if single_file else kb.orderBy(*keys)
    cols = [entry_line().alias("value")]
    if with_corpus:
        ordered.select("corpus", *cols).write.mode("errorifexists").partitionBy("corpus").text(path)
    else:
        ordered.select(*cols).write.mode("errorifexists").text(path)


def write_sorted_stage(kb: DataFrame, path: str, with_corpus: bool = False) -> None:
    """The knowledge base in global order as Parquet part files."""
    kb.orderBy(*kb_order(with_corpus)).write.mode("errorifexists").parquet(path)


def read_with_positions(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sorted Parquet stage and number its rows 1.. in file-name order."""
    rows = (spark.read.schema(schema).parquet(path)
            .select("*", F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.row_index").alias("_row")))
    per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per part file: bounded by the number of write tasks.
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (rows.join(F.broadcast(offsets), "_file")
            .withColumn("position", (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
            .drop("_file", "_row", "_offset"))


def version_of(folder: str) -> int:
    """The version number of a version folder ``.../v=<n>[-<attempt>]``."""
    return int(folder.rsplit("v=", 1)[1].split("-")[0])


def _version_names(spark: SparkSession, root: str, name: str) -> tuple[list[str], object, object]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return [], base, fs
    names = [st.getPath().getName() for st in fs.listStatus(base)
             if st.isDirectory() and st.getPath().getName().startswith("v=")]
    return names, base, fs


def publish_table(df: DataFrame, root: str, name: str, version: int) -> str:
    """Write version ``version`` of a published table.

    Each version is its own folder and becomes visible only when Spark's
    commit marker ``_SUCCESS`` is written, after all data files; readers
    take the newest complete version, so they never see a half-written or
    mixed table.  A version whose earlier write stopped halfway is written
    again as a new attempt folder beside it.  Returns the folder written.
    """
    spark = df.sparkSession
    names, _, _ = _version_names(spark, root, name)
    label = f"v={version:012d}"
    attempts = [n for n in names if n == label or n.startswith(label + "-")]
    folder = f"{root.rstrip('/')}/{name}/{label}" + (f"-{len(attempts) + 1}" if attempts else "")
    df.write.mode("errorifexists").parquet(folder)
    return folder


def latest_version(spark: SparkSession, root: str, name: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest complete version of a published table; a
    version is complete when ``marker`` (written last) exists in it."""
    names, base, fs = _version_names(spark, root, name)
    jvm = spark.sparkContext._jvm

    def order(n: str) -> tuple[int, int]:
        head, _, attempt = n[2:].partition("-")
        return int(head), int(attempt or 1)

    for n in sorted(names, key=order, reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(base, f"{n}/{marker}")):
            return f"{root.rstrip('/')}/{name}/{n}"
    return None


def next_version(spark: SparkSession, root: str, name: str) -> int:
    """One above every version present, complete or not."""
    names, _, _ = _version_names(spark, root, name)
    return max((int(n[2:].split("-")[0]) for n in names), default=0) + 1


def read_published(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    folder = latest_version(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.schema(schema).parquet(folder)


def complete_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of all complete versions of a table, oldest first; the newest
    attempt of each."""
    names, base, fs = _version_names(spark, root, name)
    jvm, found = spark.sparkContext._jvm, {}
    for n in sorted(names, key=lambda n: int(n[2:].partition("-")[2] or 1)):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(base, f"{n}/_SUCCESS")):
            found[version_of(n)] = f"{root.rstrip('/')}/{name}/{n}"
    return [found[v] for v in sorted(found)]


def upsert_rows(df: DataFrame, root: str, name: str) -> None:
    """Add the rows of ``df`` to a stored table, replacing those with the same keys.

    Only the new rows are written, as the table's next version; ``read_upserted`` takes
    the newest row of each key.
    """
    version = next_version(df.sparkSession, root, name)
    publish_table(df.withColumn("version", F.lit(version)), root, name, version)


def read_upserted(spark: SparkSession, root: str, name: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table that ``upsert_rows`` keeps."""
    rows = spark.read.parquet(*complete_versions(spark, root, name))
    values = [c for c in rows.columns if c not in (*keys, "version")]
    newest = F.max_by(F.struct(*values), "version").alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, *(F.col("newest")[c].alias(c) for c in values))
