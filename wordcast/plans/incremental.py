"""Incremental maintenance: merge new deliveries into stored half totals
and refresh the knowledge bases from them.

The stored totals are kept in parts, one for each UTC day of loads, and the
table is their sum.  A ledger remembers which rows every part was counted from,
by their number and a checksum of them.  A run recounts the parts whose
rows have changed and leaves all others alone, so each row counts exactly once,
however often a run is retried and whenever its row arrived.  Withdrawn files
are parts of their own with negative totals.

A new part becomes visible with the ledger version that names it, written last.
Knowledge bases are recomputed from the totals, never from all history.  Where
several days are merged in turn, their lines are counted in one pass and the
trigrams brought together once for all days, so a day costs no shuffle of them.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.text import utc_day, utf16_key
from wordcast.operators import corpus as C
from wordcast.operators import ranking as R
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks, stages, tables

PART = "corpus string, trigram string, half int, occurrences bigint, records bigint, part string, run string"
STEPS = "corpus string, trigram string, r0 bigint, r1 bigint, since string, until string"
DAY, WITHDRAWN = "day ", "withdrawn "


def half_totals(lines: DataFrame, letters: dict[str, str]) -> DataFrame:
    """Half totals per (corpus, trigram, half) of some delivered lines."""
    return C.sum_half_totals(common.assigned_rows(lines, letters))


def kb_from_totals(totals: DataFrame) -> DataFrame:
    """Knowledge bases of every corpus in a half totals table."""
    return R.split_words(common.scored(C.count_trigrams(totals)))


def read_ledger(spark: SparkSession, root: str) -> tuple[int, dict[str, dict[str, str]]]:
    """Newest version of the ledger, 0 when there is none, and its parts:
    ``{part: {"rows": what it was counted from, "run": folder}}``."""
    folder = stages.stage_path(root, "ledger")
    for name in sorted(stages.child_names(spark, folder), reverse=True):
        try:
            found = stages.read_json_marker(spark, f"{folder}/{name}")
        except json.JSONDecodeError:
            found = None  # a run stopped while writing it
        if found is not None:
            return int(name), found
    return 0, {}


def _write_ledger(spark: SparkSession, root: str, parts: dict[str, dict[str, str]]) -> None:
    folder = stages.stage_path(root, "ledger")
    newest = max(map(int, stages.child_names(spark, folder)), default=0)
    stages.write_json_marker(spark, f"{folder}/{newest + 1:012d}", parts)


def _day_part() -> Column:
    return F.concat(F.lit(DAY), utc_day("loaded_at").cast("string"))


def changed_parts(lines: DataFrame, part: Column, letters: dict[str, str], ledger: dict) -> dict[str, str]:
    """Parts whose rows differ from those the ledger knows, with their new
    state.  One row per part comes back."""
    keys = F.xxhash64("record_id", "corpus", "source_file", "line").cast("decimal(38,0)")
    found = lines.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), F.sum(keys).alias("keys")).collect()
    alphabets = json.dumps(letters, sort_keys=True)
    states = {r.part: f"{r.rows} {r['keys']} {alphabets}" for r in found}
    return {p: s for p, s in sorted(states.items()) if ledger.get(p, {}).get("rows") != s}


def count_parts(spark: SparkSession, root: str, lines: DataFrame, part: Column, letters: dict[str, str],
                changed: dict[str, str], sign: int = 1) -> str:
    """Count the ``changed`` parts of ``lines`` in one pass; returns the run
    whose folder holds them, which nothing reads before the ledger names it."""
    run = uuid.uuid4().hex
    rows = lines.withColumn("part", part).where(F.col("part").isin(list(changed)))
    parsed = C.split_corpus(C.parse_lines(rows, letters, keep=("corpus", "part")))
    (parsed.groupBy("corpus", "trigram", "half", "part")
     .agg((F.sum("occurrences") * sign).cast("bigint").alias("occurrences"),
          (F.count(F.lit(1)) * sign).cast("bigint").alias("records"))
     .withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{stages.stage_path(root, 'parts')}/{run}"))
    return run


def enter_parts(spark: SparkSession, root: str, changed: dict[str, str], run: str) -> None:
    """Merge counted parts into the totals by naming them in the ledger."""
    _, ledger = read_ledger(spark, root)
    _write_ledger(spark, root, ledger | {p: {"rows": s, "run": run} for p, s in changed.items()})


def store_parts(spark: SparkSession, root: str, lines: DataFrame, part: Column, letters: dict[str, str],
                changed: dict[str, str], sign: int = 1) -> None:
    """Count the ``changed`` parts of ``lines`` and enter them in the ledger."""
    if changed:
        enter_parts(spark, root, changed, count_parts(spark, root, lines, part, letters, changed, sign))


def _read_parts(spark: SparkSession, root: str, runs: set[str]) -> DataFrame:
    return spark.read.schema(PART).parquet(*(f"{stages.stage_path(root, 'parts')}/{run}" for run in sorted(runs)))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals: the sum of all parts in the ledger.  A trigram whose
    records were all withdrawn is gone; one with a zero total stays."""
    _, ledger = read_ledger(spark, root)
    if not ledger:
        return spark.createDataFrame([], schemas.HALF_TOTALS)
    # One row per day of loads or withdrawn file.
    valid = spark.createDataFrame([(p, entry["run"]) for p, entry in ledger.items()], "part string, run string")
    rows = _read_parts(spark, root, {entry["run"] for entry in ledger.values()})
    return (rows.join(F.broadcast(valid), ["part", "run"], "left_semi").groupBy("corpus", "trigram", "half")
            .agg(F.sum("occurrences").cast("bigint").alias("occurrences"), F.sum("records").alias("records"))
            .where(F.col("records") > 0).drop("records"))


def store_counts_by_step(spark: SparkSession, root: str, changed: list[str], run: str) -> DataFrame:
    """The counts of every trigram after each step, where the steps merge the
    ``changed`` parts, counted in ``run``, into the totals of the ledger by name.

    Counts ``r0, r1`` hold from the step that merges part ``since`` until before
    that of part ``until``, so a trigram has one row for each step that changes it.
    """
    _, ledger = read_ledger(spark, root)
    moves = [(part, entry["run"], "", 1) for part, entry in ledger.items()]
    # A part that was merged before is replaced.
    moves += [(part, ledger[part]["run"], part, -1) for part in changed if part in ledger]
    moves += [(part, run, part, 1) for part in changed]
    # One or two rows per day of loads or withdrawn file.
    valid = F.broadcast(spark.createDataFrame(moves, "part string, run string, since string, sign int"))
    rows = _read_parts(spark, root, {m[1] for m in moves}).join(valid, ["part", "run"]).repartition("corpus", "trigram")

    def half(h: int, value: str) -> Column:
        return F.sum(F.when(F.col("half") == h, F.col(value) * F.col("sign")).otherwise(F.lit(0))).cast("bigint")

    steps = rows.groupBy("corpus", "trigram", "since").agg(
        *(half(h, value).alias(f"{value}{h}") for h in (0, 1) for value in ("occurrences", "records")))
    order = Window.partitionBy("corpus", "trigram").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def count(h: int) -> Column:
        return F.when(F.sum(f"records{h}").over(so_far) > 0, F.sum(f"occurrences{h}").over(so_far)).otherwise(F.lit(0))

    path = f"{stages.stage_path(root, 'steps')}/{run}"
    (steps.select("corpus", "trigram", *(count(h).cast("bigint").alias(f"r{h}") for h in (0, 1)), "since",
                  F.lead("since").over(order).alias("until"))
     .write.mode("errorifexists").parquet(path))
    return spark.read.schema(STEPS).parquet(path)


def counts_after(steps: DataFrame, part: str) -> DataFrame:
    """Counts of all trigrams after the step of ``store_counts_by_step`` that merges ``part``."""
    valid = (F.col("since") <= part) & (F.col("until").isNull() | (F.col("until") > part))
    return steps.where(valid).select("corpus", "trigram", "r0", "r1")


def publish_knowledge_bases(spark: SparkSession, root: str, counts: DataFrame | None = None) -> None:
    """Publish the knowledge bases of the stored totals, unless the newest
    published version already comes from them.  ``counts`` are the trigram
    counts of these totals where they are stored already.

    A published version carries the number of the ledger version it was
    computed from, so a run that stopped between merging and publishing
    publishes on its next start.
    """
    version, _ = read_ledger(spark, root)
    published = sinks.latest_version(spark, root, "knowledge_bases")
    if published is None or sinks.version_of(published) != version:
        kb = kb_from_totals(read_totals(spark, root)) if counts is None else R.split_words(common.scored(counts, materialized=True))
        sinks.publish_table(kb, root, "knowledge_bases", version)


def _update_withdrawn(spark: SparkSession, root: str, lines: DataFrame, letters: dict[str, str],
                      files: tuple[str, ...] = ()) -> None:
    """Take back all rows of ``files`` and of those withdrawn before, also
    rows that arrived since."""
    _, ledger = read_ledger(spark, root)
    files = sorted({*files, *(p.removeprefix(WITHDRAWN) for p in ledger if p.startswith(WITHDRAWN))})
    if files:
        part, rows = F.concat(F.lit(WITHDRAWN), "source_file"), lines.where(F.col("source_file").isin(files))
        store_parts(spark, root, rows, part, letters, changed_parts(rows, part, letters, ledger), sign=-1)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, str]]:
    letters = common.enabled_letters(spark, tables_dir)
    return tables.read_lines(spark, tables_dir).where(F.col("corpus").isin(sorted(letters))), letters


def merge_new_deliveries(spark: SparkSession, tables_dir: str, cutoff: datetime = common.DEFAULT_CUTOFF,
                         output_root: str | None = None) -> DataFrame:
    """Store the totals of lines loaded before ``cutoff``, then merge those
    loaded from it on; returns the stored table after the merge, which covers
    every line whatever was stored before."""
    root = output_root or new_run_root(spark, "totals")
    lines, letters = _inputs(spark, tables_dir)
    early = lines.where(F.col("loaded_at") < F.lit(cutoff))
    _, ledger = read_ledger(spark, root)
    if not ledger:
        store_parts(spark, root, early, _day_part(), letters, changed_parts(early, _day_part(), letters, ledger))
        _, ledger = read_ledger(spark, root)
    store_parts(spark, root, lines, _day_part(), letters, changed_parts(lines, _day_part(), letters, ledger))
    _update_withdrawn(spark, root, lines, letters)
    return read_totals(spark, root)


def refresh_knowledge_base(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Process deliveries day by day (UTC day of loaded_at, oldest first):
    merge each day's totals, then recompute and publish every enabled
    corpus's knowledge base.  A rerun resumes at the first day whose rows are
    not all merged.  Returns the knowledge bases after the last day."""
    root = output_root or new_run_root(spark, "refresh")
    lines, letters = _inputs(spark, tables_dir)
    _, ledger = read_ledger(spark, root)
    changed = changed_parts(lines, _day_part(), letters, ledger)
    if changed:
        _update_withdrawn(spark, root, lines, letters)
        first, last = (datetime.fromisoformat(p.removeprefix(DAY)).replace(tzinfo=timezone.utc) for p in (min(changed), max(changed)))
        # A range of the stored column, which the scan can use to skip files.
        days = lines.where((F.col("loaded_at") >= F.lit(first)) & (F.col("loaded_at") < F.lit(last + timedelta(days=1))))
        run = count_parts(spark, root, days, _day_part(), letters, changed)
        steps = store_counts_by_step(spark, root, list(changed), run)
        for part, state in changed.items():
            enter_parts(spark, root, {part: state}, run)
            publish_knowledge_bases(spark, root, counts_after(steps, part))
    publish_knowledge_bases(spark, root)
    return sinks.read_published(spark, root, "knowledge_bases", schemas.KNOWLEDGE_BASE)


def withdraw_deliveries(spark: SparkSession, tables_dir: str, source_files: tuple[str, ...] = (),
                        output_root: str | None = None) -> DataFrame:
    """Take delivered files back out of the stored totals and republish the
    knowledge bases, which then equal a build without those files.

    Only the withdrawn rows are counted, to be subtracted.  By default the last
    file by name of each enabled corpus is withdrawn.
    """
    root = output_root or new_run_root(spark, "withdraw")
    lines, letters = _inputs(spark, tables_dir)
    merge_new_deliveries(spark, tables_dir, output_root=root)
    if not source_files:
        last = lines.groupBy("corpus").agg(F.max_by("source_file", utf16_key("source_file")).alias("file"))
        source_files = tuple(r.file for r in last.collect())
    _update_withdrawn(spark, root, lines, letters, source_files)
    publish_knowledge_bases(spark, root)
    return sinks.read_published(spark, root, "knowledge_bases", schemas.KNOWLEDGE_BASE)
