"""Reused folders: later cutoffs, late rows, retries, withdrawals, and builds
resumed after their input or an early stage has changed."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.plans import build, common, incremental
from wordcast.sources import sinks, tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def grow(spark, sf0001, scratch):
    """``grow(condition)`` makes a tables folder whose lines are those that
    meet the condition; each call replaces the link to the lines."""
    folder, made = f"{scratch}/tables", []
    os.makedirs(folder)
    os.symlink(f"{sf0001}/corpus_settings.parquet", f"{folder}/corpus_settings.parquet")

    def make(condition):
        made.append(f"{scratch}/lines-{len(made)}")
        tables.read_lines(spark, sf0001).where(condition).write.parquet(made[-1])
        link = f"{folder}/ngram_lines.parquet"
        os.symlink(made[-1], f"{link}.new")
        os.replace(f"{link}.new", link)
        return folder

    return make


def full_totals(spark, folder):
    letters = common.enabled_letters(spark, folder)
    return rows_of(incremental.half_totals(tables.read_lines(spark, folder), letters))


def test_totals_cover_every_row_once_whatever_was_merged_before(spark, grow, scratch):
    root = f"{scratch}/totals"
    half = F.pmod(F.hash("record_id"), F.lit(2)) == 0
    folder = grow(half)
    assert rows_of(incremental.merge_new_deliveries(spark, folder, output_root=root)) == full_totals(spark, folder)
    # Rows arrive on days that are merged already, and the cutoff moves.
    folder = grow(F.lit(True))
    later = datetime(2026, 3, 20, 7, tzinfo=timezone.utc)
    want = full_totals(spark, folder)
    assert rows_of(incremental.merge_new_deliveries(spark, folder, cutoff=later, output_root=root)) == want
    version, _ = incremental.read_ledger(spark, root)
    assert rows_of(incremental.merge_new_deliveries(spark, folder, output_root=root)) == want
    assert incremental.read_ledger(spark, root)[0] == version


def test_refresh_merges_late_rows_and_withdrawals_leave_no_trace(spark, grow, scratch):
    root = f"{scratch}/refresh"
    few_days = F.col("loaded_at") < F.lit(datetime(2026, 3, 4, tzinfo=timezone.utc))
    folder = grow(few_days & (F.pmod(F.hash("record_id"), F.lit(3)) > 0))
    incremental.refresh_knowledge_base(spark, folder, output_root=root)
    folder = grow(few_days)
    got = incremental.refresh_knowledge_base(spark, folder, output_root=root)
    assert rows_of(got) == rows_of(common.all_kbs(spark, folder))
    file = tables.read_lines(spark, folder).where("corpus = 'eng-books'").agg(F.min("source_file")).first()[0]
    want = rows_of(common.all_kbs(spark, grow(few_days & (F.col("source_file") != file))))
    folder = grow(few_days)
    for _ in range(2):
        got = incremental.withdraw_deliveries(spark, folder, (file, "never loaded"), output_root=root)
        assert rows_of(got) == want


def test_resume_recomputes_after_changed_input(spark, grow, scratch):
    root = f"{scratch}/build"
    folder = grow(F.pmod(F.hash("record_id"), F.lit(2)) == 0)
    build.build_knowledge_base(spark, folder, output_root=root)
    folder = grow(F.lit(True))
    got = build.resume_knowledge_base(spark, folder, output_root=root)
    assert rows_of(got) == rows_of(common.one_corpus(common.corpus_kb(spark, folder)))


def test_resume_recomputes_whatever_follows_a_missing_stage(spark, sf0001, scratch):
    root = f"{scratch}/build"
    want = rows_of(build.build_knowledge_base(spark, sf0001, output_root=root))
    os.rename(f"{root}/counts", f"{scratch}/lost")
    assert rows_of(build.resume_knowledge_base(spark, sf0001, output_root=root)) == want
    assert {"counts", "stats.attempt-2", "joined.attempt-2", "probs.attempt-2", "kb.attempt-2"} <= set(os.listdir(root))


def test_corrected_lines_reach_the_totals(spark, sf0001, scratch):
    # A made-up line, delivered again under its key with another count.
    for version, n in enumerate((5, 7)):
        folder = f"{scratch}/tables-{version}"
        os.makedirs(folder)
        os.symlink(f"{sf0001}/corpus_settings.parquet", f"{folder}/corpus_settings.parquet")
        row = (1, f"a b c\t2000\t{n}", "eng-books", "f", datetime(2026, 3, 1, tzinfo=timezone.utc))
        spark.createDataFrame([row], schemas.TABLES["ngram_lines"]).write.parquet(f"{folder}/ngram_lines.parquet")
        assert rows_of(incremental.merge_new_deliveries(spark, folder, output_root=f"{scratch}/totals")) == [
            ("eng-books", "a b c", 0, n)]


def test_days_are_counted_in_one_pass_and_published_one_by_one(spark, sf0001, scratch, monkeypatch):
    root, passes, parse = f"{scratch}/refresh", [], incremental.C.parse_lines
    monkeypatch.setattr(incremental.C, "parse_lines", lambda *a, **k: passes.append(1) or parse(*a, **k))
    # Made-up lines: (key, line, day); the last two arrive later, one of them for a day merged before.
    lines = [(1, "a b c\t2000\t3", 1), (2, "a b c\t2000\t2", 1), (3, "a b d\t2000\t3", 2), (4, "a b d\t2001\t1", 3),
             (5, "a b c\t2001\t4", 3), (6, "a b e\t2001\t2", 2), (7, "a b e\t2001\t2", 4)]
    published = []
    for n in (5, 7):
        folder = f"{scratch}/tables-{n}"
        os.makedirs(folder)
        os.symlink(f"{sf0001}/corpus_settings.parquet", f"{folder}/corpus_settings.parquet")
        rows = [(key, line, "eng-books", "f", datetime(2026, 3, day, tzinfo=timezone.utc)) for key, line, day in lines[:n]]
        spark.createDataFrame(rows, schemas.TABLES["ngram_lines"]).write.parquet(f"{folder}/ngram_lines.parquet")
        passes.clear()
        incremental.refresh_knowledge_base(spark, folder, output_root=root)
        assert len(passes) == 1
        versions = sinks.complete_versions(spark, root, "knowledge_bases")
        published += [rows_of(spark.read.parquet(v)) for v in versions[len(published):]]
    merged = [{1, 2}, {1, 2, 3}, {1, 2, 3, 4, 5}, {1, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5, 6, 7}]
    letters, all_lines = common.enabled_letters(spark, folder), tables.read_lines(spark, folder)
    assert published == [rows_of(common.knowledge_base(all_lines.where(F.col("record_id").isin(list(m))), letters)) for m in merged]
