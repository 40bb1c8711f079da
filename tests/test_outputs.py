"""Written outputs: order of text files, refusal of existing paths,
resumed builds, published versions and the jobs on odd input rows."""

from __future__ import annotations

import glob
import os

import pytest

from tests.conftest import data_root, duck, same_rows
from wordcast import schemas
from wordcast.plans import audit, build, common, incremental, serving, steps
from wordcast.plans.reference_sql import ORACLES
from wordcast.sources import sinks, stages


def _lines(folder):
    files = sorted(f for f in glob.glob(f"{folder}/part-*") if os.path.getsize(f) > 0)
    out = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return files, out


def _expected_lines(sf001):
    con = duck(sf001)
    rows = con.execute(ORACLES["sort_knowledge_base"]).fetchall()
    return [(pos, w1, w2, w3, p) for w1, w2, w3, p, pos in rows]


def test_single_file_text_is_in_global_order(spark, sf001, scratch):
    out = f"{scratch}/kb"
    numbered = build.write_knowledge_base(spark, sf001, output_path=out)
    files, lines = _lines(out)
    assert len(files) == 1
    expected = sorted(_expected_lines(sf001))
    assert len(lines) == len(expected)
    for line, (_, w1, w2, w3, p) in zip(lines, expected):
        words, value = line.split("\t")
        assert words == f"{w1} {w2} {w3}" and float(value) == p
    got = dict((r.line_no, r.line) for r in numbered.collect())
    assert [got[i + 1] for i in range(len(lines))] == lines
    with pytest.raises(Exception):
        build.write_knowledge_base(spark, sf001, output_path=out)


def test_part_files_concatenate_to_global_order(spark, sf001, scratch):
    out = f"{scratch}/parts"
    numbered = build.write_knowledge_base_parts(spark, sf001, output_path=out, parts=5)
    files, lines = _lines(out)
    assert len(files) == 5
    got = dict((r.line_no, r.line) for r in numbered.collect())
    assert [got[i + 1] for i in range(len(lines))] == lines
    keys = [(l.split("\t")[0].split(" ")[:2], -float(l.split("\t")[1])) for l in lines]
    assert keys == sorted(keys)


def test_positions_match_global_row_number(spark, sf001):
    df = steps.sort_knowledge_base(spark, sf001)
    ok, why = same_rows([tuple(r) for r in df.collect()], duck(sf001).execute(ORACLES["sort_knowledge_base"]).fetchall())
    assert ok, why


def test_build_refuses_existing_root_and_resumes(spark, sf001, scratch):
    root = f"{scratch}/build"
    first = sorted(map(tuple, build.build_knowledge_base(spark, sf001, output_root=root).collect()))
    with pytest.raises(Exception):
        build.build_knowledge_base(spark, sf001, output_root=root)
    # An interrupted run: the last stages never finished and one was half written.
    import shutil
    shutil.rmtree(f"{root}/kb")
    shutil.rmtree(f"{root}/probs")
    os.remove(f"{root}/joined/_SUCCESS")
    again = sorted(map(tuple, build.resume_knowledge_base(spark, sf001, output_root=root).collect()))
    assert again == first
    assert stages.stage_complete(spark, root, "joined") and stages.stage_complete(spark, root, "kb")
    _, lines = _lines(f"{root}/kb")
    assert len(lines) == len(first)
    # A finished build resumes to the same rows and leaves the text alone.
    before = sorted(glob.glob(f"{root}/kb/*"))
    assert sorted(map(tuple, build.resume_knowledge_base(spark, sf001, output_root=root).collect())) == first
    assert sorted(glob.glob(f"{root}/kb/*")) == before


def test_resume_refuses_stages_of_another_input(spark, sf001, sf0001, scratch):
    root = f"{scratch}/build"
    build.build_knowledge_base(spark, sf0001, output_root=root)
    with pytest.raises(RuntimeError):
        build.resume_knowledge_base(spark, sf001, output_root=root)


def test_merged_corpora_must_share_an_alphabet(spark, sf0001):
    with pytest.raises(ValueError):
        build.build_merged_corpus_knowledge_base(spark, sf0001, corpora=("heb-books", "eng-books"))


def test_every_row_is_ingested_or_quarantined(spark, sf001, scratch):
    typed = audit.ingest_ngram_lines(spark, sf001, output_root=f"{scratch}/ingest").count()
    rejected = spark.read.parquet(f"{scratch}/ingest/quarantine").count()
    total = spark.read.parquet(f"{sf001}/ngram_lines.parquet").count()
    assert typed + rejected == total


def test_merge_retry_is_a_no_op(spark, sf0001, scratch):
    root = f"{scratch}/totals"
    first = sorted(map(tuple, incremental.merge_new_deliveries(spark, sf0001, output_root=root).collect()))
    again = sorted(map(tuple, incremental.merge_new_deliveries(spark, sf0001, output_root=root).collect()))
    assert again == first


def test_published_table_switches_versions_whole(spark, sf0001, scratch):
    root = f"{scratch}/pub"
    v1 = serving.publish_prediction_table(spark, sf0001, output_root=root, version=1).count()
    # An interrupted later version without its commit marker stays invisible.
    os.makedirs(f"{root}/predictions/v=000000000002")
    assert serving.publish_prediction_table.__module__
    from wordcast.sources.sinks import read_published
    assert read_published(spark, root, "predictions", schemas.PREDICTION_LISTS).count() == v1


ODD = sorted(ORACLES)


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, name):
    odd = f"{data_root()}/odd"
    if not os.path.exists(f"{odd}/ngram_lines.parquet"):
        pytest.skip("no odd tables")
    from tests.test_oracles import job
    df = job(name)(spark, odd)
    ok, why = same_rows([tuple(r) for r in df.collect()], duck(odd).execute(ORACLES[name]).fetchall())
    assert ok, why


def test_all_corpora_text_is_ordered_per_corpus(spark, sf001, scratch):
    root = f"{scratch}/all"
    kb = build.build_all_corpora(spark, sf001, output_root=root)
    expected = {}
    for r in kb.collect():
        expected.setdefault(r.corpus, []).append(r)
    assert set(expected) == {"heb-books", "eng-books", "eng-fiction"}
    for corpus, rows in expected.items():
        _, lines = _lines(f"{root}/kb/corpus={corpus}")
        assert len(lines) == len(rows)
        keys = [(l.split("\t")[0].split(" ")[0].encode("utf-16-be"), l.split("\t")[0].split(" ")[1].encode("utf-16-be"),
                 -float(l.split("\t")[1]), l.split("\t")[0].split(" ")[2].encode("utf-16-be")) for l in lines]
        assert keys == sorted(keys)


def test_stage_tables_are_per_corpus(spark, sf0001, scratch):
    root = f"{scratch}/all"
    build.build_all_corpora(spark, sf0001, output_root=root)
    for stage in ("counts", "stats", "joined", "probs"):
        assert sorted(n for n in os.listdir(f"{root}/{stage}") if not n.startswith(".")) == [
            "_SUCCESS", "corpus=eng-books", "corpus=eng-fiction", "corpus=heb-books"]


def test_strict_check_stats_fails_on_stale_statistics(spark, sf0001):
    assert steps.check_stats(spark, sf0001).count() > 0
    with pytest.raises(RuntimeError):
        steps.check_stats(spark, sf0001, strict=True)


def test_build_with_counts_above_the_broadcast_bound(spark, sf001, scratch, monkeypatch):
    from wordcast.operators import estimation as E
    monkeypatch.setattr(E, "BROADCAST_MAX_R", 3)
    got = build.build_knowledge_base(spark, sf001, output_root=f"{scratch}/b")
    ok, why = same_rows([tuple(r) for r in got.collect()],
                        duck(sf001).execute(ORACLES["build_knowledge_base"]).fetchall())
    assert ok, why


def test_publish_catches_up_after_a_stop_between_merge_and_publish(spark, sf0001, scratch):
    root = f"{scratch}/refresh"
    incremental.merge_new_deliveries(spark, sf0001, output_root=root)
    for _ in range(2):
        incremental.publish_knowledge_bases(spark, root)
    published = sinks.read_published(spark, root, "knowledge_bases", schemas.KNOWLEDGE_BASE)
    expected = common.all_kbs(spark, sf0001)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, expected.collect()))
    assert len(os.listdir(f"{root}/knowledge_bases")) == 1
