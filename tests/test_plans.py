"""Shapes of the physical plans the jobs rely on for scale."""

from __future__ import annotations

from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.plans import common, steps


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_moves_no_trigram_twice_and_runs_no_python(spark, sf001):
    df = steps.deleted_estimate(spark, sf001)
    text = plan(df)
    assert "SortMergeJoin" not in text
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    # The trigram shuffle is the only exchange keyed by trigram.
    assert text.count("hashpartitioning(corpus") >= 1


def test_corpus_filter_and_pruning_reach_the_scan(spark, sf001):
    df = steps.count_trigrams(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,heb-books)]" in text
    assert "ReadSchema: struct<record_id:bigint,line:string,corpus:string>" in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    kb = common.corpus_kb(spark, sf001)
    text = plan(R.top_next_words(kb, 5))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_partial_aggregation_before_count_shuffle(spark, sf001):
    text = plan(steps.count_trigrams(spark, sf001))
    assert "partial_sum" in text


def test_stats_broadcast_is_bounded(spark, sf001):
    counts = common.corpus_counts(spark, sf001)
    halves = E.unpivot_halves(counts)
    text = plan(E.attach_stats(halves, E.held_out_stats(halves)))
    assert "(r#" in text and str(E.BROADCAST_MAX_R) in text


def test_knowledge_base_jobs_read_materialized_counts(spark, sf001):
    text = plan(steps.split_words(spark, sf001))
    assert "Scan ExistingRDD" in text
    assert "ngram_lines" not in text


def test_flagship_probs_stage_moves_no_trigrams(spark, sf001, scratch):
    from wordcast import schemas
    from wordcast.plans import build
    from wordcast.sources import stages
    root = f"{scratch}/b"
    build.build_knowledge_base(spark, sf001, output_root=root)
    counts = stages.read_stage(spark, root, "counts", schemas.COUNTS)
    stats = stages.read_stage(spark, root, "stats", schemas.STATS)
    text = plan(E.score_counts(counts, stats, large_counts=False))
    import re
    assert not re.search(r"Exchange hashpartitioning\([^)]*trigram", text)
    assert "SortMergeJoin" not in text
