"""Streaming jobs fed in several files, stopped and restarted midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, same_rows
from wordcast.plans.reference_sql import ORACLES
from wordcast.streaming import lines as SL
from wordcast.streaming import requests as SR


def _split(spark, src_dir, dst_dir, table, order_col, parts):
    """Copy one table into ``parts`` files by ``order_col`` (arrival order)."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col))
    staged = df.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{dst_dir}/staging/{table}/{i}")
    return [f"{dst_dir}/staging/{table}/{i}" for i in range(1, parts + 1)]


def _deliver(spark, part_dir, table_dir, i):
    """Move one delivered file into the table folder the stream watches."""
    os.makedirs(table_dir, exist_ok=True)
    src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
    os.replace(f"{part_dir}/{src}", f"{table_dir}/part-{i:05d}.parquet")


@pytest.fixture()
def tables(spark, sf0001, scratch):
    """A tables folder whose ngram_lines and context_requests are folders of
    files delivered one at a time."""
    out = f"{scratch}/tables"
    os.makedirs(out)
    for name in ("corpus_settings", "eval_sentences"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").coalesce(1).write.parquet(f"{out}/{name}.parquet")
    parts = {"ngram_lines": _split(spark, sf0001, scratch, "ngram_lines", "loaded_at", 3),
             "context_requests": _split(spark, sf0001, scratch, "context_requests", "received_at", 3)}
    return out, parts


def _run_in_two_goes(spark, tables, job, scratch, table):
    out, parts = tables
    root = f"{scratch}/job"
    _deliver(spark, parts[table][0], f"{out}/{table}.parquet", 0)
    if table == "ngram_lines":
        _deliver(spark, parts["context_requests"][0], f"{out}/context_requests.parquet", 0)
    else:
        for i, p in enumerate(parts["ngram_lines"]):
            _deliver(spark, p, f"{out}/ngram_lines.parquet", i)
    job(spark, out, output_root=root)
    for i, p in enumerate(parts[table][1:], start=1):
        _deliver(spark, p, f"{out}/{table}.parquet", i)
    # A restart on the same checkpoint picks up only the new files.
    return out, job(spark, out, output_root=root)


def _expect(out, name):
    # Streams saw every delivered file; compare with the statement over the same files.
    con = duck(out)
    con.execute(f"CREATE OR REPLACE VIEW ngram_lines AS SELECT * FROM read_parquet('{out}/ngram_lines.parquet/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW context_requests AS SELECT * FROM read_parquet('{out}/context_requests.parquet/*.parquet')")
    return con.execute(ORACLES[name]).fetchall()


@pytest.mark.parametrize("name,job", [
    ("stream_half_totals", SL.stream_half_totals),
    ("stream_knowledge_base", SL.stream_knowledge_base),
    ("stream_quarantine_rejected_lines", SL.stream_quarantine_rejected_lines),
])
def test_line_streams_survive_restart(spark, tables, scratch, name, job):
    out, df = _run_in_two_goes(spark, tables, job, scratch, "ngram_lines")
    ok, why = same_rows([tuple(r) for r in df.collect()], _expect(out, name))
    assert ok, why


@pytest.mark.parametrize("name,job", [
    ("stream_predict_requests", SR.stream_predict_requests),
    ("stream_hourly_context_requests", SR.stream_hourly_context_requests),
])
def test_request_streams_survive_restart(spark, tables, scratch, name, job):
    out, df = _run_in_two_goes(spark, tables, job, scratch, "context_requests")
    ok, why = same_rows([tuple(r) for r in df.collect()], _expect(out, name))
    assert ok, why


def test_watermark_counts_never_exceed_the_exact_counts(spark, tables, scratch):
    out, df = _run_in_two_goes(spark, tables, SR.stream_request_counts_with_watermark, scratch,
                               "context_requests")
    exact = {(r[0], r[1].replace(tzinfo=None)): r[2] for r in duck(out).execute(
        "SELECT corpus, timezone('UTC', time_bucket(INTERVAL 1 HOUR, requested_at, "
        "TIMESTAMPTZ '1970-01-01 00:00:00+00')), count(*) FROM read_parquet('"
        + out + "/context_requests.parquet/*.parquet') GROUP BY ALL").fetchall()}
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.requests <= exact[(r.corpus, r.window_start)]


def test_partial_batch_output_is_never_read(spark, scratch):
    from wordcast.streaming.batches import read_batches, write_batch
    schema = spark.createDataFrame([], "x bigint").schema
    write_batch(spark.createDataFrame([(1,)], schema), scratch, "t", 0)
    # A stopped run left batch 1 half written: data files but no commit marker.
    spark.createDataFrame([(99,)], schema).write.parquet(f"{scratch}/t/batch=000000000001")
    os.remove(f"{scratch}/t/batch=000000000001/_SUCCESS")
    assert sorted(r.x for r in read_batches(spark, scratch, "t", schema).collect()) == [1]
    write_batch(spark.createDataFrame([(2,)], schema), scratch, "t", 1)
    write_batch(spark.createDataFrame([(3,)], schema), scratch, "t", 1)  # a replay: skipped
    assert sorted(r.x for r in read_batches(spark, scratch, "t", schema).collect()) == [1, 2]
    assert sorted(r.x for r in read_batches(spark, scratch, "t", schema, before=1).collect()) == [1]


def test_continuous_totals_stream_follows_new_files(spark, tables, scratch):
    from wordcast.streaming.lines import read_stream_totals
    out, parts = tables
    root = f"{scratch}/live"
    _deliver(spark, parts["context_requests"][0], f"{out}/context_requests.parquet", 0)
    _deliver(spark, parts["ngram_lines"][0], f"{out}/ngram_lines.parquet", 0)
    query = SL.start_totals_stream(spark, out, root, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        for i, p in enumerate(parts["ngram_lines"][1:], start=1):
            _deliver(spark, p, f"{out}/ngram_lines.parquet", i)
        query.processAllAvailable()
    finally:
        query.stop()
    ok, why = same_rows([tuple(r) for r in read_stream_totals(spark, root).collect()],
                        _expect(out, "stream_half_totals"))
    assert ok, why


def test_compacted_logs_read_the_same(spark, tables, scratch):
    from wordcast.streaming.lines import read_stream_totals
    out, parts = tables
    root = f"{scratch}/compact"
    for i, p in enumerate(parts["ngram_lines"]):
        _deliver(spark, p, f"{out}/ngram_lines.parquet", i)
    _deliver(spark, parts["context_requests"][0], f"{out}/context_requests.parquet", 0)
    # One file per batch and a snapshot after every second batch.
    SL.start_totals_stream(spark, out, root, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert any(n.startswith("v=") for n in os.listdir(f"{root}/totals_snapshot"))
    ok, why = same_rows([tuple(r) for r in read_stream_totals(spark, root).collect()],
                        _expect(out, "stream_half_totals"))
    assert ok, why
