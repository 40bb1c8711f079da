"""Sources: SequenceFile records and corpus-partitioned storage."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordcast.functions.lines import ENGLISH
from wordcast.operators import corpus as C
from wordcast.plans import steps
from wordcast.sources.sequence import convert_sequence_records, read_sequence_records
from tests.test_golden import GOLDEN


def test_sequence_file_round_trip(spark, scratch):
    shift = 1 << 32  # keeps parity and makes every key a 64-bit LongWritable
    path = f"{scratch}/seq"
    spark.sparkContext.parallelize([(k + shift, v) for k, v in GOLDEN], 3).saveAsSequenceFile(path)
    back = read_sequence_records(spark, path)
    assert sorted((r.record_id - shift, r.line) for r in back.collect()) == sorted(GOLDEN)
    parsed = C.split_corpus(C.parse_records(back, ENGLISH))
    assert parsed.where(F.col("half") == 0).count() == 6
    converted = convert_sequence_records(spark, path, f"{scratch}/lines", "golden")
    assert converted.where(F.col("corpus") == "golden").count() == len(GOLDEN)


def test_select_corpus_prunes_partitions(spark, sf0001, scratch):
    tables = f"{scratch}/tables"
    lines = spark.read.parquet(f"{sf0001}/ngram_lines.parquet")
    lines.write.partitionBy("corpus").parquet(f"{tables}/ngram_lines.parquet")
    picked = steps.select_corpus(spark, tables, "eng-books")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(corpus" in plan
    expected = lines.where(F.col("corpus") == "eng-books")
    assert sorted(map(tuple, picked.collect())) == sorted(
        map(tuple, expected.select("record_id", "line", "corpus", "source_file", "loaded_at").collect()))
    assert steps.select_corpus(spark, tables, "no-such-corpus").count() == 0
