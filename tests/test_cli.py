"""The command line runs jobs by name with typed parameters."""

from __future__ import annotations

import pytest

from wordcast.__main__ import main
from wordcast.catalog import jobs


def test_catalog_lists_every_job():
    names = set(jobs())
    for expected in ("build_knowledge_base", "top_next_words", "stream_half_totals", "adjusted_count_table"):
        assert expected in names
    assert len(names) >= 68


def test_runs_a_job_with_parameters(spark, sf0001, scratch, capsys):
    out = f"{scratch}/top"
    assert main(["top_next_words", "--tables-dir", sf0001, "--param", "corpus=eng-books",
                 "--param", "k=2", "--write", out, "--show", "3"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and max(r.rank for r in rows) <= 2
    assert "w3" in capsys.readouterr().out


def test_rejects_unknown_parameters(sf0001):
    with pytest.raises(SystemExit):
        main(["top_next_words", "--tables-dir", sf0001, "--param", "depth=3"])


def test_every_job_says_what_it_returns():
    import inspect
    for name, fn in jobs().items():
        assert inspect.getdoc(fn), name
