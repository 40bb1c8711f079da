"""Every job with a reference statement returns exactly its rows at sf0.01."""

from __future__ import annotations

import pytest

from tests.conftest import duck, same_rows
from wordcast.plans import (approx, audit, build, changes, evaluation, incremental, kneser_ney, serving, smoothing, steps,
                            versions)
from wordcast.plans.reference_sql import ORACLES
from wordcast.streaming import lines as stream_lines
from wordcast.streaming import requests as stream_requests

MODULES = [build, steps, serving, evaluation, audit, approx, incremental, smoothing, stream_lines,
           stream_requests, changes, kneser_ney, versions]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_statement(spark, sf001, name):
    df = job(name)(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    con = duck(sf001)
    res = con.execute(ORACLES[name])
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    ok, why = same_rows(actual, expected)
    assert ok, why
