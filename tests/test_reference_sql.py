"""Every job with a reference statement returns exactly the statement's rows at sf0.01."""

import importlib

import pytest

from possum.plans import reference_sql
from possum.streaming import reference_sql as stream_sql
from tests.frames import assert_same_rows, duck

MODULES = [importlib.import_module(f"possum.plans.{m}")
           for m in ("orders", "lines", "facts", "reports", "extracts", "analytics")]
MODULES.append(importlib.import_module("possum.streaming.jobs"))
STATEMENTS = {**{n: reference_sql.statement(n) for n in reference_sql.available()},
              **{n: stream_sql.statement(n) for n in stream_sql.available()}}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, name):
    actual = job(name)(spark, sf001).toPandas()
    expected = duck(sf001).sql(STATEMENTS[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    actual = job(name)(spark, odd).toPandas()
    expected = duck(odd).sql(STATEMENTS[name]).df()
    assert_same_rows(actual, expected)
