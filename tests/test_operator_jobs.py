"""Each building block, run on its own over the sf0.01 tables, equals its
reference SQL."""

import pytest

from subscriber_analytics import operator_jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(operator_jobs.OPERATOR_SQL))
def test_operator_matches_sql(spark, sf001, name):
    assert_same(getattr(operator_jobs, name)(spark, sf001), duck(sf001), operator_jobs.OPERATOR_SQL[name])


def test_every_operator_has_sql():
    import inspect
    jobs = [n for n, f in inspect.getmembers(operator_jobs, inspect.isfunction)
            if f.__module__ == operator_jobs.__name__ and not n.startswith("_")]
    assert sorted(jobs) == sorted(operator_jobs.OPERATOR_SQL)
