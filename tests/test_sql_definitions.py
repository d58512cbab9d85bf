"""Test each job against the reference SQL defined in its package."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lodgemart import jobs
from tests.support import assert_matches_sql, running_ahead


def get_sql_definition(job_name):
    package = getattr(jobs, job_name).__module__.rpartition(".")[0]
    if not find_spec(f"{package}.sql"):
        return None
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in jobs.__all__ if get_sql_definition(name)]
# Streaming jobs cover the edge-case rows in their own tests, where the rows arrive incrementally.
CASES = [(name, "sample") for name in JOBS_WITH_SQL]
CASES += [(name, "odd") for name in JOBS_WITH_SQL if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, odd):
    def compare(name, tables):
        root = {"sample": sample, "odd": odd}[tables]
        assert_matches_sql(
            getattr(jobs, name)(spark, root), get_sql_definition(name), root
        )

    with running_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_output_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node].result()
