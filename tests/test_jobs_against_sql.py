"""Check each job against its reference SQL query, if it has one, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from sensemill.cli import jobs
from tests.builders import write_dump
from tests.support import assert_matches_sql

JOBS = jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, sample_dumps, odd_dump, tmp_path_factory):
    """Yield a comparison future per job for one dump. Jobs this small mostly wait, so they run concurrently."""
    dumps = {
        "sample": sample_dumps / "sf0.01",
        "odd": odd_dump,
        "empty": write_dump(tmp_path_factory.mktemp("empty")),
    }
    dump = str(dumps[request.param])

    def compare_with_sql(name: str) -> None:
        n_rows = assert_matches_sql(JOBS[name](spark, dump), SQL_STATEMENTS[name], dump)
        assert n_rows or request.param == "empty"

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in SQL_STATEMENTS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
