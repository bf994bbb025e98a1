"""Check that every job with a reference SQL definition returns the same schema and rows."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.registry import discover_jobs
from blotter.sql_definitions import has_definition
from tests.support import assert_rows_equal, run_reference_sql, write_inputs

JOBS = {name: job for name, job in discover_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def empty_city(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty_city"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' jobs concurrently, since each mostly waits on small stages."""

    def run_job(name: str, data_dir: str) -> tuple[list, list]:
        result = JOBS[name](spark, data_dir)
        return result.dtypes, result.collect()

    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if item.module is request.module:
            name, city = item.callspec.params["name"], item.callspec.params["city"]
            futures[name, city] = pool.submit(
                run_job, name, request.getfixturevalue(city)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("city", ["odd_city", "sample_city", "empty_city"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, name, city):
    expected = run_reference_sql(request.getfixturevalue(city), name).to_arrow_table()
    dtypes, rows = results[name, city].result()

    assert dtypes == [
        (f.name, f.dataType.simpleString()) for f in _to_spark_schema(expected.schema)
    ]
    assert_rows_equal(rows, zip(*expected.to_pydict().values()))


def _to_spark_schema(arrow_schema):
    return from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
