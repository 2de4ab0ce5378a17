"""Test that every job matches its SQL definition, if it has one, and handles empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.jobs import SQL_DEFINITIONS, LAKE_JOBS, run_job
from tests.support.lakes import write_lake
from tests.support.parallel import submit_selected_tests

EMPTY_INPUT_ROW_COUNTS = {
    "report_batch": 5,
    "lineitems_report_versions": 1,
    "warehouse_star_load": 3,
    "raw_column_profile": 60,
    "exact_amount_medians": 7,
    "join_key_audit": 9,
    "repeated_key_audit": 6,
    "orders_geography_rollup": 1,
    "approx_line_value_quantiles": 1,
}


@pytest.fixture(scope="module")
def results(
    request, spark, shuffling, lake, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    empty_lake = write_lake(tmp_path_factory.mktemp("empty"), {})
    tasks_by_test = {
        test_job_matches_its_sql: lambda job: assert_matches_sql(
            run_job(job, shuffling, lake), SQL_DEFINITIONS[job], lake
        ),
        test_job_runs_on_empty_tables: lambda job: run_job(
            job, spark, empty_lake
        ).collect(),
    }
    yield from submit_selected_tests(request, tasks_by_test)


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_its_sql(job, results, request):
    results[request.node.name].result()


@pytest.mark.parametrize("job", LAKE_JOBS)
def test_job_runs_on_empty_tables(job, results, request):
    assert len(results[request.node.name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        job, 0
    )
