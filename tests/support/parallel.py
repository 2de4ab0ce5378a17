"""Run test workloads concurrently, since small Spark jobs spend most of their time in query planning."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def submit_selected_tests(
    request: pytest.FixtureRequest, tasks: Mapping[Callable, Callable]
) -> Iterator[dict[str, Future]]:
    """Fixture helper: submit ``tasks[test function](**params)`` per selected test and yield futures by test name."""
    pool = ThreadPoolExecutor(MAX_WORKERS)
    selected_tests = [test for test in request.session.items if test.function in tasks]
    yield {
        test.name: pool.submit(tasks[test.function], **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)
