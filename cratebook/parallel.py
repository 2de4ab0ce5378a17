"""Run independent Spark actions concurrently to make use of idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENCY = 8


def try_run_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Run ``action`` on all ``items`` concurrently and return the futures once each has succeeded or failed.

    The Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return the results of :func:`try_run_parallel` in input order, or raise the first failure."""
    return [future.result() for future in try_run_parallel(spark, action, items)]
