"""Submit independent Spark actions concurrently, so that small jobs can use idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions in a thread pool and return their results in submission order.

    If any fail, the first error in that order is raised after all actions have finished.
    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
