"""Run independent Spark actions concurrently, so that the last tasks of one overlap with the next."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Wait for all ``actions`` and return their results, or raise the error of the first that failed.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
