"""Submit independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in submission order.

    Each step inherits the caller's job group, scheduler pool and scratch scope. Failures are raised
    only after all steps finish, so none is still writing when the caller cleans up or retries.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
