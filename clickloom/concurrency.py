"""Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int = 4
) -> list:
    """Run the steps in a thread pool and return their results in input order.

    All steps finish before the first failure is raised. The threads inherit the caller's job group
    and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
