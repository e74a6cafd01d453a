"""Run independent Spark jobs concurrently, so that a small job does not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, first_job: Callable, *other_jobs: Callable
) -> list:
    """Run the jobs concurrently and return their results in order.

    The first job runs on the calling thread, so it is covered by that thread's table leases.
    """
    with ThreadPoolExecutor(len(other_jobs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in other_jobs
        ]
        return [first_job(), *(future.result() for future in futures)]
