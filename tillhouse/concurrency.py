"""Helpers for submitting independent Spark jobs concurrently."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = Callable[[], Any]

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run `steps` concurrently and return their results in order.

    Overlapping jobs keeps executors busy while one job finishes its last tasks. Each step inherits
    the caller's session, job group and scratch scope. Exceptions propagate only after all steps
    have finished.
    """

    def run_in_session(step: Step) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(run_in_session), step)
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[Any], Any], items: Iterable
) -> dict:
    """Run `step(item)` for all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(step, item) for item in items)))
    )


def once(step: Callable) -> Callable:
    """Memoize `step`, blocking concurrent calls with the same arguments until the first finishes.

    This lets concurrent steps request shared dependencies in any order.
    """
    cached_step = cache(step)
    locks = defaultdict(Lock)

    def wrapper(*args: Any) -> Any:
        with locks[args]:
            return cached_step(*args)

    return wrapper
