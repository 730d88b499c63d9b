"""Submit independent Spark jobs side by side, so that small ones do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from threading import RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps in threads and return their results in order.

    The threads inherit the caller's job group and scratch scope. If a step fails, its error is
    raised once the others have ended, so nothing is still writing when the caller sees it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """:func:`run_together` for one step applied to several items."""
    return run_concurrently(spark, *[partial(step, item) for item in items])


def computed_once(method: Callable[[Any], Result]) -> property:
    """A cached property that concurrent steps can share: one computes it while the others wait."""

    @wraps(method)
    def get(self: Any) -> Result:
        state = vars(self)
        with state.setdefault("_once_lock", RLock()):
            if method.__name__ not in state:
                state[method.__name__] = method(self)
            return state[method.__name__]

    return property(get)
