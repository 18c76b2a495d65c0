"""Helpers for running independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    The actions inherit the caller's job group. Exceptions propagate only after all actions have finished, so no
    writes are still in progress when the caller retries.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run ``action`` in a background thread and wait for it to finish when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
