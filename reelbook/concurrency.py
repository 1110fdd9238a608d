"""Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Call ``func`` on each item concurrently and return the results keyed by item.

    Uses one thread per item, so ``items`` should be small. Each call inherits the caller's job
    group, tags and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            item: pool.submit(
                inheritable_thread_target(spark)(copy_context().run), func, item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
