"""Helpers for running Spark actions concurrently and serializing task code for executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` on each item in its own thread and return the results keyed by item.

    Intended for a few items, so that large tables do not block small ones. Waits for all actions
    to finish before raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with each task.

    This avoids having to install the package on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
