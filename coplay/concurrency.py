"""Run independent Spark actions concurrently so straggler tasks don't leave executors idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in argument order.

    Actions inherit the caller's job group and scratch scope. If one fails, the others are still
    awaited, so no writes are in progress when the error is raised.
    """
    futures = []
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for action in actions:
            # Spark tracks the active query in local properties, so each thread needs its own copy.
            inherit_properties = inheritable_thread_target(spark)
            futures.append(pool.submit(copy_context().run, inherit_properties(action)))
    return [future.result() for future in futures]
