"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


class SparkThreadPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, scheduler pool and tags, so cancellation works."""

    def __init__(self, spark: SparkSession, size: int = MAX_CONCURRENT_ACTIONS):
        super().__init__(size)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args: object, **kwargs: object
    ) -> Future[Result]:
        """Schedule `action` on the next available thread."""
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `action` over `items` concurrently, preserving order. Exceptions are raised after all calls finish."""
    with SparkThreadPool(spark) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]
