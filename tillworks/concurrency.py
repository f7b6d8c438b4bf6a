"""Submit independent Spark jobs concurrently, so small jobs can use capacity that large ones leave idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action in the caller's job group. Wait for all actions on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on each item concurrently. Exceptions propagate only after all actions have finished."""
    with background_jobs(spark) as submit:
        futures = {item: submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
