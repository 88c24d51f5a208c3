"""Submit independent Spark actions concurrently so the cluster is not idle between them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item on up to ``max_workers`` threads and return results in order.

    The actions inherit the caller's job group and tags, so job cancellation propagates to them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Create one wrapper per item: each wrapper holds a single copy of the caller's local
        # properties, where Spark stores the running query's execution ID.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, action: Callable[[Item], object]
) -> Iterator[Callable[[Item], None]]:
    """Yield a function that queues items for ``action`` to process in order on a background thread.

    Exiting the context waits for all queued items. If ``action`` or the ``with`` body raises, no
    further items are started.
    """
    pool, futures = ThreadPoolExecutor(1), []

    def run_after(dependencies: list[Future], item: Item) -> None:
        for future in dependencies:
            future.result()
        action(item)

    def submit(item: Item) -> None:
        if futures and futures[-1].done():
            futures[-1].result()
        futures.append(
            pool.submit(inheritable_thread_target(spark)(run_after), futures[-1:], item)
        )

    try:
        yield submit
        for future in futures:
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)
