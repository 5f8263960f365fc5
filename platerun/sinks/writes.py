"""Helpers for running a job's writes concurrently, with retries."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

logger = logging.getLogger(__name__)

Write = Callable[[], object]
Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with exponential backoff: the delay doubles after every failure."""

    retries: int = 5
    first_pause_seconds: float = 0.2

    def run(self, write: Write) -> None:
        """Run an idempotent write, raising its last error once the retries are exhausted."""
        for attempt in range(self.retries):
            try:
                write()
                return
            except Exception as error:
                logger.warning(
                    "Retry %d of %d after: %s", attempt + 1, self.retries, error
                )
                time.sleep(self.first_pause_seconds * 2**attempt)
        write()


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``func`` so concurrent writes can share its result. Exceptions are not cached."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def run_writes(
    spark: SparkSession, writes: Iterable[Write], retry: RetryPolicy
) -> None:
    """Run independent writes concurrently and wait for all; raise the first failure, if any.

    The threads inherit the caller's job group, so stopping a stream cancels their Spark jobs.
    """
    with ThreadPoolExecutor(thread_name_prefix="platerun-write") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(retry.run), write)
            for write in writes
        ]
    for future in futures:
        future.result()
