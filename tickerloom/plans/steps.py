"""Run job steps concurrently or with retries."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Blocks until all steps finish. Each step inherits the caller's job group and tags.
    """
    # Each step needs its own copy of the local properties, where Spark also tracks the active query.
    wrapped_steps = {
        name: inheritable_thread_target(spark)(step) for name, step in steps.items()
    }
    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(step) for name, step in wrapped_steps.items()}


def gather_results(spark: SparkSession, *steps: Callable) -> list:
    """Run steps with :func:`run_concurrently` and return their results in order.

    If any fail, raises the exception of the first failed step in argument order.
    """
    futures = run_concurrently(
        spark, {str(index): step for index, step in enumerate(steps)}
    )
    return [future.result() for future in futures.values()]


def run_with_retries(
    name: str, step: Callable[[], object], retries: int, delay_seconds: float
) -> None:
    """Run an idempotent step, retrying up to ``retries`` times on failure."""
    for _ in range(retries):
        try:
            step()
            return
        except Exception:
            log.exception("%s failed; trying again in %s s", name, delay_seconds)
            time.sleep(delay_seconds)
    step()
