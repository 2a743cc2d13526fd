"""Helpers for creating a Spark session and running concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Default Spark configuration. Job results don't depend on these settings.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE replace sort-merge joins with shuffled hash joins when all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def get_session(app_name: str = "mailtrail") -> SparkSession:
    """Get or create the CLI session. Master, jars and credentials come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `job` concurrently for each distinct name, so small jobs don't leave the cluster idle.

    A failure is raised after the other jobs have finished.
    """
    names = list(dict.fromkeys(names))
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate `build` to memoize its Column expressions by arguments and SparkContext.

    Building a large expression takes hundreds of JVM calls, and a load needs the same
    expressions for seven folders concurrently.
    """
    lock = Lock()

    @lru_cache
    def build_cached(_: SparkContext, *args) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Result:
        with lock:
            return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
