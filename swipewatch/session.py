"""SparkSession configuration and helpers for submitting jobs."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("swipewatch")
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 9,
) -> Iterator[Result]:
    """Run ``func(item)`` for each item in a thread pool and yield the results in input order.

    Fitting a model runs a long sequence of short Spark jobs, which leaves executors idle in between;
    running independent fits concurrently improves utilization. After a failure, pending items are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
