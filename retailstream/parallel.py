"""Improve executor utilization through repartitioning and concurrent Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch that would leave most cores idle. Use before work costlier than a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a ``submit(action, *args)`` function that runs independent Spark actions concurrently.

    On exit, wait for all actions to finish and re-raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: object) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
    for future in futures:
        future.result()
