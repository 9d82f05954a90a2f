"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16

# These settings only affect performance and memory usage, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response bodies can exceed 100 KB, and a reader holds a whole batch of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``master`` is left to spark-submit if not given."""
    builder = SparkSession.builder.appName("matchlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def repartition_if_needed(
    df: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` if the scan has at most half as many partitions as there are cores.

    Highly compressed data can fit in a single input split yet be expensive to process.
    """
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if 2 * num_partitions <= num_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently, so that small jobs can use cores left idle by large ones.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
