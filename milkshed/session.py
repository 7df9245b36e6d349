"""SparkSession creation and session-level utilities."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and load balancing, never results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULT_CONF_LOCK = Lock()


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("milkshed").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the user has set it, and unset it when the last thread using it exits."""
    key = (spark, name)
    with _DEFAULT_CONF_LOCK:
        if (
            uses_default := key in _DEFAULT_CONF_REF_COUNTS
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _DEFAULT_CONF_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _DEFAULT_CONF_LOCK:
                _DEFAULT_CONF_REF_COUNTS[key] -= 1
                if not _DEFAULT_CONF_REF_COUNTS[key]:
                    del _DEFAULT_CONF_REF_COUNTS[key]
                    spark.conf.unset(name)


class JobPool(ThreadPoolExecutor):
    """Thread pool that runs Spark jobs in the caller's job group, so small jobs do not leave the cluster idle."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def submit(self, func: Callable[..., Result], *args: object) -> Future[Result]:
        # Spark stores query execution ids in thread-local properties, so each call needs its own copy of them.
        return super().submit(inheritable_thread_target(self._spark)(func), *args)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently. If one call fails, the others finish before the error is raised."""
    with JobPool(spark) as pool:
        futures = [pool.submit(func, item) for item in items]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JSON literal, which avoids starting Python workers."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))
