"""Spark session configuration and concurrent job execution."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    # Let AQE split skewed partitions at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every dimension partition is within this size, to avoid sorting order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # 1 MB of Parquet holds about 100,000 order lines, enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state is never evicted, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
STARTUP_SETTINGS = {
    # A refresh builds about 100 query plans, so enlarge the codegen cache and disable column call-site tracking.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
_CANCEL_RETRY_SECONDS = 1

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# This many order lines use about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000
_SHUFFLED_ROW_BYTES = 16
_PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


def build_session(
    app_name: str = "starmill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. Master, memory and any of the `SETTINGS` can be set via `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    # If this is unset, file splits depend on the number of live executors and can differ between two scans.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (SETTINGS | split_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the number of buckets a hot key is split into."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count needed to fit each task's rows in memory, at least the shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def fits_in_one_task(row_count: int) -> bool:
    """Return whether `row_count` rows fit in a single task's memory."""
    return row_count <= ROWS_PER_TASK


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size config value, such as `64m`, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def tune_partition_sizes(session: SparkSession, row_count: int) -> None:
    """Set the shuffle partition count and AQE size limits to keep tasks small for `row_count` rows.

    Modifies the session's config, so pass a session from `create_isolated_session`.
    """
    session.conf.set(
        SHUFFLE_PARTITIONS_KEY, estimate_partition_count(session, row_count)
    )
    for name in _PARTITION_SIZE_KEYS:
        session.conf.set(
            name,
            min(get_conf_bytes(session, name), ROWS_PER_TASK * _SHUFFLED_ROW_BYTES),
        )


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with `spark`'s config plus `overrides`. Config changes and temporary views are not shared."""
    session = spark.newSession()
    parent_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in (parent_conf | dict(overrides or {})).items():
        session.conf.set(name, value)
    return session


@contextmanager
def started_together(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle.

    Yields their futures. Jobs inherit the caller's job group and tags. Unfinished jobs are cancelled on exit.
    """
    sc = spark.sparkContext
    tag = f"starmill-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        sc.addJobTag(tag)
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
            ]
        finally:
            sc.removeJobTag(tag)
        try:
            yield futures
        finally:
            while unfinished := [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]:
                sc.cancelJobsWithTag(tag)
                wait(unfinished, timeout=_CANCEL_RETRY_SECONDS)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently via `started_together` and return their results in input order."""
    with started_together(spark, jobs) as futures:
        return [future.result() for future in futures]
