"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.session import is_local
from starmill.sources.files import FileSystem

Materializer = Callable[[DataFrame], DataFrame]

_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path on shared storage. Its contents are deleted when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, the Parquet copy supports column pruning and has a known size, so Spark can decide
    whether to broadcast it before it shuffles the other side of a join.
    """
    return _write_and_reload(df, generate_scratch_path(df.sparkSession, "rows"))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` variant whose files are deleted on context exit, for large or numerous results."""
    parent = _get_application_folder(spark)
    with FileSystem(spark, parent).short_lived_folder(parent, "tables") as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex[:12]}")


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            shared_root = _get_shared_folder(spark)
            _application_folders[app_id] = FileSystem(
                spark, shared_root
            ).make_temporary_folder(shared_root, "starmill")
        return _application_folders[app_id]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
