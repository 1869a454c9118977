"""Replay an archive through a streaming job in rounds, restarting the job from its checkpoint between rounds.

This backfills a new live table from history. Files are assigned to rounds by hash, so they arrive out of order.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.schemas import DELIVERED_AT
from starmill.session import shuffle_partitions
from starmill.sources.export import write_csv_files
from starmill.sources.files import FileSystem
from starmill.sources.scratch import generate_scratch_path
from starmill.sources.warehouse import Warehouse
from starmill.streaming.inbox import LandingZone

StreamingJob = Callable[[Warehouse, LandingZone], StreamingQuery]

DEFAULT_REPLAY_ROUNDS = 3
_ROWS_PER_STATE_PARTITION = 2_000_000


def replay_deliveries(
    warehouse: Warehouse,
    job: StreamingJob,
    deliveries_df: DataFrame,
    num_rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay archived deliveries as incoming Parquet files, scaling state partitions to the row count."""
    spark = warehouse.spark
    observation = Observation()
    staging_path = generate_scratch_path(spark, "outbox")
    replay_df = deliveries_df.observe(
        observation, F.count("*").alias("rows")
    ).withColumn("wave", _assign_replay_round(DELIVERED_AT, num_rounds))
    replay_df.write.partitionBy("wave").parquet(staging_path)
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        observation.get["rows"] // _ROWS_PER_STATE_PARTITION,
    )
    _land_files_and_run_job(
        warehouse, job, staging_path, min(target_partitions, shuffle_partitions(spark))
    )


def replay_csv_files(
    warehouse: Warehouse,
    job: StreamingJob,
    export_df: DataFrame,
    num_rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay the archived lines of one feed as incoming CSV files."""
    staging_path = generate_scratch_path(warehouse.spark, "outbox")
    write_csv_files(
        export_df.withColumn("wave", _assign_replay_round("file_name", num_rounds)),
        staging_path,
        group="wave",
    )
    _land_files_and_run_job(warehouse, job, staging_path)


def _assign_replay_round(column: str, num_rounds: int) -> Column:
    return F.pmod(F.xxhash64(column), num_rounds)


def _land_files_and_run_job(
    warehouse: Warehouse,
    job: StreamingJob,
    staging_path: str,
    state_partitions: int | None = None,
) -> None:
    fs = FileSystem(warehouse.spark, staging_path)
    landing_zone = LandingZone(
        generate_scratch_path(warehouse.spark, "inbox"),
        state_partitions=state_partitions,
    )
    fs.make_folder(landing_zone.folder)
    round_paths = list(fs.matching(f"{staging_path}/wave=*"))
    for round_path in round_paths:
        fs.move(round_path, f"{landing_zone.folder}/{posixpath.basename(round_path)}")
        job(warehouse, landing_zone).awaitTermination()
    if not round_paths:
        job(warehouse, landing_zone).awaitTermination()
