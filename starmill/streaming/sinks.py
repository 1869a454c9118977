"""Exactly-once streaming sinks for warehouse tables. Checkpoints are stored under the warehouse location."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmill.sources.changes import stage_tidied
from starmill.sources.warehouse import Version, Warehouse
from starmill.streaming.inbox import LandingZone


def append_to_table(
    warehouse: Warehouse, table: str, stream_df: DataFrame, landing_zone: LandingZone
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, whose metadata log hides uncommitted batches."""
    folder = f"{warehouse.folder_of(table)}/stream"
    query = (
        _build_stream_writer(warehouse, table, stream_df, landing_zone)
        .format("parquet")
        .start(folder)
    )
    if table not in warehouse.tables:
        warehouse.commit(
            {table: Version(stream_df.schema.toNullable(), {folder: None})}
        )
    return query


def commit_each_batch(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    landing_zone: LandingZone,
    stage_batch: Callable[[DataFrame], Mapping[str, Version]],
    output_mode: str = "append",
) -> StreamingQuery:
    """For each micro-batch, atomically commit the tables staged by `stage_batch` along with the batch ID.

    Spark may replay the last batch after a crash; checking the stored batch ID makes the write idempotent.
    """
    marker = f"stream {table}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.reload()
        if batch_id == warehouse.marker(marker):
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            staged = {
                name: stage_tidied(warehouse, name, version)
                for name, version in stage_batch(batch_df).items()
            }
            warehouse.commit(staged, {marker: batch_id})

    return (
        _build_stream_writer(warehouse, table, stream_df, landing_zone)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def _build_stream_writer(
    warehouse: Warehouse, table: str, stream_df: DataFrame, landing_zone: LandingZone
) -> DataStreamWriter:
    checkpoint_path = f"{warehouse.folder_of(table)}/checkpoint"
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **landing_zone.trigger
    )
