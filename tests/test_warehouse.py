"""Warehouse table updates are atomic."""

import pytest
from pyspark.errors import PySparkException
from starmill.sources.files import FileSystem
from starmill.sources.scratch import materialize, short_lived_tables
from starmill.sources.warehouse import ConcurrentModificationError, Warehouse

TABLE = "silver.numbers"


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_full_refresh_replaces_all_rows_and_preserves_reader_snapshot(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(3))
    snapshot_df = warehouse.read(TABLE)
    warehouse.full_refresh(TABLE, spark.range(5, 7))
    assert collect_ids(Warehouse(spark, warehouse.location).read(TABLE)) == [5, 6]
    assert collect_ids(snapshot_df) == [0, 1, 2]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('boom')) AS id"
    )
    with pytest.raises(PySparkException, match="boom"):
        warehouse.full_refresh(TABLE, failing_df)
    assert collect_ids(Warehouse(spark, warehouse.location).read(TABLE)) == [0, 1, 2]


def test_create_missing_is_idempotent_and_preserves_existing_rows(spark, warehouse):
    table_schemas = dict.fromkeys([TABLE, "silver.other"], spark.range(0).schema)
    warehouse.create_missing(table_schemas)
    warehouse.full_refresh(TABLE, spark.range(2))
    warehouse.create_missing(table_schemas)
    assert (
        collect_ids(warehouse.read(TABLE)),
        collect_ids(warehouse.read("silver.other")),
    ) == ([0, 1], [])


def test_concurrent_commits_to_different_tables_are_preserved(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.location)
    for progress in range(11):
        warehouse.commit({}, {"progress": progress})
    warehouse.full_refresh(TABLE, spark.range(1))
    other_writer.full_refresh("silver.other", spark.range(2))
    reopened = Warehouse(spark, warehouse.location)
    assert (sorted(reopened.tables), reopened.marker("progress")) == (
        [TABLE, "silver.other"],
        10,
    )


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(1))
    stale_writer = Warehouse(spark, warehouse.location)
    staged_append = stale_writer.stage_append(TABLE, spark.range(1, 2))
    warehouse.full_refresh(TABLE, spark.range(7, 8))
    with pytest.raises(ConcurrentModificationError):
        stale_writer.commit({TABLE: staged_append})
    assert collect_ids(Warehouse(spark, warehouse.location).read(TABLE)) == [7]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    with short_lived_tables(spark) as write_temp_table:
        [path] = write_temp_table(spark.range(3, numPartitions=1)).inputFiles()
        assert FileSystem(spark, path).exists(path)
    assert not FileSystem(spark, path).exists(path)
