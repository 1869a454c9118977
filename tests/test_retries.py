"""Tests that retrying partially completed tasks does not change rows, counts or keys."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmill.operators.numbering import assign_surrogate_keys
from tests.support import to_multiset

ROW_COUNT = 2000


@pytest.fixture
def flaky_ids(spark):
    """Return sequential IDs from 0. Each task fails on its first attempt, after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return spark.range(ROW_COUNT, numPartitions=4).mapInArrow(fail_once, "id long")


def test_retried_write_stores_and_counts_each_row_exactly_once(warehouse, flaky_ids):
    schema = flaky_ids.schema
    valid_version, rejected_version = warehouse.stage_split(
        "bronze.ids", flaky_ids, F.col("id") < 30, schema, schema
    )
    assert (valid_version.row_count, rejected_version.row_count) == (ROW_COUNT - 30, 30)
    assert to_multiset(
        warehouse.read(valid_version.plus(rejected_version))
    ) == to_multiset((n,) for n in range(ROW_COUNT))


def test_retries_leave_no_gap_in_surrogate_keys(as_if_large, flaky_ids):
    assert to_multiset(assign_surrogate_keys(flaky_ids, ["id"], "key")) == to_multiset(
        (n + 1, n) for n in range(ROW_COUNT)
    )
