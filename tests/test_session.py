"""Tests for Spark session configuration and concurrent job execution."""

import time

import pytest

from starmill.session import SETTINGS, build_session, run_concurrently


def test_user_config_overrides_library_default(spark):
    config_key = "spark.sql.files.openCostInBytes"
    spark.conf.set(config_key, "7m")
    assert build_session().conf.get(config_key) == "7m"
    spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == SETTINGS[config_key]


def test_failure_cancels_concurrent_jobs(spark):
    def fail():
        time.sleep(1)
        raise ValueError("no input")

    def run_slow_count():
        return spark.range(10**15, numPartitions=2).filter("xxhash64(id) = 0").count()

    start_time = time.monotonic()
    with pytest.raises(ValueError, match="no input"):
        run_concurrently(spark, [fail, run_slow_count])
    assert time.monotonic() - start_time < 60
