"""Tests for materialization to the checkpoint directory, caching and concurrent jobs."""

import time
from unittest.mock import Mock

import pytest

from ordermill.session import cached, run_concurrently, materialize, get_shared_dir


def session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_uses_checkpoint_dir_from_session_config():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoints("yarn", None))


def test_dataframe_stays_cached_until_outermost_context_exits(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []

    def run_slow_job():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert finished
