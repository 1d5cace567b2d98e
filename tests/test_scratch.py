"""Test scratch storage for intermediate results."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from tripmill.filesystem import exists
from tripmill.scratch import intermediates, materialize, get_scratch_root


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession configured for a YARN cluster."""
    session = Mock()
    session.conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_under_scratch_root(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(get_scratch_root(spark)).path)
        for file in files
    )


def test_scratch_root_uses_checkpoint_dir_or_falls_back_to_warehouse():
    assert get_scratch_root(mock_cluster_session("hdfs:///work")) == "hdfs:///work"
    assert (
        get_scratch_root(mock_cluster_session(None))
        == "hdfs:///warehouse/tripmill-scratch"
    )


def test_intermediates_deletes_files_and_restores_config_on_exit(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with intermediates(spark) as materialize_step:
        intermediate_df = materialize_step(spark.range(10))
        files = intermediate_df.inputFiles()
        result_df = materialize(intermediate_df.distinct())
    assert files and not any(exists(spark, file) for file in files)
    assert result_df.count() == 10
    assert (
        spark.conf.get(config_key) == "false"
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )


def test_intermediates_temporarily_forces_skew_join_optimization(spark, configure):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure(config_key, "false")
    with intermediates(spark):
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
