"""Tests for intermediate data storage and concurrent execution."""

from unittest.mock import Mock

import pytest

from axlewatch.session import run_concurrently, materialize, get_shared_dir


def make_mock_session(master, checkpoint_dir=None):
    sc = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs://shared/scratch/")
    assert get_shared_dir(session) == "hdfs://shared/scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/scratch/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master))


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_run_concurrently_preserves_result_order_and_propagates_job_group_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")]
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
