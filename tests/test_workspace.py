"""Test scratch paths, checkpointing and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallario import workspace


def mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_scratch_paths_are_unique_and_under_configured_directory():
    spark = mock_session("yarn", "hdfs:///shared/")
    first_path, second_path = (
        workspace.new_scratch_path(spark, "stage") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/stage-") and first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session(master))


def test_local_session_falls_back_to_temporary_directory():
    spark = mock_session("local[2]")
    shared_dir = workspace.get_shared_folder(spark)
    assert Path(shared_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_materialize_uses_reliable_checkpoint_and_truncates_lineage(spark):
    counts_df = workspace.materialize(spark.range(10).groupBy("id").count())
    lineage = counts_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
