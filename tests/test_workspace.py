"""Tests that clusters store working files in the configured shared directory, not on local disk."""

from unittest.mock import Mock

import pytest

from studylake.workspace import get_shared_folder


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session_stub("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub(master, None))


def test_local_session_gets_default_checkpoint_dir():
    spark = session_stub("local[2]", None)
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
