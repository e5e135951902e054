"""Test that intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from fleetlake.session import (
    CHECKPOINT_DIR_SETTING,
    shared_folder,
    materialize,
    staged_briefly,
)


def make_session(master, settings):
    spark = Mock(conf=settings)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    spark = make_session(master, {CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(make_session(master, {}))


def test_cleanup_after_failure_removes_only_staged_table(spark):
    materialized = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), staged_briefly(
        spark.range(5), spark
    ) as staged:
        files = [Path(urlparse(file).path) for file in staged.inputFiles()]
        assert staged.count() == 5
        raise ZeroDivisionError
    assert files and not any(file.exists() for file in files)
    assert materialized.count() == 3
