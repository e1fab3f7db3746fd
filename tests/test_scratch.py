"""Tests for intermediate tables in the checkpoint directory and for restoring session config."""

from unittest import mock

import pytest

from rallyhouse.operators.iteration import loop_over
from rallyhouse.session import derive_session, temporary_settings
from rallyhouse.sources import scratch


@pytest.fixture
def cluster_session(spark, tmp_path):
    return derive_session(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)})


def test_loop_cleans_up_only_its_intermediate_checkpoints(cluster_session, tmp_path):
    (tmp_path / "someone_elses_file").touch()
    with loop_over(cluster_session.range(3)) as loop:
        result = loop.finish(loop.cut(loop.rows.where("id > 0")))
    assert result.count() == 2 and result.sparkSession is cluster_session
    assert all(str(tmp_path) in file for file in result.inputFiles())
    names = sorted(path.name.partition("-")[0] for path in tmp_path.iterdir())
    assert names == ["someone_elses_file", "table"]


def test_cluster_requires_checkpoint_directory():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(session)


def test_temporary_settings_are_reverted_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), temporary_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
