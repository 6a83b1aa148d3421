"""Test the scratch directories used for intermediate results."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from epiledger import scratch
from epiledger.sources import filesystem
from epiledger.sources.jdbc import Database


def session(master: str, **conf: str) -> Mock:
    mock_session = Mock(conf=conf)
    mock_session.sparkContext.master = master
    mock_session.sparkContext.getCheckpointDir.return_value = None
    return mock_session


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/epiledger-"
    )


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session("yarn"))
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(session("yarn"))


def test_local_session_sets_default_checkpoint_dir():
    local_session = session("local[2]")
    checkpoint_dir = scratch.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    with filesystem.temporary_folder(spark) as sibling_dir:
        filesystem.create_text(spark, f"{sibling_dir}/kept", "x")
        with filesystem.temporary_folder(spark) as temp_dir:
            filesystem.create_text(spark, f"{temp_dir}/gone", "x")
        assert filesystem.list_names(spark, temp_dir) == []
        assert filesystem.list_names(spark, sibling_dir) == ["kept"]
