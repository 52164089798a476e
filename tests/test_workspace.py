from pathlib import Path
from unittest.mock import Mock

import pytest

from morbiscope import InputError
from morbiscope.sources import files, workspace


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_uses_configured_checkpoint_folder():
    session = session_without_checkpoint_folder("yarn")
    session.conf.get.return_value = "hdfs:///shared/checkpoints/"
    assert workspace.new_folder_path(session, "work").startswith(
        "hdfs:///shared/checkpoints/work-"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_folder(master):
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_checkpoint_folder(master))


def test_local_session_creates_checkpoint_folder():
    session = session_without_checkpoint_folder("local[2]")
    workspace.get_shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_folder(spark, "test") as scratch_path:
        materialized_df = workspace.materialize(
            workspace.materialize(spark.range(3), scratch_path)
        )
        assert len(files.list_names(spark, scratch_path)) == 1
    assert not files.is_folder(spark, scratch_path)
    assert materialized_df.count() == 3
