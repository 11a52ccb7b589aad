"""Test that intermediate tables use the shared checkpoint directory, which is optional only in local mode."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from barflow.sources.workspace import materialize, shared_root


def session_without_shared_folder(master: str) -> Mock:
    session, checkpoint_dirs = Mock(), [None]
    session.conf.get.return_value = None
    session.sparkContext = Mock(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session_without_shared_folder("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    assert shared_root(session) == shared_root(session)
    assert Path(shared_root(session).path).is_dir()
