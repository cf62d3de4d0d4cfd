import os

import pytest

from kerbflow import workspace
from kerbflow.workspace import (
    SHARED_FOLDER_SETTING,
    checkpointed,
    new_folder,
    scratch_folder,
)


def test_job_folders_and_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    first_dir = new_folder(spark, "job")
    second_dir = new_folder(spark, "job")
    assert first_dir != second_dir and os.path.dirname(first_dir) == shared_dir

    def list_files():
        return {
            os.path.join(root, name)
            for root, _, names in os.walk(shared_dir)
            for name in names
        }

    existing_files = list_files()
    checkpointed_df = checkpointed(spark.range(5))
    assert list_files() - existing_files and checkpointed_df.count() == 5


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "trial") as folder:
        assert os.path.isdir(folder)
        raise KeyError
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))


def test_new_folder_requires_shared_storage_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "kerbflow.test.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        new_folder(spark, "job")
