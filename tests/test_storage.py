"""Tests for staging and cleaning up intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tomelens import storage
from tomelens.session import fallback_settings, run_concurrently


def test_stage_writes_to_checkpoint_dir(spark):
    [file] = storage.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    staged_df = storage.stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with storage.scratch_scope(spark):
        run_concurrently(spark, dict.fromkeys("ab", lambda: storage.stage(staged_df)))
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
    assert set(shared_dir.iterdir()) == paths_before
    assert staged_df.count() == 3


def test_save_raises_if_output_exists(spark, tmp_path):
    output = storage.Output(str(tmp_path))
    output.save("result", spark.range(1))
    with pytest.raises(FileExistsError):
        output.save("result", spark.range(2))


def test_fallback_settings_apply_only_to_unset_keys_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: 99, unset_key: 99}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "3",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "3",
        None,
    )
