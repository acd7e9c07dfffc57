from pathlib import Path
from types import SimpleNamespace

import pytest

from bindery.sources import scratch


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    files = get_input_files(scratch.materialize(spark.range(3)))
    assert files and all(file.is_relative_to(shared_folder) for file in files)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = [
            get_input_files(df)[0] for df in scratch.materialize_all(outer_df, outer_df)
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert scratch.materialize(outer_df).count() == 3
