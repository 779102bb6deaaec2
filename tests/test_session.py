from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from starwake.session import (
    checkpoint,
    run_concurrently,
    scratch_table,
    shared_folder,
    temporary_tables,
)
from tests.support import tuples


def make_unconfigured_session(master):
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark).startswith(f"file:{checkpoint_dir}/")
    assert all(
        f"{checkpoint_dir}/" in file
        for file in scratch_table(spark.range(3)).inputFiles()
    )


def test_checkpoint_uses_reliable_storage(spark):
    df = checkpoint(spark.range(3).repartition(2))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert tuples(df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_unconfigured_session(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[4]")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5000).count, lambda: "quick"]) == [
        5000,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_temporary_tables_deletes_files_and_restores_config_on_error(spark):
    old_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), temporary_tables(spark) as materialise:
        temp_df = materialise(spark.range(3))
        files = temp_df.inputFiles()
        result = scratch_table(temp_df)
        raise ZeroDivisionError
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert result.count() == 3 and all(
        old_conf.get(key, "false") == value for key, value in spark.conf.getAll.items()
    )
