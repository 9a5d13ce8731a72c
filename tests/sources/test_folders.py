from types import SimpleNamespace

import pytest

from starloom.sources.folders import Folder, ScratchFolder, staged, staging
from starloom.sources.inputs import read_table
from tests.compare import assert_rows_equal
from tests.helpers import create_df, get_local_path


def test_staged_writes_to_session_checkpoint_dir(spark):
    staged_df = staged(spark.range(3))
    assert_rows_equal(staged_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_staging_cleans_up_files_on_failure(spark):
    with pytest.raises(RuntimeError), staging(spark.range(3)) as staged_df:
        files = [Folder(spark, path) for path in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        raise RuntimeError
    assert not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(cluster_session, "test")


def test_only_scratch_folders_can_be_removed(spark, tmp_path):
    assert not hasattr(Folder(spark, str(tmp_path)) / "child", "remove")
    scratch = ScratchFolder(spark, "test")
    (scratch / "child").write_text("note", "text")
    (scratch / "child").remove()
    assert scratch.exists() and scratch.find() == []


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/a"])
def test_child_name_validation_prevents_path_traversal(spark, name):
    with pytest.raises(ValueError):
        ScratchFolder(spark, "test") / name


def test_move_does_not_overwrite_destination(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("one", "1")
    folder.write_text("two", "2")
    with pytest.raises(OSError):
        (folder / "one").move_to(folder / "two")
    assert get_local_path(folder / "two").read_text() == "2"


def test_read_table_preserves_hour_partition_column_as_string(spark, tmp_path):
    rows = [(1, "0999010100"), (2, "2200010100")]
    source_df = create_df(spark, "id int, partition_time string", *rows)
    source_df.write.partitionBy("partition_time").parquet(
        str(tmp_path / "facts.parquet")
    )
    assert_rows_equal(read_table(spark, str(tmp_path), "facts"), rows)
