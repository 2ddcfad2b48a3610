"""Test recursive file listing and the jobs that read nested directories."""

from unittest import mock

import pytest

from syncline.plans.messaging import scan_folder
from syncline.sources import folders
from syncline.sources.file_trees import FileTreeWatcher, list_tree
from syncline.streaming.activity import feed_folder


def drop(root, *names, text='{"SquareId": "1"}'):
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root)


def collect_file_names(files_df):
    return sorted(row.file_name for row in files_df.collect())


def test_lists_files_regardless_of_name_or_depth(spark, tmp_path):
    names = [
        "top",
        "_hidden/.dot",
        "a/b/c/d.json",
        "a/day=1/é +%20",
        "a/.lone.crc",
        "line\nbreak/x",
    ]
    root = drop(tmp_path / "tree", *names, ".top.crc", text="")
    (tmp_path / "tree" / "empty").mkdir()
    expected = {name: name[: name.rfind("/") + 1] for name in names}
    assert sorted(map(tuple, list_tree(spark, root).collect())) == sorted(
        expected.items()
    )
    with pytest.raises(Exception, match="absent"):
        list_tree(spark, f"{root}/absent")


def test_incremental_scan_covers_latest_folders_and_full_scan_finds_remaining_files(
    spark, tmp_path, out
):
    tree = tmp_path / "tree"
    old_files = [
        f"{month:02}/{day:02}/first" for month in (1, 2) for day in range(1, 11)
    ]
    watcher = FileTreeWatcher(spark, drop(tree, *old_files), out, open_folders=2)
    assert watcher.sweep() == 20

    new_files = ["02/09/late", "02/10/late", "02/11/first", "03/01/first"]
    missed_files = ["01/late", "02/08/late"]
    drop(tree, *new_files, *missed_files)
    assert [watcher.sweep(), watcher.sweep()] == [4, 0]
    assert collect_file_names(spark.read.parquet(watcher.arrivals_dir)) == sorted(
        old_files + new_files
    )

    assert FileTreeWatcher(spark, str(tree), out).sweep() == 2
    assert collect_file_names(spark.read.parquet(watcher.arrivals_dir)) == sorted(
        old_files + new_files + missed_files
    )


def test_nested_files_are_published_exactly_once_after_crash_and_fully_scanned(
    spark, tmp_path, out
):
    def fail_on_position_write(spark, path, text, write=folders.write_text):
        if path.endswith("position.json"):
            raise OSError("a crash made up for the test")
        write(spark, path, text)

    tree = tmp_path / "tree"
    root = drop(tree, "b/1", "c/1")
    assert collect_file_names(feed_folder(spark, root, out, nested=True)) == [
        "b/1",
        "c/1",
    ]
    drop(tree, "a/1", "c/_2")
    drop(tree, "c/empty", text="")
    with mock.patch.object(
        folders, "write_text", fail_on_position_write
    ), pytest.raises(OSError):
        feed_folder(spark, root, out, nested=True)
    assert collect_file_names(feed_folder(spark, root, out, nested=True)) == [
        "a/1",
        "b/1",
        "c/1",
        "c/_2",
    ]
    scanned = dict(
        scan_folder(spark, root, nested=True)
        .select("file_name", "is_readable")
        .collect()
    )
    assert scanned == {
        "a/1": True,
        "b/1": True,
        "c/1": True,
        "c/_2": True,
        "c/empty": False,
    }
