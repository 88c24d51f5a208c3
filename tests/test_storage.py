"""Tests for atomic, idempotent output publishing and checkpoint directory resolution."""

from pathlib import Path
from unittest import mock

import pytest

from comeback.sources import files
from comeback.sources.tables import create_small_dataframe
from comeback.sources.versions import fingerprint, get_latest_version_path, publish
from tests.support import committed, stopped_before_commit

SCHEMA = "key int, value string"


def make_note_writer(spark, text):
    return lambda output_dir: files.write_json(spark, f"{output_dir}/note.json", text)


def test_publish_creates_new_version_only_when_label_changes(spark, tmp_path):
    first_path = publish(spark, str(tmp_path), "a", make_note_writer(spark, "first"))
    assert (
        publish(spark, str(tmp_path), "a", make_note_writer(spark, "skipped"))
        == first_path
    )
    publish(spark, str(tmp_path), "b", make_note_writer(spark, "second"))
    publish(spark, str(tmp_path), "a", make_note_writer(spark, "third"))
    assert committed(tmp_path) == ["000001-a", "000002-b", "000003-a"]
    assert (
        files.read_json(
            spark, f"{get_latest_version_path(spark, str(tmp_path))}/note.json"
        )
        == "third"
    )
    assert files.read_json(spark, f"{first_path}/note.json") == "first"


def test_uncommitted_version_is_ignored_and_existing_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("keep")
    with stopped_before_commit("-a"):
        publish(spark, str(tmp_path), "a", make_note_writer(spark, "partial"))
    with pytest.raises(FileNotFoundError):
        get_latest_version_path(spark, str(tmp_path))
    assert publish(
        spark, str(tmp_path), "a", make_note_writer(spark, "whole")
    ).endswith("000002-a")
    assert sorted(p.name for p in tmp_path.iterdir()) == [
        "000001-a",
        "000002-a",
        "unrelated.txt",
    ]


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError):
        publish(spark, str(tmp_path), "x/../../y", make_note_writer(spark, "elsewhere"))


def test_fingerprint_changes_with_inputs_and_settings(spark, tmp_path):
    input_paths = [str(tmp_path)]
    initial_fingerprint = fingerprint(spark, input_paths, 5)
    assert (
        initial_fingerprint
        == fingerprint(spark, input_paths, 5)
        != fingerprint(spark, input_paths, 6)
    )
    (tmp_path / "late").write_text("rows")
    assert fingerprint(spark, input_paths, 5) != initial_fingerprint


def test_latest_version_lookup_skips_older_versions(spark, tmp_path):
    for label in "abcdef":
        latest_path = publish(
            spark, str(tmp_path), label, make_note_writer(spark, label)
        )
    with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
        assert get_latest_version_path(spark, str(tmp_path)) == latest_path
    assert exists_spy.call_count == 1


def make_mock_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_output_folder_defaults_to_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert files.output_folder(spark, None, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.ensure_checkpoint_dir(make_mock_session(master, None))


def test_local_mode_falls_back_to_temp_checkpoint_dir(tmp_path):
    with mock.patch("tempfile.tempdir", str(tmp_path)):
        assert (
            Path(
                files.ensure_checkpoint_dir(make_mock_session("local[4]", None))
            ).parent
            == tmp_path
        )
