"""Tests for storage helpers and stage completion tracking."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from offblock.concurrency import map_concurrently
from offblock.sources import files, tables
from offblock.workspace import Stage, Workspace


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = tables.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_text_files_are_fully_overwritten_and_allow_manual_edits(spark, tmp_path):
    path = tmp_path / "new folder" / "note.json"
    assert files.read_text(spark, str(path)) is None
    files.write_text(spark, str(path), "first, and longer")
    files.write_text(spark, path.as_uri().replace("%20", " "), "Zoë")
    assert files.read_text(spark, str(path)) == "Zoë"
    assert list(path.parent.iterdir()) == [path]
    path.write_text("edited")
    assert files.read_text(spark, str(path)) == "edited"


def test_exactly_one_concurrent_create_text_succeeds(spark, tmp_path):
    path = tmp_path / "claim"
    created = map_concurrently(
        spark,
        lambda writer_id: files.create_text(spark, str(path), str(writer_id)),
        range(24),
    )
    assert created.count(True) == 1 and path.read_text() == str(created.index(True))
    assert list(tmp_path.iterdir()) == [path]


def test_write_parquet_overwrites_and_supports_single_file_output(spark, root):
    assert (
        len(tables.write_parquet(spark.range(100, numPartitions=4), root).inputFiles())
        == 4
    )
    written_df = tables.write_parquet(spark.range(7, numPartitions=4), root, n_files=1)
    assert (written_df.count(), len(written_df.inputFiles())) == (7, 1)


def test_resumed_stage_reruns_only_when_inputs_outputs_or_settings_change(
    spark, tmp_path
):
    input_path = tmp_path / "source"
    output_path = tmp_path / "result"
    input_path.write_text("a")
    run_ids = []

    def write_output() -> dict:
        output_path.write_text("done")
        run_ids.append(len(run_ids))
        return {"run": run_ids[-1]}

    def run_stage(resume: bool = True, **settings) -> int:
        stage = Stage(
            Workspace(spark, str(tmp_path)),
            "copy",
            [str(input_path)],
            [str(output_path)],
            settings,
        )
        return stage.run(write_output, resume)["run"]

    assert [
        run_stage(),
        run_stage(),
        run_stage(resume=False),
        run_stage(sizes=(1, 2)),
        run_stage(sizes=(1, 2)),
        run_stage(),
    ] == [0, 0, 1, 2, 2, 3]
    input_path.write_text("changed")
    assert [run_stage(), run_stage()] == [4, 4]
    output_path.write_text("damaged")
    assert run_stage() == 5


def test_require_finished_rejects_failed_stage(spark, root):
    workspace = Workspace(spark, root)
    stage = Stage(workspace, "halting", [], [])
    workspace.require_finished("halting")
    stage.run(dict)
    with pytest.raises(ZeroDivisionError):
        stage.run(lambda: {"n": 1 / 0})
    assert stage.finished_report() is None
    with pytest.raises(RuntimeError, match="did not finish"):
        workspace.require_finished("halting")
    assert Path(workspace.stage_record("halting")).exists()
