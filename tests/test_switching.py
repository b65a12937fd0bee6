"""Tests for atomic replacement of a stage's outputs under interruptions, concurrent runs and rollbacks."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from offblock.sources import files
from offblock.workspace import AtomicStage, Workspace

OUTPUTS = ("models/a", "tables")


def make_writer(version: str, filenames=("x",)):
    def write_outputs(attempt: Workspace) -> dict:
        for output in OUTPUTS:
            for filename in filenames:
                files.write_text(attempt.spark, attempt.path(output, filename), version)
        return {"version": version}

    return write_outputs


def with_interruption(writer):
    def write_then_interrupt(attempt: Workspace) -> dict:
        writer(attempt)
        raise InterruptedError

    return write_then_interrupt


def contents(directories) -> list[dict[str, str]]:
    return [
        {path.name: path.read_text() for path in Path(directory).iterdir()}
        for directory in directories
    ]


@pytest.fixture
def announced() -> list:
    return []


@pytest.fixture
def stage(spark, tmp_path, root, announced) -> AtomicStage:
    workspace = Workspace(spark, root)
    (tmp_path / "input").write_text("rows")
    outputs = [workspace.path(output) for output in OUTPUTS]
    stage = AtomicStage(
        workspace, "both", [str(tmp_path / "input")], outputs, announce=announced.append
    )
    stage.run(make_writer("old", "xy"))
    return stage


def test_rerun_replaces_outputs_and_archives_previous_version(stage, root):
    assert (
        stage.run(make_writer("new")) == stage.finished_report() == {"version": "new"}
    )
    assert contents(stage.outputs) == [{"x": "new"}] * 2
    assert contents(Path(root).glob("attempts/both/*/replaced/tables")) == [
        {"x": "old", "y": "old"}
    ]


def test_interrupted_attempt_preserves_outputs_and_resumes_if_input_is_unchanged(
    stage, announced
):
    with pytest.raises(InterruptedError):
        stage.run(with_interruption(make_writer("half", "h")))
    assert contents(stage.outputs) == [{"x": "old", "y": "old"}] * 2 and announced == [
        {"version": "old"}
    ]
    stage.run(make_writer("new"), resume=True)
    assert contents(stage.outputs) == [{"h": "half", "x": "new"}] * 2

    with pytest.raises(InterruptedError):
        stage.run(with_interruption(make_writer("half", "h")))
    Path(stage.inputs[0]).write_text("other rows")
    stage.run(make_writer("newer"))
    assert contents(stage.outputs) == [{"x": "newer"}] * 2


@pytest.mark.parametrize("n_moves", [1, 2, 3, 4])
def test_interrupted_commit_exposes_consistent_version_and_recovers(
    stage, announced, n_moves
):
    original_move_folder = files.move_folder
    moves = []

    def move_then_interrupt(*args) -> None:
        moves.append(original_move_folder(*args))
        if len(moves) == n_moves:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_folder", move_then_interrupt)
        stage.run(make_writer("new"))
    assert contents(map(stage.current, stage.outputs)) == [{"x": "new"}] * 2
    assert (
        stage.run(make_writer("unwanted"), resume=True)
        == announced[-1]
        == {"version": "new"}
    )
    assert contents(stage.outputs) == [{"x": "new"}] * 2


def test_only_latest_concurrent_run_commits(stage):
    def superseded_writer(attempt: Workspace) -> dict:
        stage.run(make_writer("later"))
        return make_writer("earlier", "z")(attempt)

    with pytest.raises(RuntimeError, match="taken over"):
        stage.run(superseded_writer)
    assert contents(stage.outputs) == [
        {"x": "later"}
    ] * 2 and stage.finished_report() == {"version": "later"}


def test_late_writes_from_superseded_run_do_not_affect_newer_outputs(stage):
    started = threading.Event()
    superseded = threading.Event()

    def slow_writer(attempt: Workspace) -> dict:
        make_writer("saved in time", "s")(attempt)
        started.set()
        assert superseded.wait(120)
        return make_writer("too late", "xz")(attempt)

    def fast_writer(attempt: Workspace) -> dict:
        report = make_writer("later")(attempt)
        superseded.set()
        assert "taken over" in str(slow_future.exception(120))
        return report

    with ThreadPoolExecutor(1) as pool:
        slow_future = pool.submit(stage.run, slow_writer)
        assert started.wait(120)
        stage.run(fast_writer)
    assert contents(stage.outputs) == [{"s": "saved in time", "x": "later"}] * 2


def test_run_superseded_just_before_commit_leaves_outputs_unchanged(
    stage, announced, monkeypatch
):
    original_create_text = files.create_text

    def create_text_after_competing_run(*args) -> bool:
        monkeypatch.undo()
        with pytest.raises(InterruptedError):
            stage.run(with_interruption(make_writer("later")))
        return original_create_text(*args)

    monkeypatch.setattr(files, "create_text", create_text_after_competing_run)
    with pytest.raises(RuntimeError, match="taken over"):
        stage.run(make_writer("earlier"))
    assert contents(stage.outputs) == [{"x": "old", "y": "old"}] * 2 and announced == [
        stage.standing_report()
    ]


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3])
def test_commit_completed_concurrently_by_another_application_applies_exactly_once(
    stage, announced, monkeypatch, n_moves
):
    original_move_folder = files.move_folder
    moves = []

    def move_with_concurrent_recovery(*args) -> None:
        if len(moves) == n_moves:
            monkeypatch.undo()
            assert stage.finished_report() == {"version": "new"}
        moves.append(original_move_folder(*args))

    monkeypatch.setattr(files, "move_folder", move_with_concurrent_recovery)
    assert stage.run(make_writer("new")) == stage.finished_report()
    assert contents(stage.outputs) == [{"x": "new"}] * 2 and len(announced) == 2
    assert (
        contents(map(stage.replaced, stage.outputs)) == [{"x": "old", "y": "old"}] * 2
    )


def test_rollback_restores_outputs_and_report_and_second_rollback_reverts_it(
    stage, announced
):
    Path(stage.inputs[0]).write_text("other rows")
    stage.run(make_writer("new"))
    with pytest.raises(InterruptedError):
        stage.run(with_interruption(make_writer("half", "h")))
    assert (
        stage.roll_back()
        == stage.standing_report()
        == announced[-1]
        == {"version": "old"}
    )
    assert (
        contents(stage.outputs) == [{"x": "old", "y": "old"}] * 2
        and stage.finished_report() is None
    )
    assert (
        stage.roll_back()
        == stage.finished_report()
        == announced[-1]
        == {"version": "new"}
    )
    assert contents(stage.outputs) == [{"x": "new"}] * 2


@pytest.mark.parametrize("n_moves", [1, 2, 3, 4])
def test_interrupted_rollback_recovers(stage, announced, n_moves):
    stage.run(make_writer("new"))
    original_move_folder = files.move_folder
    moves = []

    def move_then_interrupt(*args) -> None:
        moves.append(original_move_folder(*args))
        if len(moves) == n_moves:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_folder", move_then_interrupt)
        stage.roll_back()
    assert contents(map(stage.current, stage.outputs)) == [{"x": "old", "y": "old"}] * 2
    assert stage.finished_report() == announced[-1] == {"version": "old"}
    assert contents(stage.outputs) == [{"x": "old", "y": "old"}] * 2


def test_rollback_fails_if_previous_outputs_are_missing_or_modified(stage):
    with pytest.raises(FileNotFoundError, match="no whole earlier outputs"):
        stage.roll_back()
    stage.run(make_writer("new"))
    Path(stage.replaced(stage.outputs[1]), "y").write_text("damaged")
    with pytest.raises(FileNotFoundError, match="no whole earlier outputs"):
        stage.roll_back()
    assert contents(stage.outputs) == [
        {"x": "new"}
    ] * 2 and stage.finished_report() == {"version": "new"}
