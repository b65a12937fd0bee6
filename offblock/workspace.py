"""Workspace directory layout and stage completion tracking."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from posixpath import join

from pyspark.sql import SparkSession

from offblock.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A root directory on any file system Spark can access, and the standard paths under it."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Return the workspace at `root`, or a new one under the cluster's shared directory."""
        return cls(spark, root or files.new_folder_path(spark, "workspace"))

    def path(self, *parts: object) -> str:
        """Build a path under the root."""
        return join(self.root, *map(str, parts))

    @property
    def cleaned(self) -> str:
        """Path to the cleaned flights table."""
        return self.path("cleaned_data")

    def sample(self, pct: int, dataset: str) -> str:
        """Return the path to the `data`, `train` or `test` set of a sample of the modelling table."""
        return self.path("ml_data", pct, dataset)

    def stage_record(self, stage: str) -> str:
        """Return the path to the JSON file that stores a stage's completion status and report."""
        return self.path("stages", f"{stage}.json")

    def was_interrupted(self, stage: str) -> bool:
        """Return whether a stage started but did not finish, in which case its output may be partial."""
        text = files.read_text(self.spark, self.stage_record(stage))
        return text is not None and "report" not in json.loads(text)

    def report_of(self, stage: str) -> dict:
        """Return the report of a finished stage."""
        return json.loads(files.read_text(self.spark, self.stage_record(stage)))[
            "report"
        ]

    def require_finished(self, stage: str) -> None:
        """Raise if the stage was interrupted.

        A stage that never ran in this workspace passes, so its output can be supplied externally.
        """
        if self.was_interrupted(stage):
            raise RuntimeError(
                f"The stage '{stage}' did not finish in {self.root}; run it again"
            )


@dataclass(frozen=True)
class Stage:
    """A unit of work that can be skipped once finished, until its settings, inputs or outputs change."""

    workspace: Workspace
    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    settings: Mapping = field(default_factory=dict)

    def finished_report(self) -> dict | None:
        """Return the previous run's report if its settings, inputs and outputs are unchanged."""
        record = self._load()
        is_up_to_date = self.began_alike() and record.get(
            "outputs"
        ) == self._fingerprints(self.outputs)
        return record["report"] if is_up_to_date else None

    def run(self, stage_fn: Callable[[], dict], resume: bool = False) -> dict:
        """Run `stage_fn` and return its report. With `resume`, an up-to-date stage is skipped."""
        if resume and (report := self.finished_report()) is not None:
            log.info("The stage '%s' is up to date", self.name)
            return report
        record = {"settings": self.settings, "inputs": self._fingerprints(self.inputs)}
        self._store(record)
        report = stage_fn()
        self._store(
            record | {"outputs": self._fingerprints(self.outputs), "report": report}
        )
        return report

    def accept_changes(self, paths: Sequence[str]) -> None:
        """Refresh the fingerprints of `paths` so that another job's updates do not invalidate the stage."""
        if "report" in (record := self._load()):
            for key, stage_paths in (
                ("inputs", self.inputs),
                ("outputs", self.outputs),
            ):
                fingerprints = self._fingerprints(stage_paths)
                record[key] = [
                    new if path in paths else old
                    for path, old, new in zip(stage_paths, record[key], fingerprints)
                ]
            self._store(record)

    def began_alike(self) -> bool:
        """Return whether the last run, finished or not, started with the current settings and inputs."""
        record = self._load()
        settings = json.loads(json.dumps(self.settings))
        return record.get("settings") == settings and record.get(
            "inputs"
        ) == self._fingerprints(self.inputs)

    def _load(self) -> dict:
        return json.loads(
            files.read_text(
                self.workspace.spark, self.workspace.stage_record(self.name)
            )
            or "{}"
        )

    def _fingerprints(self, paths: Sequence[str]) -> list:
        return [files.fingerprint(self.workspace.spark, path) for path in paths]

    def _store(self, record: dict) -> None:
        path = self.workspace.stage_record(self.name)
        files.write_text(self.workspace.spark, path, json.dumps(record, indent=1))


@dataclass(frozen=True)
class AtomicStage(Stage):
    """A stage whose outputs, all under the root, are replaced only once the new versions are complete.

    Each run stages its outputs in its own attempt directory. An attempt ends with an outcome file that
    only one writer can create: the run itself (commit), or a later run that takes over (abort).

    On commit, each old output is moved to the attempt's `replaced` directory, the staged output is moved
    into place, and `announce` is called with the report. The next run completes an interrupted commit
    before doing anything else. On abort, a later run with the same settings and inputs moves the staged
    data into its own attempt, where the earlier run cannot modify it even if it is still running.
    Nothing is deleted.
    """

    announce: Callable[[dict], None] | None = None

    def finished_report(self) -> dict | None:
        """Complete any pending commit, then return the previous run's report if it is up to date."""
        self._switch(self._outcome())
        return super().finished_report()

    def standing_report(self) -> dict | None:
        """Return the report of the last committed run, even if stale, or None if there is none."""
        self._switch(self._outcome())
        return _last_committed_record(self._load()).get("report")

    def run(self, stage_fn: Callable[[Workspace], dict], resume: bool = False) -> dict:
        """Run `stage_fn` in a staging workspace, commit its outputs and return its report.

        If two runs of the same stage overlap, the later one takes over and the earlier one fails.
        """
        if (report := self.finished_report()) is not None and resume:
            log.info("The stage '%s' is up to date", self.name)
            return report
        spark = self.workspace.spark
        last_record = self._close_attempt()
        reusable_dir = (
            "attempt" in last_record
            and self.began_alike()
            and self._in_attempts(join(last_record["attempt"], "new"))
        )
        record = self._open_attempt(
            last_record, self.settings, self._fingerprints(self.inputs)
        )
        staging_dir = join(record["attempt"], "new")
        if reusable_dir and files.exists(spark, reusable_dir):
            files.move_folder(spark, reusable_dir, self._in_attempts(staging_dir))
        return self._complete(
            record,
            staging_dir,
            stage_fn(Workspace(spark, self._in_attempts(staging_dir))),
        )

    def roll_back(self) -> dict:
        """Restore the outputs that the last commit replaced and return their report.

        A rollback is itself a commit, so a second rollback undoes the first. Any run in progress fails.
        """
        self._switch(self._outcome())
        if not all(map(self.replaced, self.outputs)):
            raise FileNotFoundError(
                f"The stage '{self.name}' in {self.workspace.root} has no whole earlier outputs"
            )
        last_record = self._close_attempt()
        previous_version = _last_committed_record(last_record)["earlier"]
        record = self._open_attempt(
            last_record, previous_version["settings"], previous_version["inputs"]
        )
        return self._complete(
            record, previous_version["folder"], previous_version["report"]
        )

    def current(self, output: str) -> str:
        """Return the path to read an output from, which is the staged path if a commit has yet to move it."""
        outcome = self._outcome()
        staged_path = outcome and self._in_attempts(outcome["successors"], output)
        return (
            staged_path
            if staged_path and files.exists(self.workspace.spark, staged_path)
            else output
        )

    def replaced(self, output: str) -> str | None:
        """Return the path to an output's previous version, or None if it is missing or was modified."""
        if not (
            previous_version := _last_committed_record(self._load()).get("earlier")
        ):
            return None
        path = self._in_attempts(previous_version["folder"], output)
        fingerprints = dict(zip(self.outputs, previous_version["outputs"]))
        return (
            path
            if files.fingerprint(self.workspace.spark, path) == fingerprints[output]
            else None
        )

    def _open_attempt(self, last_record: dict, settings: Mapping, inputs: list) -> dict:
        record = {
            "settings": settings,
            "inputs": inputs,
            "attempt": uuid.uuid4().hex,
            "standing": _last_committed_record(last_record),
        }
        self._store(record)
        return record

    def _close_attempt(self) -> dict:
        """Fence off any earlier attempt so it can no longer commit, and return the stage's record."""
        if "attempt" in (record := self._load()):
            files.create_text(self.workspace.spark, self._outcome_path(record), "null")
            self._switch(self._outcome())
        return self._load()

    def _complete(self, record: dict, staging_dir: str, report: dict) -> dict:
        spark = self.workspace.spark
        existing_outputs = [
            self._below_root(output)
            for output in self.outputs
            if files.exists(spark, output)
        ]
        outcome = record | {
            "successors": staging_dir,
            "occupied": existing_outputs,
            "report": report,
        }
        if not (
            self._is_open(record)
            and files.create_text(
                spark, self._outcome_path(record), json.dumps(outcome)
            )
        ):
            raise RuntimeError(
                f"Another run has taken over the stage '{self.name}' in {self.workspace.root}"
            )
        self._switch(outcome)
        return report

    def _switch(self, outcome: dict | None) -> None:
        if outcome is None:
            return
        spark = self.workspace.spark
        backup_dir = join(outcome["attempt"], "replaced")
        for output in self.outputs:
            if not files.exists(
                spark, staged_path := self._in_attempts(outcome["successors"], output)
            ):
                continue
            try:
                if self._below_root(output) in outcome["occupied"] and files.exists(
                    spark, output
                ):
                    files.move_folder(
                        spark, output, self._in_attempts(backup_dir, output)
                    )
                files.move_folder(spark, staged_path, output)
            except FileExistsError:
                # Another application may be completing the same commit concurrently.
                if files.exists(spark, staged_path):
                    raise
        if not self._is_open(outcome):
            return
        if self.announce:
            self.announce(outcome["report"])
        committed_record = {
            name: outcome[name] for name in ("settings", "inputs", "report")
        }
        previous_version = (
            outcome["standing"] | {"folder": backup_dir, "earlier": None}
            if outcome["standing"]
            else None
        )
        self._store(
            committed_record
            | {"outputs": self._fingerprints(self.outputs), "earlier": previous_version}
        )

    def _is_open(self, record: dict) -> bool:
        return self._load().get("attempt") == record["attempt"]

    def _outcome(self) -> dict | None:
        """Return the open attempt's pending commit, or None if there is none."""
        record = self._load()
        text = "attempt" in record and files.read_text(
            self.workspace.spark, self._outcome_path(record)
        )
        return json.loads(text or "null")

    def _outcome_path(self, record: dict) -> str:
        return self._in_attempts(join(record["attempt"], "outcome.json"))

    def _in_attempts(self, subdir: str, output: str | None = None) -> str:
        return self.workspace.path(
            "attempts",
            self.name,
            subdir,
            *([self._below_root(output)] if output else []),
        )

    def _below_root(self, output: str) -> str:
        return output.removeprefix(self.workspace.root).lstrip("/")


def _last_committed_record(record: dict) -> dict:
    """Return the last committed run's record, which an open attempt embeds, or an empty dict if there is none."""
    return record if "report" in record else record.get("standing", {})
