"""Job run log: records every step attempt, and an alert for every failed run.

Entries are small JSON files, written without a Spark job so that logging still works when Spark
jobs are failing. They are read back with the `refresh_steps` input schema, so the monitoring
operators also work on a warehouse's own log.
"""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.sources.files import Folder

# Possible outcomes of a step attempt.
SUCCEEDED = "Succeeded"
FAILED = "Failed"
TIMED_OUT = "TimedOut"

_ENTRIES_PER_RUN = 1_000_000
_ALERTS_SCHEMA = (
    "run_id bigint, step_name string, raised_at timestamp_ntz, message string"
)


class Run:
    """The log of a single run, which may have been resumed several times."""

    def __init__(self, log: RunLog, run_id: int) -> None:
        self.run_id = run_id
        self.spark = log.spark
        self._workspace_id = log.workspace_id
        self._folder = Folder(log.spark, f"{log.path}/{run_id:09d}")

    def completed_steps(self) -> dict[str, str | None]:
        """Return the exit value of each successful step, keyed by step name."""
        ended = (
            self._folder.read_json(n)
            for n in self._folder.names()
            if n.endswith("-end.json")
        )
        return {
            e["step_name"]: e["exit_value"] for e in ended if e["outcome"] == SUCCEEDED
        }

    def start_attempt(self, step_name: str) -> dict[str, Any]:
        """Record the start of a step attempt, so that even a killed run shows where it stopped."""
        start_files = [
            name for name in self._folder.names() if name.endswith("-start.json")
        ]
        entry = {
            "log_id": self.run_id * _ENTRIES_PER_RUN + len(start_files),
            "workspace_id": self._workspace_id,
            "run_id": self.run_id,
            "step_name": step_name,
            "attempt": 1
            + sum(name.endswith(f"-{step_name}-start.json") for name in start_files),
            "started_at": _utc_now_iso(),
        }
        self._folder.add_json(f"step-{entry['log_id']}-{step_name}-start.json", entry)
        return entry

    def end_attempt(
        self, entry: dict[str, Any], outcome: str, exit_value: str | None
    ) -> None:
        """Record the outcome of an attempt returned by `start_attempt`."""
        result = entry | {
            "ended_at": _utc_now_iso(),
            "outcome": outcome,
            "exit_value": exit_value,
        }
        self._folder.add_json(
            f"step-{entry['log_id']}-{entry['step_name']}-end.json", result
        )

    def raise_alert(self, entry: dict[str, Any], message: str) -> None:
        """Record an alert that the run failed at this attempt."""
        alert = {"raised_at": _utc_now_iso(), "message": message}
        self._folder.add_json(f"alert-{entry['log_id']}.json", entry | alert)

    def begin(self, inputs: dict[str, Any]) -> None:
        """Record the run's inputs."""
        self._folder.add_json("inputs.json", inputs)

    def finish(self) -> None:
        """Mark the run as finished."""
        self._folder.add_json("finished.json", {"finished_at": _utc_now_iso()})

    def can_resume(self, inputs: dict[str, Any]) -> bool:
        """Return whether this run is incomplete and was started with the same inputs."""
        names = self._folder.names()
        is_incomplete = "inputs.json" in names and "finished.json" not in names
        return is_incomplete and self._folder.read_json("inputs.json") == inputs


class RunLog:
    """The run history of one job on one warehouse."""

    def __init__(self, spark: SparkSession, path: str, workspace_id: int = 0) -> None:
        self.spark = spark
        self.path = path
        self.workspace_id = workspace_id

    def exists(self) -> bool:
        """Return whether any run has been recorded."""
        return bool(Folder(self.spark, self.path).names())

    def open_run(self, inputs: dict[str, Any], resume: bool = True) -> Run:
        """Resume the latest run if it is incomplete and has the same inputs, or start a new one."""
        latest_run_id = max(map(int, Folder(self.spark, self.path).names()), default=0)
        if resume and Run(self, latest_run_id).can_resume(inputs):
            return Run(self, latest_run_id)
        run = Run(self, latest_run_id + 1)
        run.begin(inputs)
        return run

    def steps(self) -> DataFrame:
        """Return one row per attempt. Unfinished attempts have a null end time and outcome."""
        log_df = self._read(schemas.REFRESH_STEPS, "step-*.json")
        return log_df.groupBy("log_id").agg(
            *(F.max(c).alias(c) for c in log_df.columns[1:])
        )

    def alerts(self) -> DataFrame:
        """Return one row per run failure, with the name of the failed step."""
        return self._read(_ALERTS_SCHEMA, "alert-*.json")

    def _read(self, schema: str, pattern: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.json(self.path, recursiveFileLookup=True, pathGlobFilter=pattern)


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
