"""Run a job's steps sequentially, starting each only after the previous one succeeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass
from time import sleep
from uuid import uuid4

from pyspark import InheritableThread
from pyspark.sql import SparkSession

from tillbook.plans.reporting import log
from tillbook.sources.run_log import FAILED, SUCCEEDED, TIMED_OUT, Run

ExitValues = Mapping[str, str | None]

TIMEOUT_SECONDS = 12 * 3600


@dataclass(frozen=True)
class Step:
    """A named action that receives the exit values of earlier steps and may return its own."""

    name: str
    action: Callable[[ExitValues], str | None]
    retries: int = 0
    retry_seconds: float = 0


class StepTimedOut(RuntimeError):
    """Raised when a step attempt exceeds its timeout and is cancelled."""


class StepFailed(RuntimeError):
    """Raised when a step fails with no retries left. Subsequent steps are not run."""

    def __init__(self, step_name: str, message: str) -> None:
        super().__init__(message)
        self.step_name = step_name


def run_steps(
    run: Run,
    steps: Sequence[Step],
    alert: Callable[[str], None] = log.error,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> ExitValues:
    """Execute the steps that the run has not yet completed and return all exit values.

    An attempt that times out is cancelled and treated as a failure for retries and alerting.
    """
    exit_values = run.completed_steps()
    for step in steps:
        if step.name not in exit_values:
            exit_values[step.name] = _run_with_retries(
                run, step, exit_values, alert, timeout_seconds
            )
    run.finish()
    return exit_values


def _run_with_retries(
    run: Run,
    step: Step,
    exit_values: ExitValues,
    alert: Callable[[str], None],
    timeout_seconds: float,
) -> str | None:
    retries_left = step.retries
    while True:
        attempt = run.start_attempt(step.name)
        try:
            exit_value = _run_with_timeout(
                run.spark, timeout_seconds, lambda: step.action(exit_values)
            )
        except Exception as error:
            status = TIMED_OUT if isinstance(error, StepTimedOut) else FAILED
            run.end_attempt(attempt, status, str(error))
            if not retries_left:
                message = f"Run {run.run_id} stopped at step {step.name}: {error}"
                run.raise_alert(attempt, message)
                alert(message)
                raise StepFailed(step.name, message) from error
            retries_left -= 1
            sleep(step.retry_seconds)
        else:
            run.end_attempt(attempt, SUCCEEDED, exit_value)
            return exit_value


def _run_with_timeout(
    spark: SparkSession, seconds: float, action: Callable[[], str | None]
) -> str | None:
    """Run an action in a dedicated Spark job group and cancel the group on timeout.

    The thread cannot be killed, but cancelling its future jobs too prevents further writes.
    """
    sc = spark.sparkContext
    job_group_id = f"tillbook-step-{uuid4().hex}"
    future: Future[str | None] = Future()

    def run_action() -> None:
        try:
            sc.setJobGroup(
                job_group_id, "a step of a tillbook run", interruptOnCancel=True
            )
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    InheritableThread(run_action, daemon=True).start()
    try:
        if wait([future], seconds).done:
            return future.result()
        raise StepTimedOut(f"cancelled after {seconds:g} seconds")
    finally:
        if not future.done():
            sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group_id)
