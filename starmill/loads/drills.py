"""Fault injection for testing recovery from an interrupted load."""

from dataclasses import replace

from starmill.loads.steps import StagedResult, Step


class Interrupted(BaseException):
    """Simulates a killed process. It bypasses all error handlers, so nothing further is recorded."""


def inject_interruption(step: Step) -> Step:
    """Return a copy of `step` that is interrupted after writing its files but before committing its table."""

    def stage_then_interrupt() -> StagedResult:
        step.prepare()
        raise Interrupted

    return replace(step, prepare=stage_then_interrupt)
