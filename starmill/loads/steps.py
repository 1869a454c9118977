"""Run table load steps with per-step logging, fail-fast error handling and resume support."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, TimestampType

from starmill.schemas import BIGINT, INT, TEXT, table
from starmill.session import started_together
from starmill.sources.warehouse import Version, Warehouse

logger = logging.getLogger(__name__)

LOG_SCHEMA = table(
    job=TEXT,
    batch_id=TEXT,
    attempt=INT,
    step=INT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    rows_read=BIGINT,
    rows_loaded=BIGINT,
    rows_rejected=BIGINT,
    finished_at=TimestampType(),
    seconds=DoubleType(),
    batch_seconds=DoubleType(),
    error=TEXT,
)


@dataclass(frozen=True)
class StagedResult:
    """A step's uncommitted table versions and markers, with row counts for the load log."""

    tables: Mapping[str, Version | None] = field(default_factory=dict)
    rows_loaded: int = 0
    rows_read: int | None = None
    rows_rejected: int | None = None
    markers: Mapping[str, object] = field(default_factory=dict)


_EMPTY_RESULT = StagedResult()


@dataclass(frozen=True)
class Step:
    """A single table load. `prepare` stages the files and `run_steps` commits them.

    A step may read tables in upstream layers and, if `reads_own_layer` is set, earlier tables in its own layer.
    """

    layer: str
    table_name: str
    prepare: Callable[[], StagedResult]
    reads_own_layer: bool = False

    @property
    def table(self) -> str:
        return f"{self.layer}.{self.table_name}"


class InputRejectedError(Exception):
    """Raised when input fails validation. `evidence`, such as a quarantine table, is still committed."""

    def __init__(self, message: str, evidence: StagedResult = _EMPTY_RESULT):
        super().__init__(message)
        self.evidence = evidence


def run_steps(
    warehouse: Warehouse, job: str, steps: Sequence[Step], resume: bool = False
) -> None:
    """Run the steps and commit their tables in order, each together with its log entry and the job's progress.

    A failed step leaves its table unchanged. It is logged as 'failed', later steps as 'skipped', and the error
    is re-raised. `resume` retries the job's last batch and logs tables that are already loaded as 'kept'.

    Consecutive independent steps stage their files concurrently. This does not affect the result: staged files
    are not visible until committed, and a failure cancels the writes of later steps.
    """
    attempt = _Attempt(warehouse, job, steps, resume)
    for step in steps:
        if step.table in attempt.loaded:
            attempt.record(step, "kept")
    pending_steps = [step for step in steps if step.table not in attempt.loaded]

    for _, group in groupby(
        pending_steps, lambda step: (step.layer, step.reads_own_layer and step.table)
    ):
        parallel_steps = list(group)
        with started_together(
            warehouse.spark, [partial(attempt.prepare, step) for step in parallel_steps]
        ) as futures:
            for step, future in zip(parallel_steps, futures):
                try:
                    attempt.record(step, "loaded", future.result())
                except Exception as error:
                    attempt.record_failure(step, error)
                    raise


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return one log row per step per attempt. An attempt's maximum `batch_seconds` is its total duration."""
    return warehouse.log(LOG_SCHEMA)


class _Attempt:
    """Tracks progress and timings for one attempt at a batch."""

    def __init__(
        self, warehouse: Warehouse, job: str, steps: Sequence[Step], resume: bool
    ):
        checkpoint = (resume and warehouse.marker(job)) or {
            "batch_id": uuid.uuid4().hex,
            "attempt": 0,
            "loaded": [],
        }
        self.loaded: list[str] = checkpoint["loaded"]
        self._warehouse = warehouse
        self._job = job
        self._steps = steps
        self._identity = {
            "batch_id": checkpoint["batch_id"],
            "attempt": checkpoint["attempt"] + 1,
        }
        self._started = time.monotonic()
        self._seconds: dict[str, float] = {}
        # Commit now so a batch that crashes in its first step is not mistaken for the previous, completed batch.
        warehouse.commit({}, {job: {**self._identity, "loaded": self.loaded}})

    def prepare(self, step: Step) -> StagedResult:
        start_time = time.monotonic()
        try:
            return step.prepare()
        finally:
            self._seconds[step.table] = time.monotonic() - start_time

    def record(
        self,
        step: Step,
        status: str,
        staged: StagedResult = _EMPTY_RESULT,
        error: Exception | None = None,
    ) -> None:
        loaded_tables = (
            [*self.loaded, step.table] if status == "loaded" else self.loaded
        )
        log_entry = {
            "job": self._job,
            **self._identity,
            "step": self._steps.index(step) + 1,
            "layer": step.layer,
            "table_name": step.table_name,
            "status": status,
            "rows_read": staged.rows_read,
            "rows_loaded": staged.rows_loaded,
            "rows_rejected": staged.rows_rejected,
            "finished_at": datetime.now(timezone.utc).isoformat(),
            "seconds": (
                self._seconds.get(step.table)
                if status in ("loaded", "failed")
                else None
            ),
            "batch_seconds": time.monotonic() - self._started,
            "error": f"{type(error).__name__}: {error}" if error else None,
        }
        progress = {self._job: {**self._identity, "loaded": loaded_tables}}
        self._warehouse.commit(staged.tables, {**staged.markers, **progress}, log_entry)
        self.loaded = loaded_tables
        logger.info(
            "%s: %s %s, %d rows written",
            self._job,
            step.table,
            status,
            staged.rows_loaded,
        )

    def record_failure(self, step: Step, error: Exception) -> None:
        self.record(
            step,
            "failed",
            error.evidence if isinstance(error, InputRejectedError) else _EMPTY_RESULT,
            error,
        )
        for skipped_step in self._steps[self._steps.index(step) + 1 :]:
            self.record(skipped_step, "skipped")
