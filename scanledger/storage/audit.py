"""Append-only audit trail with one row per status change of a job run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scanledger.sources import AUDIT_LOG
from scanledger.storage.files import Folder

STARTED = "STARTED"
FAILED = "FAILED"
SUCCESS = "SUCCESS"

_log = logging.getLogger(__name__)


@dataclass
class Run:
    """A single job run. Values the job adds to ``details`` are recorded with the final status."""

    job_name: str
    details: dict[str, object]
    job_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    start_time: datetime = field(default_factory=datetime.now)


class AuditTrail:
    """An audit table with the columns of ``audit_log``, followed by job-specific ``detail_columns``.

    Each row is written to its own directory, so concurrent runs never conflict.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        detail_columns: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = {**AUDIT_LOG.columns, **(detail_columns or {})}

    def read(self) -> DataFrame:
        """Read all audit records."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._columns.items())
        if not Folder(self._spark, self._path).names():
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self._path)
        )

    @contextmanager
    def run(self, job_name: str, **details: object) -> Iterator[Run]:
        """Record STARTED on entry and SUCCESS on exit. If the block raises, record FAILED and re-raise."""
        run = Run(job_name, details)
        self._record(run, STARTED)
        try:
            yield run
        except Exception as error:
            try:
                self._record(run, FAILED, str(error) or type(error).__name__)
            except Exception:
                _log.exception("could not store the failure of run %s", run.job_id)
            raise
        self._record(run, SUCCESS)

    def _record(self, run: Run, status: str, error_message: str | None = None) -> None:
        values = {
            **run.details,
            "job_id": run.job_id,
            "job_name": run.job_name,
            "start_time": run.start_time,
            # Clamp to start_time because the wall clock can move backwards during a run.
            "end_time": (
                None if status == STARTED else max(datetime.now(), run.start_time)
            ),
            "status": status,
            "error_message": error_message,
        }
        string_values = {
            name: str(value) for name, value in values.items() if value is not None
        }
        columns = [
            lit(string_values.get(name)).cast(dtype).alias(name)
            for name, dtype in self._columns.items()
        ]
        self._spark.range(1, numPartitions=1).select(*columns).write.parquet(
            f"{self._path}/{run.job_id}-{status}"
        )
        _log.info("%s run %s: %s", run.job_name, run.job_id, status)
