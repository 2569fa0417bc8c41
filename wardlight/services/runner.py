"""Run the six services in sequence, so each one sees the table updates of those before it."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlight import schemas
from wardlight.functions.scan_profiles import FALLBACK_PROFILE
from wardlight.functions.times import TimeRange
from wardlight.plans.targets import select_targets
from wardlight.services.feeds import ingest_feed
from wardlight.services.ports import ingest_port_reports, load_port_report_folder
from wardlight.services.scores import score_and_save
from wardlight.services.vulnerabilities import (
    ingest_vulnerability_reports,
    load_vulnerability_report_folder,
)
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse
from wardlight.sources import files
from wardlight.sources.feeds import GOSSIP, METADATA, VALIDATORS
from wardlight.sources.tables import ensure_min_partitions, read_table

log = logging.getLogger(__name__)

SERVICES = (METADATA, GOSSIP, VALIDATORS, "ports", "vulnerabilities", "scores")

SERVICE_RUNS = schemas.TableSpec(
    "service_runs",
    {
        "run_id": "string",
        "service": "string",
        "started_at": "timestamp",
        "seconds": "double",
        "succeeded": "boolean",
        "details": "string",
    },
    key=("run_id", "service"),
    day_of="started_at",
)


@dataclass(frozen=True)
class ServiceResult:
    """The result of one service. ``details`` holds JSON metrics, or the error on failure."""

    run_id: str
    service: str
    started_at: datetime
    seconds: float
    succeeded: bool
    details: str


class ServicesFailed(RuntimeError):
    """Raised when at least one service in a run failed; the others ran to completion."""

    def __init__(self, results: Sequence[ServiceResult]):
        self.outcomes = list(results)
        errors = [
            f"{res.service}: {res.details}" for res in results if not res.succeeded
        ]
        super().__init__("; ".join(errors))


@dataclass
class Run:
    """A single run of the services over the raw tables in ``data_dir``.

    ``since`` filters the input to records fetched or scanned at or after that time, and ``limit``
    caps the number of targets. ``keep_old`` retains the rows that new ports and scores would
    replace. When running a single service, ``path`` points to JSON or XML files to read instead of
    its raw table, and ``scan_type`` is the scan profile of vulnerability reports read that way.
    After the score service has run, ``scores`` holds the scores it saved.
    """

    data_dir: str
    warehouse: Warehouse
    run_time: datetime
    since: datetime | None = None
    limit: int | None = None
    keep_old: bool = False
    path: str | None = None
    scan_type: str = FALLBACK_PROFILE
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    scores: DataFrame | None = field(default=None, init=False)
    _selected: DataFrame | None = field(default=None, init=False)

    def execute(self, services: Sequence[str] = SERVICES) -> list[ServiceResult]:
        """Run ``services`` in order and record each result in the ``service_runs`` table.

        A failure does not stop later services; ``ServicesFailed`` is raised after all have run.
        """
        handlers: dict[str, Callable[[], dict]] = {
            METADATA: partial(self._load_feed, METADATA),
            GOSSIP: partial(self._load_feed, GOSSIP),
            VALIDATORS: partial(self._load_feed, VALIDATORS),
            "ports": self._load_ports,
            "vulnerabilities": self._load_vulnerabilities,
            "scores": self._score,
        }
        if unknown := set(services) - handlers.keys():
            raise ValueError(
                f"Unknown services {sorted(unknown)}; choose from {SERVICES}"
            )
        results = [self._attempt(service, handlers[service]) for service in services]
        if not all(result.succeeded for result in results):
            raise ServicesFailed(results)
        return results

    def _attempt(self, service: str, handler: Callable[[], dict]) -> ServiceResult:
        started_at = datetime.now(timezone.utc)
        timer_start = time.monotonic()
        try:
            succeeded, details = True, json.dumps(handler(), default=str)
        except Exception as error:
            log.exception("The %s service failed", service)
            succeeded, details = False, f"{type(error).__name__}: {error}"
        seconds = time.monotonic() - timer_start
        result = ServiceResult(
            self.run_id, service, started_at, seconds, succeeded, details
        )
        try:
            self._record(result)
        except Exception as error:
            log.exception("The outcome of the %s service was not recorded", service)
            return replace(
                result, succeeded=False, details=f"{details}; not recorded: {error}"
            )
        return result

    def _record(self, result: ServiceResult) -> None:
        columns = [lit(value).alias(name) for name, value in asdict(result).items()]
        result_df = self.warehouse.spark.range(1, numPartitions=1).select(columns)
        self.warehouse.table(SERVICE_RUNS).append(result_df)

    def _load_feed(self, feed: str) -> dict:
        self._selected = None
        feed_df = files.read_feed(self.warehouse.spark, self.data_dir, feed, self.path)
        return ingest_feed(
            feed, feed_df.filter(self._period.holds("fetched_at")), self.warehouse
        )

    def _load_ports(self) -> dict:
        load_args = self._targets(), self.warehouse
        if self.path:
            return load_port_report_folder(
                self.path, *load_args, None, self.keep_old, self._period
            )
        return ingest_port_reports(
            self._raw(schemas.PORT_REPORTS), *load_args, self.keep_old
        )

    def _load_vulnerabilities(self) -> dict:
        targets = self._targets()
        if self.path:
            return load_vulnerability_report_folder(
                self.path, targets, self.warehouse, self.scan_type, self._period
            )
        reports = self._raw(schemas.VULN_REPORTS)
        return ingest_vulnerability_reports(
            reports, self.warehouse, targets, self.run_time
        )

    def _score(self) -> dict:
        scans = map(self.warehouse.read, (schemas.OPEN_PORTS, schemas.FINDINGS))
        self.scores, metrics = score_and_save(
            self._targets(), *scans, self.warehouse, self.run_time, self.keep_old
        )
        return metrics

    def _targets(self) -> DataFrame:
        """Return the scan targets, reused across services until a feed load invalidates them."""
        if self._selected is None:
            histories = map(
                self.warehouse.read, (schemas.GOSSIP_PEERS, schemas.VALIDATORS_STATE)
            )
            self._selected = checkpoint(select_targets(*histories, self.limit))
        return self._selected

    def _raw(self, spec: schemas.TableSpec) -> DataFrame:
        return ensure_min_partitions(
            read_table(self.warehouse.spark, self.data_dir, spec, self._period)
        )

    @property
    def _period(self) -> TimeRange:
        return TimeRange(self.since)
