"""Step status tracking for jobs that end with the full audit and a report refresh."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import chain

from balcao.plans.result import JobResult, Totals, table_totals, total_measures
from balcao.quality.audits import FULL_AUDIT, run_audit
from balcao.reports.snapshots import REPORTS, refresh_reports
from balcao.session import literal_table
from balcao.sources.warehouse import Warehouse

DONE = "DONE"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

_AUDIT_STEP = "audit.full_audit"
_REPORT_STEPS = {report: f"report.{report}" for report in REPORTS}


class Progress:
    """Track the status of each table, audit and report step. Steps default to SKIPPED."""

    def __init__(self, warehouse: Warehouse, tables: Sequence[str]):
        self._warehouse = warehouse
        self._tables = tables
        self._statuses = dict.fromkeys(
            (*tables, _AUDIT_STEP, *_REPORT_STEPS.values()), SKIPPED
        )
        self._problems: list[str] = []
        self._totals: dict[str, Totals] = {}

    def record(self, steps: Iterable[str], errors: Sequence[str] = ()) -> None:
        """Mark the steps as FAILED if there are errors, otherwise as DONE."""
        self._statuses |= dict.fromkeys(steps, FAILED if errors else DONE)
        self._problems += errors

    def audit_then_report(self, refreshed_at: datetime | None) -> None:
        """Audit the published tables, and refresh the reports only if every check passes."""
        snapshot = self._warehouse.snapshot()
        measures = {
            table: total_measures(snapshot, table) for table in self._finished_tables()
        }
        audit = run_audit(snapshot, FULL_AUDIT, list(chain(*measures.values())))
        self._totals = {
            table: tuple(map(audit.measured.get, m)) for table, m in measures.items()
        }
        self.record([_AUDIT_STEP], audit.problems)
        if not audit.problems:
            reports = refresh_reports(self._warehouse, refreshed_at)
            self.record(_REPORT_STEPS.values())
            self.record(
                (_REPORT_STEPS[report] for report in reports.failed), reports.problems
            )

    def result(self) -> JobResult:
        """Return one summary row per step, with the row count and revenue of completed tables."""
        totals = self._totals or table_totals(
            self._warehouse.snapshot(), self._finished_tables()
        )
        rows = [
            (*step.split("."), status, *totals.get(step, (None, None)))
            for step, status in self._statuses.items()
        ]
        schema = "stage string, name string, status string, row_count long, revenue decimal(18,2)"
        return JobResult(
            literal_table(self._warehouse.spark, rows, schema), self._problems
        )

    def _finished_tables(self) -> list[str]:
        return [table for table in self._tables if self._statuses[table] == DONE]
