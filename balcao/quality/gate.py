"""Quality gate for table writes: tables that violate a FAIL rule are not published."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from balcao.quality.rules import WARN, QualityError, Rule, Verdict, rule_counts
from balcao.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTable:
    """A staged table and its validation result. The rows are readable even if unpublished."""

    table: str
    rows: DataFrame
    verdict: Verdict


def stage(
    release: Release,
    table: str,
    df: DataFrame,
    rules: Sequence[Rule] = (),
    partition_col: str | None = None,
    laid_out: bool = False,
) -> StagedTable:
    """Write all rows to a release, counting rule violations in the same pass."""
    observation = Observation()
    release.write(
        table, df, partition_col, (observation, *rule_counts(rules)), laid_out
    )
    validation = Verdict.from_counts(rules, observation.get)
    if validation.failed_rows:
        log.error("%s breaks fail rules: %s", table, validation.broken())
    if validation.warned_rows:
        log.warning("%s breaks warn rules: %s", table, validation.broken(WARN))
    return StagedTable(table, release.read(table), validation)


def get_failure_messages(staged_tables: Iterable[StagedTable]) -> list[str]:
    """Return one message per failed table, listing the FAIL rules it violates."""
    return [
        f"{staged.table} breaks {staged.verdict.broken()}"
        for staged in staged_tables
        if staged.verdict.failed_rows
    ]


def expect_or_fail(staged_tables: Iterable[StagedTable]) -> None:
    """Raise a single `QualityError` listing all violated FAIL rules, if any."""
    if errors := get_failure_messages(staged_tables):
        raise QualityError("; ".join(errors))


def materialize(
    warehouse: Warehouse, table: str, df: DataFrame, rules: Sequence[Rule] = ()
) -> StagedTable:
    """Overwrite a table with `df`, or leave it unchanged if any row violates a FAIL rule."""
    release = warehouse.begin()
    staged = stage(release, table, df, rules)
    if not staged.verdict.failed_rows:
        release.publish()
    return staged
