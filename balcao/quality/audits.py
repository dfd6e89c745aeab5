"""Audits of stored tables: silver-only checks and gold-to-silver reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from balcao import policy
from balcao.functions.money import AMOUNT_TYPE
from balcao.gold.customer_segments import CUSTOMER_SEGMENTS
from balcao.gold.price_competitiveness import PRICE_COMPETITIVENESS
from balcao.gold.sales_by_product import SALES_BY_PRODUCT
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.gold.sales_detail import SALES_DETAIL
from balcao.quality import checks
from balcao.quality.catalog import column_catalog, uncommented_columns
from balcao.quality.checks import Check, Measure
from balcao.quality.rules import QualityError
from balcao.session import literal_table
from balcao.silver.layer import ENTITIES
from balcao.silver.sales import SALES
from balcao.sources.warehouse import Snapshot

# Virtual table that the audit derives from the schemas of the stored tables.
_UNCOMMENTED = "uncommented gold columns"
_COLUMNS_COMMENTED = checks.check_empty("gold_columns_commented", _UNCOMMENTED)

SILVER_AUDIT = (
    *(checks.check_unique(f"{e.name}_key_unique", e.table, e.key) for e in ENTITIES),
    checks.check_formula(
        "sales_revenue_formula",
        SALES.table,
        "revenue",
        f"try_cast(quantity * unit_price AS {AMOUNT_TYPE})",
    ),
    checks.check_rate(
        "sales_unregistered_rate",
        SALES.table,
        "NOT product_registered",
        policy.MAX_UNREGISTERED_PCT,
    ),
)

FULL_AUDIT = (
    *SILVER_AUDIT,
    *(
        checks.check_totals_match(
            f"{gold.name}_revenue", gold.table, SALES.table, "revenue"
        )
        for gold in (SALES_BY_TIME, SALES_BY_PRODUCT, SALES_DETAIL, CUSTOMER_SEGMENTS)
    ),
    *(
        checks.check_unique(f"{gold.name}_key_unique", gold.table, [key])
        for gold, key in (
            (CUSTOMER_SEGMENTS, "customer_id"),
            (SALES_DETAIL, "sale_id"),
            (PRICE_COMPETITIVENESS, "product_id"),
        )
    ),
    checks.check_domain(
        "segment_valid", CUSTOMER_SEGMENTS.table, "segment", policy.SEGMENTS
    ),
    checks.check_implies(
        "vip_floor",
        CUSTOMER_SEGMENTS.table,
        # Totals are null on overflow, which the revenue checks already report.
        f"segment = '{policy.VIP}' AND revenue IS NOT NULL",
        f"revenue >= {policy.SEGMENT_FLOORS[policy.VIP]}",
    ),
    _COLUMNS_COMMENTED,
    checks.check_row_counts("sales_detail_row_count", SALES_DETAIL.table, SALES.table),
    checks.check_not_null(
        "sales_detail_complete", SALES_DETAIL.table, ["segment", "region"]
    ),
)


@dataclass(frozen=True)
class AuditResult:
    """Audit output: a report with one row per check, the failures and any extra measures."""

    report: DataFrame
    failed_checks: list[str]
    uncommented_columns: list[str]
    measured: dict[Measure, object]

    @property
    def problems(self) -> list[str]:
        """Error messages listing the failed checks and the columns without a comment."""
        findings = {
            "Failed checks": self.failed_checks,
            "Gold columns without a comment": self.uncommented_columns,
        }
        return [
            f"{heading}: {', '.join(names)}"
            for heading, names in findings.items()
            if names
        ]

    def assert_passed(self) -> None:
        """Raise a single `QualityError` listing all failed checks, if any."""
        if self.problems:
            raise QualityError("; ".join(self.problems))


def run_audit(
    snapshot: Snapshot,
    suite: Sequence[Check] = FULL_AUDIT,
    extra_measures: Sequence[Measure] = (),
) -> AuditResult:
    """Run all checks on the stored tables and compute `extra_measures` in one Spark query."""

    def read_table(table: str) -> DataFrame:
        if table == _UNCOMMENTED:
            return uncommented_columns(column_catalog(snapshot))
        return snapshot.read(table)

    results = checks.quality_report(read_table, suite, extra_measures).collect()
    failed = [result.check_name for result in results if result.status == checks.FAIL]
    uncommented = (
        read_table(_UNCOMMENTED).collect() if _COLUMNS_COMMENTED.name in failed else []
    )
    check_rows = [result[:3] for result in results]
    return AuditResult(
        literal_table(
            snapshot.spark, check_rows, "check_name string, value double, status string"
        ),
        failed,
        [f"{table}.{column}" for table, column in uncommented],
        dict(zip(extra_measures, results[0][3:], strict=True)),
    )
