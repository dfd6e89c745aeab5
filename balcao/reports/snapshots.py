"""Materialized snapshots of the report datasets, for dashboards to read directly."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from balcao.functions.dates import TIMESTAMP_NTZ
from balcao.gold.customer_segments import CUSTOMER_SEGMENTS
from balcao.gold.price_competitiveness import PRICE_COMPETITIVENESS
from balcao.gold.sales_by_product import SALES_BY_PRODUCT
from balcao.gold.sales_by_time import SALES_BY_TIME
from balcao.gold.table import GoldTable
from balcao.quality.gate import stage
from balcao.reports import commercial, customer_success, pricing
from balcao.session import literal_table, map_concurrently
from balcao.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A report query and its source gold table."""

    source: GoldTable
    compute: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> str:
        """The dataset name, taken from its query function."""
        return self.compute.__name__


REPORTS = {
    "commercial": (
        Dataset(SALES_BY_TIME, commercial.sales_kpis),
        Dataset(SALES_BY_TIME, commercial.revenue_by_channel),
        Dataset(SALES_BY_TIME, commercial.revenue_by_weekday),
        Dataset(SALES_BY_TIME, commercial.revenue_by_date),
        Dataset(SALES_BY_TIME, commercial.revenue_by_hour),
        Dataset(SALES_BY_PRODUCT, commercial.top_products),
        Dataset(SALES_BY_PRODUCT, commercial.revenue_by_category),
    ),
    "pricing": (
        Dataset(PRICE_COMPETITIVENESS, pricing.pricing_kpis),
        Dataset(PRICE_COMPETITIVENESS, pricing.position_distribution),
        Dataset(PRICE_COMPETITIVENESS, pricing.gap_by_category),
        Dataset(PRICE_COMPETITIVENESS, pricing.position_by_category),
        Dataset(PRICE_COMPETITIVENESS, pricing.most_overpriced),
        Dataset(PRICE_COMPETITIVENESS, pricing.suspect_products),
    ),
    "customer_success": (
        Dataset(CUSTOMER_SEGMENTS, customer_success.customer_kpis),
        Dataset(CUSTOMER_SEGMENTS, customer_success.segment_distribution),
        Dataset(CUSTOMER_SEGMENTS, customer_success.revenue_by_region),
        Dataset(CUSTOMER_SEGMENTS, customer_success.top_customers),
        Dataset(CUSTOMER_SEGMENTS, customer_success.customer_detail),
    ),
}
REPORT_SOURCES = frozenset(
    dataset.source for report in REPORTS.values() for dataset in report
)


@dataclass(frozen=True)
class ReportRefresh:
    """Result of a refresh: row counts by report and dataset, with None for a failed report."""

    refreshed_at: datetime
    row_counts: dict[str, dict[Dataset, int] | None]

    @property
    def failed(self) -> list[str]:
        """The reports that failed to refresh and still serve their previous snapshots."""
        return [report for report, counts in self.row_counts.items() if counts is None]

    @property
    def problems(self) -> list[str]:
        """One error message per failed report."""
        return [f"The {report} report could not be refreshed" for report in self.failed]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per report and dataset, with status `OK` or `ERROR`."""
        rows = [
            (
                (report, dataset.name, counts[dataset], self.refreshed_at, "OK")
                if counts
                else (report, dataset.name, None, self.refreshed_at, "ERROR")
            )
            for report, counts in self.row_counts.items()
            for dataset in REPORTS[report]
        ]
        schema_ddl = (
            "report string, dataset string, row_count bigint, refreshed_at timestamp_ntz, "
            "status string"
        )
        return literal_table(spark, rows, schema_ddl)


def refresh_reports(
    warehouse: Warehouse, refreshed_at: datetime | None = None
) -> ReportRefresh:
    """Rebuild each `reports.<report>.<dataset>` table from the published gold tables.

    All rows share one UTC `refreshed_at` timestamp, which defaults to now. A report's datasets
    are published together, and a failed report does not block the others.
    """
    refresh_ts = refreshed_at or datetime.now(UTC)
    if refresh_ts.tzinfo:
        refresh_ts = refresh_ts.astimezone(UTC).replace(tzinfo=None)

    def try_refresh(report: str) -> dict[Dataset, int] | None:
        try:
            return _refresh_report(warehouse, report, refresh_ts)
        except Exception:
            log.exception("The %s report could not be refreshed", report)
            return None

    return ReportRefresh(
        refresh_ts, map_concurrently(warehouse.spark, try_refresh, REPORTS)
    )


def _refresh_report(
    warehouse: Warehouse, report: str, refresh_ts: datetime
) -> dict[Dataset, int]:
    release = warehouse.begin()
    ts_col = lit(refresh_ts.isoformat()).cast(TIMESTAMP_NTZ)

    def stage_dataset(dataset: Dataset) -> int:
        df = dataset.compute(release.read(dataset.source.table)).withColumn(
            "refreshed_at", ts_col
        )
        return stage(release, f"reports.{report}.{dataset.name}", df).verdict.row_count

    row_counts = map_concurrently(warehouse.spark, stage_dataset, REPORTS[report])
    release.publish()
    return row_counts
