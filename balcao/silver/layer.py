"""Build the four silver tables as lazy views over a load, or refresh them in a warehouse."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from balcao.functions.dates import TIMESTAMP_NTZ
from balcao.operators.joins import annotate_hot_keys
from balcao.operators.sizes import is_broadcastable
from balcao.quality.gate import StagedTable, get_failure_messages, stage
from balcao.quality.rules import passes_rules
from balcao.session import default_setting, literal_table, map_concurrently
from balcao.silver.competitor_prices import QUOTES, STRICT_QUOTES
from balcao.silver.customers import CUSTOMERS
from balcao.silver.entity import Entity
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES
from balcao.sources.feeds import FeedFolder, Load
from balcao.sources.scratch import HIGH_COMPRESSION_CODEC, stash
from balcao.sources.warehouse import Release, Warehouse

ENTITIES = (PRODUCTS, CUSTOMERS, SALES, QUOTES)
VIOLATIONS_TABLE = "quality.rule_violations"

# Each task writes up to this many date partitions concurrently, avoiding a sort and its spill.
_MAX_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "16")
# Past that limit it sorts the remaining rows by date, which may not fit in memory at the default.
_MAX_BYTES_PER_TASK = ("spark.sql.files.maxPartitionBytes", "32m")


class SilverViews:
    """The silver tables of one load as lazy DataFrames, for queries that need no stored tables."""

    def __init__(self, load: Load):
        self.load = load

    @classmethod
    def of_export(cls, spark: SparkSession, location: str) -> "SilverViews":
        """Create views over the full export in a feed folder."""
        return cls(FeedFolder(spark, location).export)

    @classmethod
    def for_joins(cls, spark: SparkSession, location: str) -> "SilverViews":
        """Create views like `of_export`, annotating hot keys for joins on unaggregated sales."""
        export = FeedFolder(spark, location).export
        sales = annotate_hot_keys(export(SALES.name), SALES.foreign_keys)
        return cls(lambda feed: sales if feed == SALES.name else export(feed))

    def table(self, entity: Entity) -> DataFrame:
        """Build an entity's table, including its flags."""
        return entity.build(
            self.load(entity.name), self.products if entity.flag else None
        )

    def tables(self) -> dict[Entity, DataFrame]:
        """Build all four tables. A large products table is materialized eagerly for reuse."""
        products = self.products
        if not is_broadcastable(self.load(PRODUCTS.name)):
            products = stash(products, codec=HIGH_COMPRESSION_CODEC)
        others = {
            e: e.build(self.load(e.name), products)
            for e in ENTITIES
            if e is not PRODUCTS
        }
        return {PRODUCTS: products} | others

    @cached_property
    def products(self) -> DataFrame:
        """All products."""
        return self.table(PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        """All customers."""
        return self.table(CUSTOMERS)

    @cached_property
    def sales(self) -> DataFrame:
        """All sales, without flags, so that most queries can skip the products join."""
        return SALES.current(self.load(SALES.name))

    @cached_property
    def valid_sales(self) -> DataFrame:
        """The sales that pass every fail-severity rule, without flags."""
        return self.sales.filter(passes_rules(SALES.rules))

    @cached_property
    def quotes(self) -> DataFrame:
        """All current quotes, without the `suspect_price` flag."""
        return QUOTES.current(self.load(QUOTES.name))


@dataclass(frozen=True)
class SilverRefresh:
    """Result of a refresh: staged tables by feed name and any failures that blocked publishing."""

    candidates: dict[str, StagedTable]
    problems: list[str]

    @property
    def published(self) -> bool:
        """Whether the staged tables were published."""
        return not self.problems


def stage_entity(release: Release, entity: Entity, load: Load) -> StagedTable:
    """Stage one silver table in a release, computing flags from the release's products.

    The table gets the columns and partitioning that later updates need to avoid a full rewrite.
    """
    products = release.read(PRODUCTS.table) if entity.flag else None
    null_audit_cols = dict.fromkeys(entity.stamp, lit(None).cast(TIMESTAMP_NTZ))
    raw_df = load(entity.name)
    df = entity.build_laid_out(raw_df, products).withColumns(null_audit_cols)
    if not entity.partitioned_by:
        return stage(release, entity.table, df, entity.rules)
    with ExitStack() as stack:
        stack.enter_context(default_setting(release.spark, *_MAX_BYTES_PER_TASK))
        if not is_broadcastable(raw_df):
            stack.enter_context(default_setting(release.spark, *_MAX_OPEN_FILES))
        return stage(
            release,
            entity.table,
            df,
            entity.rules,
            entity.partitioned_by,
            laid_out=True,
        )


def stage_silver(
    release: Release, load: Load, strict_times: bool = False
) -> dict[str, StagedTable]:
    """Stage all four tables in a release: products first, then the others concurrently."""
    products = stage_entity(release, PRODUCTS, load)
    others = map_concurrently(
        release.spark,
        lambda entity: stage_entity(release, entity, load),
        (CUSTOMERS, SALES, STRICT_QUOTES if strict_times else QUOTES),
    )
    return {PRODUCTS.name: products} | {
        entity.name: staged for entity, staged in others.items()
    }


def refresh_silver(
    warehouse: Warehouse,
    load: Load,
    strict_times: bool = False,
    pre_publish_hook: Callable[[Release], None] = lambda release: None,
) -> SilverRefresh:
    """Rebuild silver and publish all four tables, or none if any violates a fail-severity rule.

    In both cases, this refresh's violation count per rule is written to `quality.rule_violations`.
    `pre_publish_hook` may add tables that must be published in the same release as silver.
    """
    release = warehouse.begin()
    staged_tables = stage_silver(release, load, strict_times)
    refresh = SilverRefresh(staged_tables, get_failure_messages(staged_tables.values()))
    if refresh.published:
        pre_publish_hook(release)
    else:
        release = warehouse.begin()
    release.write(VIOLATIONS_TABLE, _violations(warehouse.spark, staged_tables))
    release.publish()
    return refresh


def _violations(
    spark: SparkSession, staged_tables: dict[str, StagedTable]
) -> DataFrame:
    rows = [
        (name, rule.name, rule.severity, staged.verdict.row_count, count)
        for name, staged in staged_tables.items()
        for rule, count in staged.verdict.violations.items()
    ]
    schema_ddl = (
        "table_name string, rule_name string, severity string, checked_rows bigint, "
        "violations bigint"
    )
    return literal_table(spark, rows, schema_ddl)
