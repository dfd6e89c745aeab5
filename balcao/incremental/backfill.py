"""Backfill the flags on stored sales and quotes after the catalogue changes."""

from pyspark.sql import DataFrame

from balcao.incremental.merge import Change
from balcao.operators.joins import annotate_hot_keys
from balcao.operators.sieve import bloom_anti_join, bloom_semi_join
from balcao.silver.competitor_prices import QUOTES, flag_quotes
from balcao.silver.products import PRODUCTS
from balcao.silver.sales import SALES, flag_sales
from balcao.sources.partitions import Dates
from balcao.sources.warehouse import Release

FLAG_CORRECTIONS_TABLE = "quality.sale_flag_corrections"

_OLD_FLAG_COLUMNS = {
    "product_registered": "was_registered",
    "sold_before_listing": "was_before_listing",
}


def find_flag_corrections(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales whose flags disagree with the catalogue, with the old and corrected values."""
    return (
        flag_sales(sales.withColumnsRenamed(_OLD_FLAG_COLUMNS), products)
        .filter(
            " OR ".join(
                f"{new} IS DISTINCT FROM {old}"
                for new, old in _OLD_FLAG_COLUMNS.items()
            )
        )
        .select(
            "sale_id",
            "product_id",
            "sale_date",
            "was_registered",
            "product_registered",
            "was_before_listing",
            "sold_before_listing",
        )
    )


def backfill_sale_flags(release: Release, product_change: Change) -> DataFrame:
    """Backfill sale flags for products that are new or whose `created_at` changed.

    Only those products are joined to the sales, and only date partitions with a correction are
    rewritten. Returns the corrections.
    """
    changed_products = product_change.of_columns("product_id", "created_at").added
    sales = annotate_hot_keys(release.read(SALES.table), PRODUCTS.key)
    affected_sales = bloom_semi_join(sales, changed_products, PRODUCTS.key)
    release.write(
        FLAG_CORRECTIONS_TABLE, find_flag_corrections(affected_sales, changed_products)
    )
    corrections = release.read(FLAG_CORRECTIONS_TABLE)
    if dates := Dates.of(corrections, SALES.partitioned_by):
        reflagged = flag_sales(dates.select(affected_sales), changed_products)
        output_df = bloom_anti_join(
            dates.select(sales), changed_products, PRODUCTS.key
        ).unionByName(reflagged)
        release.replace_dates(SALES.table, output_df, dates)
    return corrections


def backfill_quote_flags(release: Release) -> None:
    """Recompute the flags of every stored quote against our current price."""
    reflagged = flag_quotes(release.read(QUOTES.table), release.read(PRODUCTS.table))
    release.write(QUOTES.table, reflagged.select(*QUOTES.columns))
