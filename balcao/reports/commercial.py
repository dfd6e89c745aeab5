"""Commercial report: sales and revenue by time, channel and product."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from balcao import policy
from balcao.functions.money import total
from balcao.operators.ranking import top_by_rank

TOP_PRODUCTS = 15

# Map each chart and filter to the `sales_by_time` column it groups by or filters on.
_CHARTS = {
    "channel": "channel",
    "weekday": "weekday",
    "date": "sale_date",
    "hour": "sale_hour",
}
_FILTERS = {"channel": "channel", "date": "sale_date"}


@dataclass(frozen=True)
class Selection:
    """The report's channel and date filters. An unset filter matches all rows."""

    channels: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    def channel_matches(self) -> Column:
        """Return a predicate matching the selected channels."""
        return col("channel").isin(*self.channels) if self.channels else lit(True)

    def date_matches(self) -> Column:
        """Return a predicate matching the selected date range, inclusive."""
        predicate = lit(True)
        if self.first_date:
            predicate &= col("sale_date") >= self.first_date
        if self.last_date:
            predicate &= col("sale_date") <= self.last_date
        return predicate

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match both filters."""
        return df.filter(self.channel_matches() & self.date_matches())


def sales_kpis(sales_by_time: DataFrame) -> DataFrame:
    """Return one row with total revenue and the overall, online and in-store sale counts."""

    def count_channel_sales(channel: str) -> Column:
        return F.sum(when(col("channel") == channel, col("sale_count")).otherwise(0))

    return sales_by_time.agg(
        total("revenue").alias("total_revenue"),
        F.sum("sale_count").alias("sale_count"),
        count_channel_sales(policy.ONLINE).alias("online_sales"),
        count_channel_sales(policy.STORE).alias("store_sales"),
    )


def revenue_by(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum revenue by the given columns."""
    return df.groupBy(*group_cols).agg(total("revenue").alias("revenue"))


def revenue_by_channel(sales_by_time: DataFrame) -> DataFrame:
    """Sum revenue by sales channel."""
    return revenue_by(sales_by_time, "channel")


def revenue_by_weekday(sales_by_time: DataFrame) -> DataFrame:
    """Sum revenue by weekday, including the weekday number for sorting."""
    return revenue_by(sales_by_time, "weekday_num", "weekday")


def revenue_by_date(sales_by_time: DataFrame) -> DataFrame:
    """Sum revenue by date. Dates without sales are omitted."""
    return revenue_by(sales_by_time, "sale_date")


def revenue_by_hour(sales_by_time: DataFrame) -> DataFrame:
    """Sum revenue by hour of the day."""
    return revenue_by(sales_by_time, "sale_hour")


def top_products(
    sales_by_product: DataFrame, k: int | None = TOP_PRODUCTS
) -> DataFrame:
    """Return the top k products by revenue."""
    return top_by_rank(sales_by_product, "revenue_rank", k).select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "sale_count",
        "units_sold",
        "revenue",
        "avg_ticket",
        "revenue_rank",
    )


def revenue_by_category(
    sales_by_product: DataFrame, k: int | None = TOP_PRODUCTS
) -> DataFrame:
    """Sum revenue by category for the top k products, or for all products if k is None."""
    return revenue_by(top_products(sales_by_product, k), "category")


def filtered_charts(sales_by_time: DataFrame, selection: Selection) -> DataFrame:
    """Compute the four filtered revenue charts in one scan, as `chart`, `label`, `revenue`."""
    unpivoted = _unpivot_labels(
        selection.apply(sales_by_time), _CHARTS, "chart", "label", ["revenue"]
    )
    return revenue_by(unpivoted, "chart", "label")


def facet_counts(sales_by_time: DataFrame, selection: Selection) -> DataFrame:
    """For every value of each filter, count the rows that match the other filter."""
    flagged = sales_by_time.withColumns(
        {
            "date_matches": selection.date_matches(),
            "channel_matches": selection.channel_matches(),
        }
    )
    facets = _unpivot_labels(
        flagged,
        _FILTERS,
        "filter_name",
        "filter_value",
        ["date_matches", "channel_matches"],
    )
    matches_other_filter = expr(
        "if(filter_name = 'channel', date_matches, channel_matches)"
    )
    return facets.groupBy("filter_name", "filter_value").agg(
        count_if(matches_other_filter).alias("matching_rows")
    )


def _unpivot_labels(
    df: DataFrame,
    columns: dict[str, str],
    variable_col: str,
    value_col: str,
    id_cols: list[str],
) -> DataFrame:
    """Unpivot the given columns to long format, casting their values to strings."""
    string_cols = [
        col(column).cast("string").alias(name) for name, column in columns.items()
    ]
    return df.select(*id_cols, *string_cols).unpivot(
        id_cols, list(columns), variable_col, value_col
    )
