"""Per-product sales aggregates, maintained incrementally without reading the sales history.

Only counts and exact sums are stored, so a removed sale can simply be subtracted. Each sum has its
own non-null count, which distinguishes a total of zero from one whose inputs are all null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from balcao.functions.money import EXACT_SUM_TYPE, mean_from_sum
from balcao.incremental.merge import Change
from balcao.operators.joins import union_all

# Maps each measure to the SQL expression for one sale's contribution and its data type.
_MEASURES = {
    "sale_count": ("1", "bigint"),
    "quantity_count": ("int(quantity IS NOT NULL)", "bigint"),
    "units": ("zeroifnull(quantity)", "decimal(38,0)"),
    "priced_count": ("int(revenue IS NOT NULL)", "bigint"),
    "earned": ("zeroifnull(revenue)", EXACT_SUM_TYPE),
}


def product_ledger(sales: DataFrame) -> DataFrame:
    """Aggregate sales into one row of additive measures per `product_id`."""
    return _sum_deltas(_to_signed_deltas(sales, 1))


def update_product_aggregates(aggregates: DataFrame, change: Change) -> DataFrame:
    """Apply a sales change to the aggregates, dropping products with no remaining sales."""
    return _sum_deltas(
        union_all(
            [
                aggregates,
                _to_signed_deltas(change.added, 1),
                _to_signed_deltas(change.removed, -1),
            ]
        )
    )


def to_product_sales(aggregates: DataFrame) -> DataFrame:
    """Convert the stored aggregates to the equivalent output of `aggregate_product_sales`."""
    return aggregates.select(
        "product_id",
        "sale_count",
        when(col("quantity_count") > 0, col("units").try_cast("bigint")).alias(
            "units_sold"
        ),
        when(col("priced_count") > 0, col("earned")).alias("earned"),
        mean_from_sum("earned", "priced_count").alias("avg_ticket"),
    )


def _to_signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"{sign} * CAST({expr} AS {dtype}) AS {name}"
        for name, (expr, dtype) in _MEASURES.items()
    )
    return sales.selectExpr("product_id", *delta_exprs)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name) for name, (_, dtype) in _MEASURES.items()
    )
    return deltas.groupBy("product_id").agg(*sum_exprs).filter("sale_count > 0")
