"""Aggregate expressions shared by most sales queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_sum

from balcao.functions.money import total


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions for `sale_count`, `units_sold` and `revenue`."""
    return [
        count("*").alias("sale_count"),
        try_sum("quantity").alias("units_sold"),
        total("revenue").alias("revenue"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up the output of `sales_aggregates` to a coarser grain."""
    return [
        F.sum("sale_count").alias("sale_count"),
        try_sum("units_sold").alias("units_sold"),
        total("revenue").alias("revenue"),
    ]
