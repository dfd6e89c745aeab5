"""Ranking, top-k and exact quantiles without sorting a whole table in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.operators.ordered import row_numbers, running_totals
from balcao.sources.scratch import checkpoint_rows


def desc_with_tiebreak(measure: str, tiebreak: str) -> list[Column]:
    """Order by a measure descending, then by an id ascending, with nulls last in both."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreak)]


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps or ties."""
    ranked = running_totals(df, {rank_column: lit(1)}, order_by, groups)
    return ranked.withColumn(rank_column, col(rank_column).cast("int"))


def global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Number all rows from 1, without gaps or ties."""
    return row_numbers(df, order_by, rank_column).withColumn(
        rank_column, col(rank_column).cast("int")
    )


def top_by_rank(ranked: DataFrame, rank_column: str, k: int | None) -> DataFrame:
    """Return the rows whose precomputed rank is at most k, or all rows if k is None."""
    return ranked if k is None else ranked.filter(col(rank_column) <= k)


def top_by_measure(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_column: str
) -> DataFrame:
    """Return the top k rows with their rank. Each task emits only its local top k."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))


def top_within(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top k rows of each group with their rank.

    For k up to 1,000, Spark keeps only each task's top k rows per group before the shuffle.
    """
    window = Window.partitionBy(*groups).orderBy(*order_by)
    return top_by_rank(
        df.withColumn(rank_column, row_number().over(window)), rank_column, k
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, as one struct column per fraction.

    `low` is the smallest value with at least that fraction of the group at or below it, and
    `high` is the smallest with more. They differ only when the quantile falls between two rows,
    so their mean at 1/2 is the median. Null is treated as a regular group key.
    """
    histogram = checkpoint_rows(
        df.filter(isnotnull(value_column))
        .groupBy(struct(*groups).alias("_group"), value_column)
        .agg(count("*").alias("_rows"))
        .withColumn("_hash", xxhash64("_group"))
    )
    histogram = annotate_hot_keys(histogram, ["_hash"])
    join_keys = ["_hash", "_group"]
    group_sizes = histogram.groupBy(*join_keys).agg(F.sum("_rows").alias("_size"))
    cumulative_counts = running_totals(
        histogram, {"_through": col("_rows")}, [value_column], ["_group"]
    )

    def quantile(fraction: Fraction) -> Column:
        rank_diff = (
            col("_through") * fraction.denominator - col("_size") * fraction.numerator
        )
        return struct(
            F.min(when(rank_diff >= 0, col(value_column))).alias("low"),
            F.min(when(rank_diff > 0, col(value_column))).alias("high"),
        )

    return (
        lookup(cumulative_counts, group_sizes, join_keys, salt_by=value_column)
        .groupBy("_group")
        .agg(*(quantile(fraction).alias(name) for name, fraction in fractions.items()))
        .select("_group.*", *fractions)
    )
