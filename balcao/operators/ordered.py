"""Window functions over groups of any size, up to a whole table.

A standard window sends each group to one task. These operators range-partition the rows evenly
instead, so a large group spans many partitions. Each partition receives a carry-in row summarizing
the preceding partitions, and a standard window then runs within each partition. The results match
those of a standard window, provided that ties in the ordering do not affect the outcome.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from balcao.sources.scratch import checkpoint_rows

_SLICE = "_slice"
_OWN_ROW = "_own_row"


class _RangePartitions:
    """Rows split by sort order into consecutive range partitions, numbered from 0."""

    def __init__(
        self, df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
    ):
        # Range boundaries are sampled. Checkpointing keeps them stable across later scans.
        partitioned = df.repartitionByRange(*groups, *order_by)
        self.rows = checkpoint_rows(
            partitioned.withColumns({_SLICE: spark_partition_id(), _OWN_ROW: lit(True)})
        )
        self.count = max(self.rows.rdd.getNumPartitions(), 1)
        self._carried_row_first = Window.partitionBy(*groups, _SLICE).orderBy(
            _OWN_ROW, *order_by
        )

    def up_to(self, offset: int) -> WindowSpec:
        """Return the frame from the start of a group to `offset` rows after the current row."""
        return self._carried_row_first.rowsBetween(Window.unboundedPreceding, offset)

    def evaluate(self, columns: Mapping[str, Column], carry_in: DataFrame) -> DataFrame:
        """Add window columns, including each partition's carry-in row in the calculation."""
        df = self.rows
        if self.count > 1:
            df = df.unionByName(carry_in, allowMissingColumns=True)
        repartitioned = df.repartitionById(self.count, _SLICE)
        return (
            repartitioned.withColumns(dict(columns))
            .filter(_OWN_ROW)
            .drop(_SLICE, _OWN_ROW)
        )


def row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number all rows from 1 with a single shuffle, by offsetting ids in each sorted partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _SLICE: spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    indexed = checkpoint_rows(sorted_df.withColumns(id_columns))
    partition_stats = indexed.groupBy(_SLICE).agg(
        count("*").alias("_size"), F.max(output_column).alias("_last")
    )
    # The window and the broadcast hold only one row per partition.
    offset = F.sum("_size").over(Window.orderBy(_SLICE)) - col("_last")
    with_offsets = indexed.join(
        broadcast(partition_stats.select(_SLICE, offset.alias("_shift"))), _SLICE
    )
    return with_offsets.withColumn(
        output_column, col(output_column) + col("_shift")
    ).drop(_SLICE, "_shift")


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
    grand_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a cumulative sum per group for each expression in `totals`, including the current row.

    `grand_totals` maps additional output columns to entries of `totals` to sum over all rows.
    """
    partitions = _RangePartitions(df.withColumns(dict(totals)), groups, order_by)
    subtotals = partitions.rows.groupBy(*groups, _SLICE).agg(
        *(F.sum(n).alias(n) for n in totals)
    )
    # This window holds at most one row per range partition.
    window = Window.partitionBy(*groups).orderBy(_SLICE)
    carry_in = subtotals.select(
        *groups,
        lead(_SLICE).over(window).alias(_SLICE),
        *(F.sum(name).over(window).alias(name) for name in totals),
    ).dropna(subset=_SLICE)
    result = partitions.evaluate(
        {name: F.sum(name).over(partitions.up_to(0)) for name in totals}, carry_in
    )
    for name, source_column in (grand_totals or {}).items():
        result = result.withColumn(
            name, partitions.rows.agg(F.sum(source_column)).scalar()
        )
    return result


def forward_fill(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    groups: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Forward-fill a column with the last non-null value in its group, in ascending order.

    With `include_current=False`, this is equivalent to `lag` for a column without nulls.
    """
    partitions = _RangePartitions(df, groups, order_by)
    last_values = (
        partitions.rows.filter(isnotnull(column))
        .groupBy(_SLICE)
        .agg(F.max(struct(*groups, *order_by, column)).alias("closing"))
    )
    # Propagate each partition's last value up to and including the next partition that has one.
    # This window also holds only one row per partition.
    fill_through = lead(_SLICE, default=partitions.count).over(Window.orderBy(_SLICE))
    carry_in = (
        last_values.withColumn("later", sequence(col(_SLICE) + 1, fill_through))
        .select(explode("later").alias(_SLICE), "closing.*")
        .filter(col(_SLICE) < partitions.count)
    )
    frame = partitions.up_to(0 if include_current else -1)
    return partitions.evaluate(
        {column: last(column, ignorenulls=True).over(frame)}, carry_in
    )


def as_of_join(
    events: DataFrame, states: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    `states` must have one row per key and time, and no time may be null. Unmatched events get
    nulls, and key comparison is null-safe. Both inputs are merged into one ordered sequence, so
    the work is linear in the number of events and states per key.
    """
    state_columns = [
        name for name in states.columns if name not in (*keys, time_column)
    ]
    # States have a null tiebreak, so they sort before events with the same timestamp. Events get
    # distinct tiebreaks, which lets a skewed timestamp span several partitions.
    timeline = events.withColumn("_tiebreak", xxhash64(*events.columns)).unionByName(
        states.select(*keys, time_column, struct(*state_columns).alias("_state")),
        allowMissingColumns=True,
    )
    filled = forward_fill(timeline, "_state", [time_column, "_tiebreak"], keys)
    return filled.filter("_tiebreak IS NOT NULL").select(*events.columns, "_state.*")
