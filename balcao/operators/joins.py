"""Skew-tolerant joins for large fact tables.

Neither side is assumed to be small: Spark broadcasts one only if its size allows. When both sides
are shuffled, two mechanisms keep a hot key from overloading a single task.

* Keys detected by `annotate_hot_keys` are salted: their fact rows are distributed across all tasks,
  and their dimension rows are replicated to each.
* Adaptive query execution (AQE) splits any other skewed partition, but only if both sides come
  directly from a shuffle and no downstream step relies on the join's partitioning. An upstream
  deduplication or downstream aggregation on the same key would prevent that, so these joins use
  computed join keys whose partitioning no other step shares.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from balcao.operators.sizes import is_broadcastable

# A key is hot if it accounts for at least 1 in N rows, so there are at most N hot keys.
HOT_KEY_ONE_IN = 200
_SAMPLE_FRACTION = 0.01

_HOT_KEYS_METADATA_KEY = "hot_keys"


def annotate_hot_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Record the hot values of string or integer key columns in their column metadata.

    Hot keys are estimated from a sample. The metadata propagates with the column through later
    steps of a job and affects only how joins are partitioned.
    """
    unannotated = [
        name
        for name in columns
        if _HOT_KEYS_METADATA_KEY not in rows.schema[name].metadata
    ]
    if not unannotated or is_broadcastable(rows):
        return rows
    sample = rows.select(*unannotated).sample(_SAMPLE_FRACTION, seed=0)
    top_k_exprs = (
        f"approx_top_k(`{name}`, {HOT_KEY_ONE_IN}, 2000)" for name in unannotated
    )
    sample_size, *top_k_results = sample.selectExpr("count(*)", *top_k_exprs).first()
    for name, value_counts in zip(unannotated, top_k_results, strict=True):
        hot_keys = [
            value
            for value, count in value_counts
            if count * HOT_KEY_ONE_IN >= sample_size
        ]
        rows = rows.withMetadata(
            name,
            rows.schema[name].metadata | {_HOT_KEYS_METADATA_KEY: json.dumps(hot_keys)},
        )
    return rows


def is_hot_key(rows: DataFrame, column: str) -> Column:
    """Return a predicate matching the hot keys that `annotate_hot_keys` recorded for `column`."""
    return col(column).isin(_get_hot_keys(rows, column))


def clear_hot_key_metadata(rows: DataFrame) -> DataFrame:
    """Remove hot key metadata, which would go stale and expose ids in a stored table."""
    for field in rows.schema:
        if _HOT_KEYS_METADATA_KEY in field.metadata:
            metadata = {
                name: value
                for name, value in field.metadata.items()
                if name != _HOT_KEYS_METADATA_KEY
            }
            rows = rows.withMetadata(field.name, metadata)
    return rows


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    salt_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size (left, inner or semi). Null keys never match.

    Fact rows whose first key is hot are salted by partition id, or by the `salt_by` column.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    facts, dimension, salt_column = _spread(facts, dimension, join_keys, salt_by)
    return facts.join(dimension, [salt_column, *join_keys], how).drop(salt_column)


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other`, using a null-safe semi join."""
    return _filter_by_key(rows, other, keys, "left_semi")


def not_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`, using a null-safe anti join."""
    return _filter_by_key(rows, other, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_hot_keys(rows: DataFrame, column: str) -> list:
    return json.loads(rows.schema[column].metadata.get(_HOT_KEYS_METADATA_KEY, "[]"))


def _filter_by_key(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    rows, other, salt_column = _spread(rows, other.select(*keys), keys)
    join_condition = " AND ".join(
        f"`{name}` <=> `_other_{name}`" for name in (salt_column, *keys)
    )
    other_keys = other.toDF(*(f"_other_{name}" for name in other.columns))
    return rows.join(other_keys, expr(join_condition), how).drop(salt_column)


def _spread(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: str | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Add an extra join key to both sides: a salt for hot keys, and zero otherwise.

    Composite keys are usually distributed well enough, so they are salted only if `salt_by` is set.
    """
    salt_column = "_spread"
    while salt_column in map(str.lower, (*facts.columns, *dimension.columns)):
        salt_column += "_"
    hot_keys = _get_hot_keys(facts, keys[0])
    if not hot_keys or (len(keys) > 1 and not salt_by):
        # Zeros compress to almost nothing in a shuffle, but the optimizer would drop a literal zero.
        zero_salt = (xxhash64(*keys) == 0).cast("long")
        return (
            facts.withColumn(salt_column, zero_salt),
            dimension.withColumn(salt_column, zero_salt),
            salt_column,
        )

    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = col(keys[0])
    is_hot = coalesce(key.isin(hot_keys), key.isNull())
    # The partition id needs no extra column and is stable across task retries.
    salt_source = F.hash(salt_by) if salt_by else spark_partition_id()
    fact_salt = when(is_hot, pmod(salt_source, lit(num_salts))).otherwise(0)
    dimension_salts = explode(
        sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn(salt_column, fact_salt.cast("long")),
        dimension.withColumn(salt_column, dimension_salts).withColumn(
            salt_column, col(salt_column).cast("long")
        ),
        salt_column,
    )
