"""Row-level silver changes between two full exports, which a refresh would overwrite untracked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
)

from balcao.functions.labels import first_matching_label
from balcao.functions.money import AMOUNT_TYPE, zero_if_null, to_amount
from balcao.operators.joins import union_all
from balcao.silver.entity import Entity
from balcao.silver.layer import ENTITIES, SilverViews
from balcao.silver.sales import CALENDAR, SALES
from balcao.sources.feeds import Load
from balcao.sources.warehouse import Warehouse

CHANGE_LOG = "quality.refresh_changes"

# Columns that an entity's `derive` computes from other columns; they cannot change independently.
_DERIVED = {SALES.name: (*CALENDAR, "revenue")}


def export_changes(load_old: Load, load_new: Load) -> DataFrame:
    """Diff two cleaned exports and return one row per table and changed key.

    `change_type` is INSERTED, DELETED or UPDATED. An update lists its `changed_columns` in
    alphabetical order. For sales, `revenue_change` sums to the change in total revenue.
    """
    old_tables = SilverViews(load_old).tables()
    new_tables = SilverViews(load_new).tables()
    return union_all(_diff_entity(e, old_tables[e], new_tables[e]) for e in ENTITIES)


def log_changes(warehouse: Warehouse, load_old: Load, load_new: Load) -> DataFrame:
    """Publish the changes between two exports as `quality.refresh_changes`, replacing the last."""
    with warehouse.begin() as release:
        release.write(CHANGE_LOG, export_changes(load_old, load_new))
    return release.read(CHANGE_LOG)


def _diff_entity(entity: Entity, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    changed_cols = (when(~old[c].eqNullSafe(new[c]), c) for c in sorted(entity.columns))
    change_type = first_matching_label(
        {"INSERTED": old.isNull(), "DELETED": new.isNull()}, "UPDATED"
    )
    key_id, *competitor = map(col, entity.key)
    return _differing_pairs(entity, old_df, new_df).select(
        lit(entity.name).alias("table_name"),
        key_id.alias("key_id"),
        coalesce(*competitor, lit(None).cast("string")).alias("competitor"),
        change_type.alias("change_type"),
        when(change_type == "UPDATED", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        _revenue_change(entity, old, new).alias("revenue_change"),
    )


def _differing_pairs(entity: Entity, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each changed key with its `old` and `new` row structs, using null-safe comparison.

    Keys are unique on both sides, so there is no key skew. Derived columns are dropped before
    the shuffle and recomputed for the changed rows.
    """
    derived_cols = _DERIVED.get(entity.name, ())
    tagged = (
        old_df.withColumn("_is_new", lit(False)),
        new_df.withColumn("_is_new", lit(True)),
    )
    combined = union_all(tagged).drop(*derived_cols).repartition(*entity.key)
    values = struct(*combined.drop(*entity.key, "_is_new").columns).alias("_values")
    key_window = Window.partitionBy(*entity.key).orderBy("_is_new")
    other_values = coalesce(
        lag("_values").over(key_window), lead("_values").over(key_window)
    )
    paired = combined.select(*entity.key, "_is_new", values).withColumn(
        "_other", other_values
    )
    changed = paired.filter("NOT _values <=> _other").select(
        *entity.key, "_is_new", "_values.*"
    )
    row_struct = struct(*entity.columns)
    is_new = col("_is_new")
    return (
        (entity.derive(changed) if derived_cols else changed)
        .groupBy(*entity.key)
        .agg(
            first(when(~is_new, row_struct), ignorenulls=True).alias("old"),
            first(when(is_new, row_struct), ignorenulls=True).alias("new"),
        )
    )


def _revenue_change(entity: Entity, old: Column, new: Column) -> Column:
    if "revenue" not in entity.columns:
        return lit(None).cast(AMOUNT_TYPE)
    return to_amount(zero_if_null(new["revenue"]) - zero_if_null(old["revenue"]))
