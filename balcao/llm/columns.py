"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    translate,
)


def sanitized_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold in [0, `n_folds`) by hashing `doc_id`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
