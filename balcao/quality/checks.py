"""Table-level checks, defined declaratively so that all checks on a table share one scan."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from balcao.operators.dedupe import repeated_keys_by_hash
from balcao.operators.joins import union_all

PASS = "PASS"
FAIL = "FAIL"


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over a table, or over its duplicate keys if `repeats_of` is set."""

    table: str
    aggregate: str = "count(*)"
    repeats_of: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """A pass/fail condition on one or more measures.

    `value` and `passes` are SQL templates. `{0}`, `{1}` and so on are placeholders for the
    measures, and `{value}` is the placeholder for the reported value.
    """

    name: str
    measures: tuple[Measure, ...]
    value: str = "{0}"
    passes: str = "{value} = 0"


def check_empty(name: str, table: str) -> Check:
    """Check that the table is empty, reporting its row count."""
    return Check(name, (Measure(table),))


def check_unique(name: str, table: str, key_cols: Sequence[str]) -> Check:
    """Check key uniqueness, reporting the number of duplicate keys rather than duplicate rows."""
    return Check(name, (Measure(table, repeats_of=tuple(key_cols)),))


def check_always(name: str, table: str, condition: str) -> Check:
    """Check that all rows satisfy the condition, counting those where it is false or null."""
    return Check(name, (Measure(table, f"count_if(({condition}) IS NOT TRUE)"),))


def check_formula(name: str, table: str, column: str, formula: str) -> Check:
    """Check that a column matches a formula, using null-safe equality."""
    return check_always(name, table, f"{column} <=> ({formula})")


def check_domain(
    name: str, table: str, column: str, allowed_values: Sequence[str]
) -> Check:
    """Check that a column contains only allowed values and no nulls."""
    return check_always(
        name, table, f"{column} IN ({', '.join(map(repr, allowed_values))})"
    )


def check_not_null(name: str, table: str, columns: Sequence[str]) -> Check:
    """Check that the columns contain no nulls."""
    return check_always(
        name, table, " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )


def check_implies(name: str, table: str, row_filter: str, condition: str) -> Check:
    """Check that all rows matching `row_filter` satisfy `condition`."""
    return check_always(name, table, f"({row_filter}) IS NOT TRUE OR ({condition})")


def check_rate(name: str, table: str, condition: str, max_pct: int) -> Check:
    """Check that strictly less than `max_pct` percent of rows match. An empty table fails."""
    measures = (Measure(table, f"count_if({condition})"), Measure(table))
    return Check(name, measures, passes=f"{{0}} * 100 < {{1}} * {max_pct}")


def check_totals_match(name: str, table: str, ref_table: str, column: str) -> Check:
    """Check that a column's sum matches exactly in two tables, treating a null sum as 0."""
    return _check_equal(name, table, ref_table, f"coalesce(sum({column}), 0)")


def check_row_counts(name: str, table: str, ref_table: str) -> Check:
    """Check that two tables have the same row count."""
    return _check_equal(name, table, ref_table, "count(*)")


def quality_report(
    read_table: Callable[[str], DataFrame],
    checks: Sequence[Check],
    extra_measures: Sequence[Measure] = (),
) -> DataFrame:
    """Return a lazy DataFrame with the `check_name`, `value` and `status` of each check.

    A failed check does not stop the others. `extra_measures` are computed in the same scans
    and appended as one column each.
    """
    measures = dict.fromkeys(
        chain(*(check.measures for check in checks), extra_measures)
    )
    aliases = {measure: f"measure_{index}" for index, measure in enumerate(measures)}
    aggs_by_scan = defaultdict(list)
    for measure, alias in aliases.items():
        aggs_by_scan[measure.table, measure.repeats_of].append(
            f"{measure.aggregate} AS {alias}"
        )

    scan_results = union_all(
        (
            repeated_keys_by_hash(read_table(table), key) if key else read_table(table)
        ).selectExpr(*aggs)
        for (table, key), aggs in aggs_by_scan.items()
    )
    measure_values = scan_results.selectExpr(
        *(f"max({c}) AS {c}" for c in aliases.values())
    )
    check_results = array(*(_check_result_struct(check, aliases) for check in checks))
    return measure_values.select(
        inline(check_results), *map(aliases.get, extra_measures)
    )


def _check_equal(name: str, table: str, ref_table: str, aggregate: str) -> Check:
    return Check(
        name,
        (Measure(table, aggregate), Measure(ref_table, aggregate)),
        "abs({0} - {1})",
    )


def _check_result_struct(check: Check, aliases: dict[Measure, str]) -> Column:
    columns = [aliases[measure] for measure in check.measures]
    value_expr = check.value.format(*columns)
    pass_condition = check.passes.format(*columns, value=value_expr)
    return struct(
        lit(check.name).alias("check_name"),
        expr(f"double({value_expr}) AS value"),
        expr(f"if({pass_condition}, '{PASS}', '{FAIL}') AS status"),
    )
