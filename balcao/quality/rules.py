"""Row-level data quality rules, defined as named SQL predicates.

A FAIL rule is a hard constraint: any violation blocks the table from being published. A WARN rule
tracks a known issue: violations are counted but the rows are kept, since dropping a sale would
change revenue. A rule passes only when its predicate is true, so null counts as a violation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count_if, expr, sort_array, when

FAIL = "fail"
WARN = "warn"


class QualityError(RuntimeError):
    """Raised when data violates a FAIL rule or an audit check. The message lists all failures."""


@dataclass(frozen=True)
class Rule:
    """A row-level predicate with severity `FAIL` or `WARN`."""

    name: str
    condition: str
    severity: str = FAIL


@dataclass(frozen=True)
class Verdict:
    """The result of validating a table against its rules."""

    row_count: int
    failed_rows: int
    warned_rows: int
    violations: dict[Rule, int]

    @classmethod
    def from_counts(cls, rules: Sequence[Rule], counts: Mapping[str, int]) -> "Verdict":
        """Build a validation result from the values of the `rule_counts` aggregates."""
        violations = {rule: counts[rule.name] for rule in rules}
        return cls(
            counts["row_count"],
            counts["failed_rows"],
            counts["warned_rows"],
            violations,
        )

    def broken(self, severity: str = FAIL) -> str:
        """Format the violated rules of the given severity with their row counts; empty if none."""
        return ", ".join(
            f"{rule.name} ({count} of {self.row_count} rows)"
            for rule, count in self.violations.items()
            if count and rule.severity == severity
        )


def passes_rules(rules: Sequence[Rule], severity: str = FAIL) -> Column:
    """Return a non-null boolean column: true if the row passes all rules of the given severity."""
    conditions = [f"({rule.condition})" for rule in rules if rule.severity == severity]
    return expr(f"({' AND '.join(conditions) or 'true'}) IS TRUE")


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return a sorted array of the names of the FAIL rules that a row violates."""
    names = [
        when(_violates_rule(rule), rule.name) for rule in rules if rule.severity == FAIL
    ]
    return sort_array(array_compact(array(*names)))


def rule_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates that count total, failed and warned rows, and violations per rule."""
    return [
        F.count("*").alias("row_count"),
        count_if(~passes_rules(rules, FAIL)).alias("failed_rows"),
        count_if(~passes_rules(rules, WARN)).alias("warned_rows"),
        *(count_if(_violates_rule(rule)).alias(rule.name) for rule in rules),
    ]


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `rule_name`, `severity`, `checked_rows` and `violations` per rule in a single scan."""
    stack_args = ", ".join(
        f"'{r.name}', '{r.severity}', row_count, `{r.name}`" for r in rules
    )
    return df.agg(*rule_counts(rules)).selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule_name, severity, checked_rows, violations)"
    )


def _violates_rule(rule: Rule) -> Column:
    return expr(f"({rule.condition}) IS NOT TRUE")
