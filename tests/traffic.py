"""Counting the rows that a plan sends between tasks."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(tables: Iterable[DataFrame], column: str) -> int:
    """How many rows with a column are shuffled to compute tables, except to lay them out."""
    return sum(
        _metric(node, "shuffleRecordsWritten")
        for node in _executed_plan_nodes(tables, "Exchange")
        if column in list(node.schema().fieldNames())
        and "REBALANCE" not in node.shuffleOrigin().toString()
    )


def shuffle_sizes(tables: Iterable[DataFrame], column: str) -> list[int]:
    """The rows of each shuffle with a column, layout included, behind the tables that have it."""
    nodes = _executed_plan_nodes(
        (rows for rows in tables if column in rows.columns), "Exchange"
    )
    with_column = (node for node in nodes if column in list(node.schema().fieldNames()))
    return [_metric(node, "shuffleRecordsWritten") for node in with_column]


def shuffled_bytes(rows: DataFrame) -> int:
    """How many bytes are shuffled to compute rows."""
    return sum(
        _metric(node, "shuffleBytesWritten")
        for node in _executed_plan_nodes([rows], "Exchange")
    )


def largest_broadcast(tables: Iterable[DataFrame]) -> int:
    """The most rows that are broadcast at once to compute tables."""
    nodes = _executed_plan_nodes(tables, "BroadcastExchange")
    return max((_metric(node, "numOutputRows") for node in nodes), default=0)


def _metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def _executed_plan_nodes(tables: Iterable[DataFrame], name: str) -> Iterator:
    for rows in list(tables):
        execution = rows._jdf.queryExecution()
        execution.toRdd().count()
        yield from _find_plan_nodes(execution.executedPlan(), name)


def _find_plan_nodes(plan, wanted: str) -> Iterator:
    name = plan.nodeName()
    if name == wanted:
        yield plan
    if name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = map(plan.children().apply, range(plan.children().size()))
    for child in children:
        yield from _find_plan_nodes(child, wanted)
