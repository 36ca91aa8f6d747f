"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame

_PLAN_ANTIPATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a Python function called per row": r"BatchEvalPython|ArrowEvalPython",
    "a window or sort in a single task": r"Sort \[.*\n.*Exchange SinglePartition",
    "an aggregate that holds all values of a group": r"[ _\[]percentile\(",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the scan's output rows before the Filter node. Assumes one scan and no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    for description, pattern in _PLAN_ANTIPATTERNS.items():
        assert not re.search(pattern, plan), f"the plan has {description}:\n{plan}"
