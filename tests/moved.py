"""How many rows a query moves between tasks, read from the metrics of its executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def most_rows_moved(df: DataFrame) -> tuple[list, int]:
    """The result of ``df`` and the rows that the largest of its shuffles wrote."""
    rows, most = df.collect(), 0
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        written = plan.metrics().get("shuffleRecordsWritten")
        if written.isDefined():
            most = max(most, written.get().value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return rows, most
