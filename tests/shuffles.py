"""Count the rows shuffled by a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pageworth.runtime import session_option


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` with AQE and auto-broadcast disabled and count the shuffle records written."""

    def sum_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_records_written(children.apply(i)) for i in range(children.size())
        )

    with (
        session_option(df.sparkSession, "spark.sql.adaptive.enabled", "false"),
        session_option(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        df = df.select("*")
        df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())
