"""Helpers for reading shuffle metrics from a DataFrame's executed plan."""


def _iter_shuffle_nodes(df):
    """Execute the DataFrame and yield each shuffle exchange in its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )


def collect_shuffle_stats(df):
    """Execute the DataFrame and return ``(column_count, row_count)`` for each shuffle in its final plan."""
    return [
        (
            node.schema().catalogString().count(":"),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _iter_shuffle_nodes(df)
    ]


def shuffled_rows(df):
    return sum(row_count for _, row_count in collect_shuffle_stats(df))


def shuffled_bytes(df):
    return sum(
        node.metrics().apply("shuffleBytesWritten").value()
        for node in _iter_shuffle_nodes(df)
    )
