"""Read shuffle metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def shuffled_rows(collected_df: DataFrame, column: str) -> int:
    """Count rows written by shuffles that include ``column``. The DataFrame must have been collected with AQE disabled."""
    return _sum_shuffle_metric(collected_df, column, "shuffleRecordsWritten")


def shuffled_bytes(collected_df: DataFrame, column: str) -> int:
    """Return the uncompressed size in bytes of the rows counted by :func:`shuffled_rows`."""
    return _sum_shuffle_metric(collected_df, column, "dataSize")


def _sum_shuffle_metric(collected_df: DataFrame, column: str, metric: str) -> int:
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply(metric).value()
    return total
