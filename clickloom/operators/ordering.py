"""Running totals and row numbers over groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned, so a large group
spans many partitions, and each partition is offset by the total of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.storage import checkpoint


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add a cumulative sum of each of ``measures`` within the group, including the current row.

    For a measure ``x``, the column ``x_total`` holds the sum over the whole group. Group columns
    must not be null, and ``order_cols`` must uniquely identify each row within its group.
    """
    if not group_cols:
        return with_running_totals(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_cols, **measures
        ).drop("_all")

    # Range boundaries are sampled, so checkpoint to ensure both downstream reads see the same partitions.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_block"]

    # These windows stay small: each group has at most one row per partition.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_{name}_start"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"_{name}_start") + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    joined_df = partitioned_df.join(offsets_df.hint("shuffle_hash"), partition_keys)
    return joined_df.withColumns(running_totals).drop(
        "_block", *(f"_{name}_start" for name in measures)
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, and the group size as ``<output_col>_total``."""
    return with_running_totals(
        rows, group_cols, order_cols, **{output_col: F.lit(1)}
    ).withColumn(output_col, F.col(output_col) - 1)


def top_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    Spark applies the ``row_number`` limit before the shuffle, so no task processes a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)
