"""Top-N queries, row numbers and running totals that never sort an entire table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from starwake.session import checkpoint, create_small_dataframe

Order = Sequence[Column | str]

# Name of the partition ID column added by ``range_partition``.
PARTITION_ID_COLUMN = "slice_number"


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task computes a local top N, and only those are merged."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew. This optimization
    applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(PARTITION_ID_COLUMN, spark_partition_id())
    )


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Split ``df`` into sorted range partitions of roughly equal size. ``order_by`` should have few ties.

    Spark samples the data to choose boundaries, so the result is checkpointed to keep partitions stable downstream.
    """
    return checkpoint(_range_partition_and_sort(df, order_by))


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, using one shuffle."""
    # IDs are consecutive within a partition, so the row number is the ID plus a per-partition offset.
    indexed_df = checkpoint(
        _range_partition_and_sort(df, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    # Only one row per shuffle partition is collected to the driver and broadcast back.
    partition_stats = sorted(
        indexed_df.groupBy(PARTITION_ID_COLUMN)
        .agg(count("*").alias("size"), F.max(output_col).alias("last_id"))
        .collect()
    )
    cumulative_counts = accumulate(row.size for row in partition_stats)
    offsets = [
        (row[PARTITION_ID_COLUMN], last_row_number - row.last_id)
        for row, last_row_number in zip(partition_stats, cumulative_counts)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, f"{PARTITION_ID_COLUMN} int, id_shift long"
            )
        ),
        PARTITION_ID_COLUMN,
    )
    return joined_df.select(
        *df.columns, (col(output_col) + col("id_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals per group, including the current row. ``totals`` maps output names to input columns."""
    partitioned_df = range_partition(df, [*group_by, *order_by])
    partition_sums = partitioned_df.groupBy(*group_by, PARTITION_ID_COLUMN).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in totals
        )
    )
    running_window = (
        Window.partitionBy(*group_by, PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(
        partition_sums.select(*group_by, PARTITION_ID_COLUMN, offsets.alias("carried")),
        [*group_by, PARTITION_ID_COLUMN],
    ).select(
        *df.columns,
        *(
            (col("carried")[name] + F.sum(column).over(running_window)).alias(name)
            for name, column in totals.items()
        ),
    )
