"""Exact, distributed isotonic regression of a rate on a score, using the pool adjacent violators algorithm (PAVA).

Adjacent scores pooled within a range partition are also pooled in the global fit. Each partition is therefore reduced
to a step function independently, and adjacent partitions are then merged in a tree reduction. Steps have distinct
rates, so a range of n rows produces at most about n^(2/3) steps.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnotnull, sequence

from starwake.operators.ordering import PARTITION_ID_COLUMN, range_partition
from starwake.session import shuffle_partitions

_SLICES_PER_MERGE = 16


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their rates are strictly increasing. A step's ``score`` is its lower bound."""
    steps, pooled = steps.sort_by("score"), []
    for end, (row_count, positives) in enumerate(
        zip(steps["row_count"].to_pylist(), steps["positives"].to_pylist())
    ):
        start = end
        while pooled and pooled[-1][3] * row_count >= positives * pooled[-1][2]:
            start, _, prev_row_count, prev_positives = pooled.pop()
            row_count = row_count + prev_row_count
            positives = positives + prev_positives
        pooled.append((start, end, row_count, positives))
    starts, ends, row_count, positives = map(list, zip(*pooled))
    start_columns = {
        name: steps[name].take(starts) for name in ("model", "score", "first_slice")
    }
    return pa.table(
        start_columns
        | {
            "last_slice": steps["last_slice"].take(ends),
            "row_count": row_count,
            "positives": positives,
        }
    )


def with_isotonic_rate(counts: DataFrame, output_col: str) -> DataFrame:
    """Add the least-squares fit of the positive rate, constrained to be non-decreasing in the score.

    ``counts`` must contain ``row_count`` and ``positives`` for each ``model`` and distinct ``score``.
    """
    partitioned_df = range_partition(counts, ["model", "score"])
    steps = partitioned_df.withColumns(
        {
            "first_slice": col(PARTITION_ID_COLUMN),
            "last_slice": col(PARTITION_ID_COLUMN),
        }
    ).drop(PARTITION_ID_COLUMN)
    merge_widths = [1]
    while merge_widths[-1] < shuffle_partitions(counts.sparkSession):
        merge_widths.append(merge_widths[-1] * _SLICES_PER_MERGE)
    for width in merge_widths:
        merge_groups = steps.withColumn(
            "stretch", floor(col("first_slice") / width)
        ).groupBy("model", "stretch")
        steps = merge_groups.applyInArrow(_pool_adjacent_violators, steps.schema)

    # Replicate each step to the partitions it spans, then forward-fill its rate from its lowest score.
    partition_ids = explode(sequence("first_slice", "last_slice")).alias(
        PARTITION_ID_COLUMN
    )
    rates = steps.select(
        "model",
        "score",
        partition_ids,
        (col("positives") / col("row_count")).alias(output_col),
    )
    running_window = Window.partitionBy("model", PARTITION_ID_COLUMN).orderBy("score")
    filled_df = partitioned_df.unionByName(rates, allowMissingColumns=True).withColumn(
        output_col, F.max(output_col).over(running_window)
    )
    return filled_df.filter(isnotnull("row_count")).drop(PARTITION_ID_COLUMN)
