"""Training examples, partitioned for iterative model fitting."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    median,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from starwake.days import NotEnoughData
from starwake.ml.scaling import Scaler
from starwake.operators.sampling import class_sizes, ticket
from starwake.rules import FEATURES, ROW_KEY, SEED
from starwake.session import checkpoint

# Rows per shard. Shards train independently between averaging steps, so this affects the fitted model, as the seed
# does. Smaller shards increase parallelism; larger shards reduce task launch overhead.
SHARD_ROWS = 25_000


def _num_shards(count: int, shard_rows: int) -> int:
    return math.ceil(count / shard_rows) or 1


def deal(
    rows: DataFrame, count: int, seed: int = SEED, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Shuffle ``rows`` deterministically by row key and seed into enough partitions for ``count`` examples."""
    shuffle_key = ticket("shuffle", seed)
    return rows.repartition(
        _num_shards(count, shard_rows), shuffle_key
    ).sortWithinPartitions(shuffle_key)


@dataclass(frozen=True)
class Examples:
    """Checkpointed rows with key, feature and ``label`` columns, shuffled into ``shards`` partitions."""

    rows: DataFrame
    label: str
    class_sizes: dict[int, int]
    shards: int
    seed: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        label_col: str,
        seed: int = SEED,
        shard_rows: int = SHARD_ROWS,
    ) -> "Examples":
        """Shard ``rows`` using only their keys, the seed and ``shard_rows``, so fits are reproducible across clusters.

        The input is read twice, so pass a stored or checkpointed sample.
        """
        train_df = rows.select(*ROW_KEY, *FEATURES, label_col)
        class_counts = class_sizes(train_df, label_col)
        count = sum(class_counts.values())
        return cls(
            checkpoint(deal(train_df, count, seed, shard_rows)),
            label_col,
            class_counts,
            _num_shards(count, shard_rows),
            seed,
        )

    @classmethod
    def of_dealt(
        cls,
        rows: DataFrame,
        label_col: str,
        seed: int = SEED,
        shard_rows: int = SHARD_ROWS,
    ) -> "Examples":
        """Wrap ``rows`` already partitioned by ``deal`` and checkpointed, avoiding the copy that ``of`` makes."""
        train_df = rows.select(*ROW_KEY, *FEATURES, label_col)
        class_counts = class_sizes(train_df, label_col)
        return cls(
            train_df,
            label_col,
            class_counts,
            _num_shards(sum(class_counts.values()), shard_rows),
            seed,
        )

    @property
    def count(self) -> int:
        """The number of examples."""
        return sum(self.class_sizes.values())

    @cached_property
    def quantiles(self) -> np.ndarray:
        """The minimum, approximate 5%, 50% and 95% quantiles, and maximum, one column per feature, from a single pass.

        Quantiles are estimated per shard because merging the sketches would depend on task completion order.
        """
        self.require_rows()
        values_df = self.rows.select(
            spark_partition_id().alias("shard"), posexplode(array(*FEATURES))
        )
        percentiles = percentile_approx("col", [0.05, 0.5, 0.95]).alias("inner")
        shard_stats_df = values_df.groupBy("shard", "pos").agg(
            F.min("col").alias("low"), percentiles, F.max("col").alias("high")
        )
        medians = (median(col("inner")[index]) for index in range(3))
        return np.array(
            sorted(
                shard_stats_df.groupBy("pos")
                .agg(F.min("low"), *medians, F.max("high"))
                .collect()
            )
        ).T[1:]

    def minmax(self) -> Scaler:
        """Return a min-max scaler that maps each feature's observed range to [0, 1]."""
        mins, *_, maxs = self.quantiles
        return Scaler(FEATURES, tuple(mins.tolist()), tuple((maxs - mins).tolist()))

    def require_rows(self) -> None:
        """Fail fast with ``NotEnoughData`` if there are no training rows."""
        if not self.count:
            raise NotEnoughData(f"there are no rows to train the {self.label} model on")


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)
