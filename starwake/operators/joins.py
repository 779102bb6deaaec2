"""Skew-tolerant joins from a large table to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from starwake.session import checkpoint, shuffle_partitions

# Maximum number of rows to broadcast. Callers pass fixed-width rows of a few hundred bytes at most.
BROADCAST_ROWS = 250_000


def _join_by_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(key), how)
    # Too large to broadcast, so salt the join key. Each lookup row is replicated only for the salts its key occurs
    # with, so a hot key is spread over all partitions while a rare key still has a single copy.
    salted_df = rows.withColumn(
        "salt", pmod(xxhash64(*spread_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` to ``rows``. The ``spread_by`` columns derive the salt and should vary within a key.

    ``lookup_df`` is counted first, so it should be read from storage or checkpointed.
    """
    return _join_by_key(rows, lookup_df, key, spread_by, "left")


def lookup_join_with_counts(
    rows: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Like ``lookup_join``, but use the stored per-key ``count`` of ``rows`` to avoid shuffling rows with hot keys."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, "left")
    # At most BROADCAST_ROWS keys can exceed this frequency, and the rest are too rare to cause partition skew.
    (total_rows,) = key_counts.agg(F.sum("count")).first()
    hot_lookup_df = (
        key_counts.filter(col("count") * BROADCAST_ROWS > total_rows)
        .select(key)
        .join(lookup_df, key, "left")
    )
    hot_lookup_df = broadcast(
        checkpoint(hot_lookup_df.withColumnRenamed(key, "common_key"))
    )
    is_hot_key = col(key).eqNullSafe(col("common_key"))
    rare_joined_df = rows.join(hot_lookup_df, is_hot_key, "left_anti").join(
        lookup_df, key, "left"
    )
    return rare_joined_df.unionByName(
        rows.join(hot_lookup_df, is_hot_key).drop("common_key")
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Left-semi-join ``rows`` on all columns of ``keys_df``, handling skew in the same way as ``lookup_join``."""
    return _join_by_key(rows, keys_df, keys_df.columns, spread_by, "left_semi")
