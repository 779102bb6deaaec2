"""Deterministic exact-size sampling, train/test splits and random ordering.

Each row is assigned a hash of the seed, the purpose and its key (see ``ticket``), and the rows with the lowest hashes
are selected. Samples are therefore independent of the data layout and stable across task retries. The hash cutoff is
found using bounded-size histograms, so the rows themselves are never sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    when,
    xxhash64,
)

from starwake.functions.general import translate
from starwake.operators.ordering import with_global_row_number
from starwake.rules import (
    NEGATIVE_SAMPLE_FRACTION,
    POSITIVE_WEIGHT,
    ROW_KEY,
    SEED,
    TEST_FRACTION,
)
from starwake.session import checkpoint

# Leading hash bits resolved per scan: two scans handle 16 million rows, and three handle 68 billion.
HISTOGRAM_BITS = 12

_StratumSizes = dict[int, int]


def ticket(purpose: str, seed: int = SEED, key: Sequence[str] = ROW_KEY) -> Column:
    """Return a seeded 64-bit hash of the row key. Different ``purpose`` values give independent samples."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key)


def _to_fraction(share: float) -> Fraction:
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies from 0 to 1, not at {share}")
    return Fraction(str(share))


def _histogram(
    hashes_df: DataFrame, shift_bits: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the (hash prefix, row count) pairs for each stratum, in ascending prefix order."""
    bins = defaultdict(list)
    counts = hashes_df.groupBy("stratum", shiftright("ticket", shift_bits)).count()
    for stratum, prefix, count in sorted(counts.collect()):
        bins[stratum].append((prefix, count))
    return bins


class _StratifiedSample(NamedTuple):
    """The filter condition for the sampled rows (``won``) and the stratum row counts before sampling (``sizes``)."""

    won: Column
    sizes: _StratumSizes


def _sample_strata(
    rows: DataFrame,
    hash_col: Column,
    stratum_col: Column,
    get_quotas: Callable[[_StratumSizes], _StratumSizes],
) -> _StratifiedSample:
    """Sample the rows with the lowest hashes in each stratum. ``get_quotas`` maps stratum sizes to sample sizes."""
    hashes_df = rows.select(stratum_col.alias("stratum"), hash_col.alias("ticket"))
    shift_bits = 64 - HISTOGRAM_BITS
    bins = _histogram(hashes_df, shift_bits)
    sizes = defaultdict(
        int,
        {
            stratum: sum(count for _, count in stratum_bins)
            for stratum, stratum_bins in bins.items()
        },
    )
    remaining = {
        stratum: quota for stratum, quota in get_quotas(sizes).items() if quota > 0
    }
    # Hash prefix of the bin where each stratum reaches its quota, refined until it is a full hash value.
    cutoffs = {}
    while remaining:
        max_bin_size = 0
        for stratum in remaining:
            for prefix, count in bins[stratum]:
                if count >= remaining[stratum]:
                    cutoffs[stratum] = prefix
                    max_bin_size = max(max_bin_size, count)
                    break
                remaining[stratum] -= count
        if shift_bits == 0:
            break
        cutoff_bins_df = hashes_df.filter(
            shiftright("ticket", shift_bits) == translate("stratum", cutoffs, "long")
        )
        shift_bits = (
            0
            if max_bin_size <= 1 << HISTOGRAM_BITS
            else max(shift_bits - HISTOGRAM_BITS, 0)
        )
        bins = _histogram(cutoff_bins_df, shift_bits)
    return _StratifiedSample(
        coalesce(hash_col <= translate(stratum_col, cutoffs, "long"), lit(False)), sizes
    )


def _sample_condition_and_size(
    rows: DataFrame, label: str, share: float, seed: int
) -> tuple[Column, int]:
    fraction = _to_fraction(share)
    is_sampled_negative, sizes = _sample_strata(
        rows,
        ticket("sample", seed),
        col(label),
        lambda sizes: {0: round(sizes[0] * fraction)},
    )
    return (col(label) == 1) | is_sampled_negative, sizes[1] + round(
        sizes[0] * fraction
    )


def downsample_condition(
    rows: DataFrame,
    label: str,
    share: float = NEGATIVE_SAMPLE_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return a condition selecting all positives and exactly ``share`` of the negatives, rounding half to even."""
    return _sample_condition_and_size(rows, label, share, seed)[0]


def downsample(
    rows: DataFrame,
    label: str,
    share: float = NEGATIVE_SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Downsample the negative class using ``downsample_condition``, preserving all columns."""
    return rows.filter(downsample_condition(rows, label, share, seed))


def held_out(
    rows: DataFrame,
    share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: str | None = None,
) -> Column:
    """Return a condition selecting a holdout set of exactly ``share`` of the rows, rounded up.

    If ``stratify`` names a binary label column, the holdout set preserves that label's class proportions.
    """
    fraction = _to_fraction(share)

    def get_quotas(sizes: _StratumSizes) -> _StratumSizes:
        total_rows = sizes[0] + sizes[1]
        test_size = math.ceil(total_rows * fraction)
        positives = round(Fraction(test_size * sizes[1], total_rows or 1))
        return {0: test_size - positives, 1: positives}

    return _sample_strata(
        rows, ticket("split", seed), col(stratify) if stratify else lit(0), get_quotas
    ).won


def with_split(
    rows: DataFrame,
    share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: str | None = None,
) -> DataFrame:
    """Add a ``split`` column: 'test' for rows selected by ``held_out`` and 'train' for the rest."""
    return rows.withColumn(
        "split", when(held_out(rows, share, seed, stratify), "test").otherwise("train")
    )


class SampledSplit(NamedTuple):
    """All ``rows`` with their ``split``, and the ``sample`` subset, checkpointed to avoid rescanning the source."""

    rows: DataFrame
    sample: DataFrame


def sample_and_split(
    rows: DataFrame,
    label: str,
    *,
    stratified: bool = False,
    negative_share: float = NEGATIVE_SAMPLE_FRACTION,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    lay_out: Callable[
        [DataFrame, int], DataFrame
    ] = lambda sample_df, train_size: sample_df,
) -> SampledSplit:
    """Downsample negatives and add a ``split`` column: 'train' or 'test' for sampled rows, 'unused' for the rest.

    ``lay_out`` receives the sample and its training row count, and can repartition or sort it before checkpointing.
    """
    is_sampled, sample_size = _sample_condition_and_size(
        rows, label, negative_share, seed
    )
    sample_df = checkpoint(
        lay_out(
            rows.filter(is_sampled),
            sample_size - math.ceil(sample_size * _to_fraction(test_share)),
        )
    )
    is_test = held_out(sample_df, test_share, seed, label if stratified else None)
    split = when(~is_sampled, "unused").when(is_test, "test").otherwise("train")
    return SampledSplit(
        rows.withColumn("split", split), sample_df.withColumn("split", split)
    )


def with_random_position(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``position``, a random permutation of 1 to the number of rows."""
    return with_global_row_number(rows, [ticket("shuffle", seed), *ROW_KEY], "position")


def class_sizes(rows: DataFrame, label: str) -> _StratumSizes:
    """Count the rows in class 0 and class 1."""
    return dict(
        enumerate(
            rows.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first()
        )
    )


def balanced_class_weights(sizes: _StratumSizes) -> tuple[float, float]:
    """Return the (negative, positive) class weights that give both classes equal total weight."""
    return tuple((sizes[0] + sizes[1]) / (2 * max(sizes[value], 1)) for value in (0, 1))


def balanced_weight(label: str, sizes: _StratumSizes) -> Column:
    """Return a sample weight column that gives both classes equal total weight."""
    negative_weight, positive_weight = balanced_class_weights(sizes)
    return when(col(label) == 1, positive_weight).otherwise(negative_weight)


def fixed_weight(label: str, positive_weight: float = POSITIVE_WEIGHT) -> Column:
    """Return a sample weight column: ``positive_weight`` for positive rows and 1.0 otherwise."""
    return when(col(label) == 1, float(positive_weight)).otherwise(1.0)
