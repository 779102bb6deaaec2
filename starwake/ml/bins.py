"""Feature binning. Trees split only at bin edges, so rows with identical bins can be treated as a single cell."""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, shiftleft, shiftright

from starwake.ml.branches import BIN_BITS, BINS
from starwake.ml.examples import Examples, as_matrix
from starwake.ml.scaling import Scaler
from starwake.operators.sampling import ticket

# As in MLlib, bin edges are estimated from a sample of about this size. All rows are then binned and used for training.
_QUANTILE_SAMPLE_ROWS = 10_000


def _compute_bin_edges(
    examples: Examples, scaler: Scaler, weights: tuple[float, float]
) -> list[list[float]]:
    """Compute edges for at most ``BINS`` weighted quantile bins per scaled feature, as balanced as ties allow."""
    sample = examples.rows.filter(
        pmod(ticket("bins", examples.seed), lit(examples.count)) < _QUANTILE_SAMPLE_ROWS
    )
    sample = sample.select(scaler.point().alias("point"), examples.label).toArrow()
    positive = sample[examples.label].to_numpy() == 1
    edges = []
    for feature in as_matrix(sample["point"]).T:
        values, ranks = np.unique(feature, return_inverse=True)
        splits = np.arange(min(len(values), BINS) - 1)
        if len(values) > BINS:
            cum_weight = (
                np.bincount(ranks, ~positive) * weights[0]
                + np.bincount(ranks, positive) * weights[1]
            ).cumsum()
            nearest = ((cum_weight[:-1] + cum_weight[1:]) / 2).searchsorted(
                (splits + 1) * cum_weight[-1] / BINS, "right"
            )
            # Shift splits that land on the same tied value to the next distinct values.
            splits = np.maximum.accumulate(nearest - splits) + splits
            splits = splits[splits < len(values) - 1]
        midpoints = (
            (values[splits] + values[splits + 1]) / 2 if len(splits) else values[-1:]
        )
        edges.append(
            [
                -math.inf,
                *np.unique(np.nextafter(midpoints, math.inf)).tolist(),
                math.inf,
            ]
        )
    return edges


def fit_bins(
    examples: Examples, scaler: Scaler, weights: tuple[float, float]
) -> Bucketizer:
    """Fit bins for the scaled features, using the (negative, positive) class ``weights``."""
    scaled_cols, bin_cols = (
        [f"{name}_{suffix}" for name in scaler.features] for suffix in ("scaled", "bin")
    )
    return Bucketizer(
        splitsArray=_compute_bin_edges(examples, scaler, weights),
        inputCols=scaled_cols,
        outputCols=bin_cols,
    )


def with_cell(df: DataFrame, scaler: Scaler, bucketizer: Bucketizer) -> DataFrame:
    """Add ``cell``, an integer that bit-packs the bin index of each scaled feature."""
    scaled_cols = dict(zip(bucketizer.getInputCols(), scaler.columns().values()))
    bin_cols = bucketizer.getOutputCols()
    cell = sum(
        shiftleft(col(name).cast("long"), BIN_BITS * index)
        for index, name in enumerate(bin_cols)
    )
    return bucketizer.transform(df.withColumns(scaled_cols)).select(
        *df.columns, cell.alias("cell")
    )


def decode_cell(scaler: Scaler) -> Column:
    """Unpack ``cell`` into an array of bin indices, in feature order."""
    return array(
        *(
            shiftright("cell", BIN_BITS * index) % BINS
            for index in range(len(scaler.features))
        )
    )
