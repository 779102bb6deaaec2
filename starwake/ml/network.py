"""The production model: a scaler, one ReLU hidden layer and a logistic output."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from starwake.ml.scaling import Scaler
from starwake.rules import FEATURES

# Rows scored per chunk, sized so that the hidden activations fit in the CPU cache.
_ROWS_PER_STEP = 512


class NetworkWeights(NamedTuple):
    """Network weights and biases. ``hidden_weights`` has shape (features, hidden units)."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: float


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-logits))`` without overflow."""
    exp_neg_abs = np.exp(-np.abs(logits))
    return np.where(logits >= 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)


@dataclass(frozen=True, eq=False)
class Network:
    """A trained network and the scaler used to train it."""

    scaler: Scaler
    layers: NetworkWeights

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the unscaled feature columns."""
        return predict_with_selected_network([self], lit(0))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        return df.withColumn(output_col, self.probability())


def _forward(
    features: np.ndarray,
    offsets: np.ndarray,
    spreads: np.ndarray,
    layers: NetworkWeights,
) -> np.ndarray:
    logits = np.empty(len(features))
    for start in range(0, len(features), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        # Unlike a BLAS product, einsum sums in the same order for every row, so equal rows get identical scores.
        hidden = np.einsum(
            "ni,ij->nj", (features[chunk] - offsets) / spreads, layers.hidden_weights
        )
        logits[chunk] = np.einsum(
            "nj,j->n", np.maximum(hidden + layers.hidden_bias, 0), layers.output_weights
        )
    return logistic(logits + layers.output_bias)


def predict_with_selected_network(
    networks: Sequence[Network], network_index: Column
) -> Column:
    """Score each row with ``networks[network_index]``, so that a single pass can use several model versions.

    Returns null where ``network_index`` or any feature is null. A thousand multiplications per row are far too many
    for one generated JVM method, so this is the only row-wise step that runs as a vectorised Arrow UDF.
    """
    network_params = [
        (
            np.array(net.scaler.offsets),
            np.array([spread or 1.0 for spread in net.scaler.spreads]),
            net.layers,
        )
        for net in networks
    ]

    @arrow_udf("double")
    def network_probability(*columns: pa.Array) -> pa.Array:
        network_indices, *features = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        matrix = np.column_stack(features)
        scores = np.full(len(network_indices), np.nan)
        for index, params in enumerate(network_params):
            row_mask = network_indices == index
            scores[row_mask] = _forward(matrix[row_mask], *params)
        return pa.array(scores, mask=np.isnan(scores))

    # Mark the UDF nondeterministic so that Spark does not copy it into a pushed-down filter and score each row twice.
    return network_probability.asNondeterministic()(
        network_index, *(col(name).cast("double") for name in FEATURES)
    )
