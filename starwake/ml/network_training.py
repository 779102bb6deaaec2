"""Data-parallel training of the production network.

MLlib's perceptron uses sigmoid activations, so it cannot produce the ReLU networks stored in the registry. In each
training round, every shard runs mini-batch Adam (Kingma and Ba, 2015) from the same weights for a number of epochs,
and Spark then averages the shards' weights (local SGD; Stich, 2019). The examples stay on the executors, and each
Spark job covers hundreds of gradient steps instead of one.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from starwake.ml.examples import Examples, as_matrix
from starwake.ml.network import NetworkWeights, Network, logistic
from starwake.ml.scaling import Scaler
from starwake.session import cached

log = logging.getLogger(__name__)

# Standard Adam defaults: decay rates of the two moment estimates, and an epsilon to avoid division by zero.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class NetworkSettings:
    """Network size and optimiser hyperparameters. An iteration is one epoch over all examples."""

    hidden_units: int = 100
    max_iterations: int = 500
    batch_rows: int = 200
    learning_rate: float = 2e-3
    weight_decay: float = 1e-4
    # Approximate gradient steps per round before shards are averaged. A round is capped at ``longest_stretch`` epochs.
    steps_per_stretch: int = 600
    longest_stretch: int = 50
    # A round that cuts loss by less than ``tolerance`` halves the learning rate; stop after ``patience`` such rounds.
    tolerance: float = 1e-3
    patience: int = 2


class _Adam(NamedTuple):
    """Adam optimiser state: the flattened weights and the first and second moment estimates of their gradients."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def start(cls, num_features: int, num_hidden: int, seed: int) -> "_Adam":
        """Create the initial state with Glorot-uniform weights."""
        bounds = np.sqrt(
            6
            / np.repeat(
                [num_features + num_hidden, num_hidden + 1],
                [(num_features + 1) * num_hidden, num_hidden + 1],
            )
        )
        weights = np.random.default_rng(seed).uniform(-bounds, bounds)
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "_Adam":
        return cls(*np.split(vector[:-1], 3), vector[-1])

    def to_vector(self) -> np.ndarray:
        return np.hstack(self)

    def step(self, gradient: np.ndarray, learning_rate: float) -> "_Adam":
        steps = self.steps + 1
        mean = _ADAM_BETA1 * self.mean + (1 - _ADAM_BETA1) * gradient
        mean_square = _ADAM_BETA2 * self.square + (1 - _ADAM_BETA2) * gradient**2
        direction = (mean / (1 - _ADAM_BETA1**steps)) / (
            np.sqrt(mean_square / (1 - _ADAM_BETA2**steps)) + _ADAM_EPSILON
        )
        return _Adam(self.weights - learning_rate * direction, mean, mean_square, steps)


def _unflatten_weights(weights: np.ndarray, num_features: int) -> NetworkWeights:
    matrix = weights[:-1].reshape(num_features + 2, -1)
    return NetworkWeights(
        matrix[:num_features],
        matrix[num_features],
        matrix[num_features + 1],
        float(weights[-1]),
    )


def _activations(
    layers: NetworkWeights, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ layers.hidden_weights + layers.hidden_bias, 0)
    return hidden, hidden @ layers.output_weights + layers.output_bias


def _mean_loss(weights: np.ndarray, points: np.ndarray, labels: np.ndarray) -> float:
    layers = _unflatten_weights(weights, points.shape[1])
    chunks = np.array_split(points, math.ceil(len(points) / 4096))
    logits = np.concatenate([_activations(layers, chunk)[1] for chunk in chunks])
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def _gradient(
    weights: np.ndarray, points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    layers = _unflatten_weights(weights, points.shape[1])
    hidden, logits = _activations(layers, points)
    logit_grad = (logistic(logits) - labels) / len(labels)
    hidden_grad = np.outer(logit_grad, layers.output_weights) * (hidden > 0)
    return np.concatenate(
        [
            (points.T @ hidden_grad).ravel(),
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            [logit_grad.sum()],
        ]
    )


def _run_training_round(
    train_df: DataFrame,
    num_examples: int,
    initial_state: _Adam,
    epochs: int,
    settings: NetworkSettings,
    seed: list[int],
) -> tuple[float, _Adam]:
    """Return the mean loss at ``initial_state`` and the state averaged across shards after ``epochs`` epochs."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        shard = pa.Table.from_batches(batches)
        points = as_matrix(shard["point"])
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        state = initial_state
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(shard)), math.ceil(len(shard) / settings.batch_rows)
            ):
                gradient = _gradient(state.weights, points[batch], labels[batch])
                state = state.step(
                    gradient + settings.weight_decay * state.weights,
                    settings.learning_rate,
                )
        values = np.append(
            state.to_vector(), _mean_loss(initial_state.weights, points, labels)
        )
        yield pa.record_batch(
            {
                "slot": np.arange(len(values)),
                "share": values * (len(shard) / num_examples),
            }
        )

    shard_results_df = train_df.mapInArrow(train_shard, "slot long, share double")
    # Sum as decimals because, unlike with doubles, the result does not depend on shard order.
    averages_df = shard_results_df.groupBy("slot").agg(
        F.sum(col("share").cast("decimal(38, 24)")).cast("double")
    )
    *vector, loss = (value for _, value in sorted(averages_df.collect()))
    return loss, _Adam.from_vector(np.array(vector))


def _optimise(
    train_df: DataFrame,
    examples: Examples,
    num_features: int,
    settings: NetworkSettings,
) -> NetworkWeights:
    """Run training rounds until early stopping or ``max_iterations``, and return the weights with the lowest loss."""
    steps_per_epoch = math.ceil(examples.count / examples.shards / settings.batch_rows)
    epochs_per_round = min(
        max(settings.steps_per_stretch // steps_per_epoch, 1), settings.longest_stretch
    )
    state = best_state = _Adam.start(num_features, settings.hidden_units, examples.seed)
    best_loss = math.inf
    stalled_rounds = 0
    # The last round runs zero epochs: it only evaluates the loss of the final weights.
    for epoch in [
        *range(0, settings.max_iterations, epochs_per_round),
        settings.max_iterations,
    ]:
        num_epochs = min(epochs_per_round, settings.max_iterations - epoch)
        loss, next_state = _run_training_round(
            train_df,
            examples.count,
            state,
            num_epochs,
            settings,
            [examples.seed, epoch],
        )
        if loss > best_loss - settings.tolerance:
            stalled_rounds += 1
            settings = replace(settings, learning_rate=settings.learning_rate / 2)
        if loss < best_loss:
            best_state, best_loss = state, loss
        if stalled_rounds >= settings.patience:
            break
        state = next_state
    log.info(
        "%s network: loss %.4f on %d rows after %d iterations",
        examples.label,
        best_loss,
        examples.count,
        epoch,
    )
    return _unflatten_weights(best_state.weights, num_features)


def _fit_robust_rescaling(
    examples: Examples, scaler: Scaler
) -> tuple[np.ndarray, np.ndarray]:
    """Return a centre and scale factor per scaled feature that make its inner quantile range at least one.

    Counts are heavy-tailed. One huge repository can compress all other rows into a millionth of the scaled range,
    where gradient descent cannot separate them. Training therefore uses rescaled features, and the rescaling is
    then folded into the first layer's weights and bias.
    """
    lower, centres, upper = (examples.quantiles[1:-1] - scaler.offsets) / [
        spread or 1.0 for spread in scaler.spreads
    ]
    return centres, 1 / np.where(upper > lower, np.minimum(upper - lower, 1), 1)


def train_network(
    examples: Examples, scaler: Scaler, settings: NetworkSettings = NetworkSettings()
) -> Network:
    """Train a network on the scaled examples by minimising log loss."""
    examples.require_rows()
    centres, scales = _fit_robust_rescaling(examples, scaler)
    terms = zip(scaler.columns().values(), centres.tolist(), scales.tolist())
    rescaled = array(*((x - centre) * scale for x, centre, scale in terms))
    with cached(
        examples.rows.select(
            rescaled.alias("point"), col(examples.label).alias("label")
        )
    ) as train_df:
        layers = _optimise(train_df, examples, len(scaler.features), settings)
    weights = scales[:, None] * layers.hidden_weights
    return Network(
        scaler,
        layers._replace(
            hidden_weights=weights, hidden_bias=layers.hidden_bias - centres @ weights
        ),
    )
