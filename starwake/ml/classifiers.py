"""Available classifiers. Each trainer takes training examples and a fitted scaler and returns a fitted classifier."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    get,
    least,
    lit,
    when,
    zeroifnull,
)

from starwake.ml.bins import decode_cell, fit_bins, with_cell
from starwake.ml.branches import BINS, MAX_DEPTH
from starwake.ml.examples import Examples, deal
from starwake.ml.forest import Forest, train_random_forest
from starwake.ml.neighbours import KnnClassifier
from starwake.ml.network_training import train_network
from starwake.ml.scaling import Scaler
from starwake.operators.sampling import balanced_class_weights, balanced_weight
from starwake.rules import POSITIVE_WEIGHT
from starwake.session import checkpoint

NUM_TREES = 100

# An MLlib fit runs hundreds of jobs, and launch overhead dominates single-shard tasks, so large samples use fewer,
# larger partitions. The partition count depends only on the row count, which keeps fits reproducible across clusters.
_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 250_000


class Classifier(Protocol):
    """A fitted model."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``, computed from the unscaled features in ``df``."""


Trainer = Callable[[Examples, Scaler], Classifier]


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib classifier with the scaler and optional ``binning`` used to train it."""

    scaler: Scaler
    model: Model
    binning: Bucketizer | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        input_df, features = df, self.scaler.point()
        if self.binning:
            input_df = with_cell(df, self.scaler, self.binning)
            features = decode_cell(self.scaler)
        scored_df = self.model.transform(
            input_df.withColumn("features", array_to_vector(features))
        )
        # A forest trained without positive rows has no probability entry for that class.
        positive_prob = zeroifnull(get(vector_to_array(col("probability")), 1))
        return scored_df.select(*df.columns, positive_prob.alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, scaler and binning to a new directory."""
        PipelineModel(
            [self.model, self.binning] if self.binning else [self.model]
        ).save(f"{path}/model")
        self.scaler.save(spark, f"{path}/scaler")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MllibClassifier":
        """Load a classifier written by ``save``."""
        return cls(
            Scaler.load(spark, f"{path}/scaler"),
            *PipelineModel.load(f"{path}/model").stages,
        )


def to_mllib_input(
    df: DataFrame, label_col: str, scaler: Scaler, weight: Column
) -> DataFrame:
    """Build the ``features``, ``label`` and ``weight`` columns that MLlib estimators expect."""
    return df.select(
        array_to_vector(scaler.point()).alias("features"),
        col(label_col).cast("double").alias("label"),
        weight.alias("weight"),
    )


def _repartition_for_training(examples: Examples) -> DataFrame:
    if examples.shards <= _MIN_PARTITIONS:
        return examples.rows
    rows_per_partition = min(
        math.ceil(examples.count / _MIN_PARTITIONS), _ROWS_PER_PARTITION
    )
    return deal(examples.rows, examples.count, examples.seed, rows_per_partition)


def train_mllib(
    estimator: Estimator, examples: Examples, scaler: Scaler, weight: Column
) -> MllibClassifier:
    """Fit any probabilistic MLlib classifier that supports row weights."""
    examples.require_rows()
    train_df = checkpoint(
        to_mllib_input(
            _repartition_for_training(examples), examples.label, scaler, weight
        )
    )
    return MllibClassifier(
        scaler, estimator.fit(train_df, {estimator.weightCol: "weight"})
    )


def _balanced_class_weight(examples: Examples) -> Column:
    return balanced_weight(examples.label, examples.class_sizes)


def logistic_regression(
    row_count: int, max_iterations: int = 1000
) -> LogisticRegression:
    """Build an estimator minimising total loss on ``row_count`` rows plus half the squared L2 norm, without scaling."""
    reg_param = 1 / max(row_count, 1)
    return LogisticRegression(
        family="binomial",
        maxIter=max_iterations,
        regParam=reg_param,
        standardization=False,
    )


def train_logistic(examples: Examples, scaler: Scaler) -> MllibClassifier:
    """Train an L2-regularised logistic regression with balanced class weights."""
    return train_mllib(
        logistic_regression(examples.count),
        examples,
        scaler,
        _balanced_class_weight(examples),
    )


def train_forest(
    examples: Examples, scaler: Scaler, trees: int = NUM_TREES
) -> MllibClassifier | Forest:
    """Train a random forest with balanced class weights, up to MLlib's maximum tree depth.

    MLlib's cost scales with nodes times shards, so it is only used for a single shard. Larger samples use a distributed
    forest that follows the same rules with different random draws and stays on the executors.
    """
    if examples.shards > 1:
        return train_random_forest(examples, scaler, trees)
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=MAX_DEPTH,
        maxBins=BINS,
        cacheNodeIds=True,
        seed=examples.seed,
    )
    return train_mllib(estimator, examples, scaler, _balanced_class_weight(examples))


def _fit_boosted_trees(
    estimator: GBTClassifier,
    examples: Examples,
    scaler: Scaler,
    weights: tuple[float, float],
) -> MllibClassifier:
    """Fit gradient-boosted trees with the given (negative, positive) class ``weights``.

    MLlib scans its input once per level of every tree. Large samples are therefore pre-aggregated: rows with the same
    cell and class, which no split can separate, are merged and their weights summed. This yields the same trees as the
    original rows under the same bins, except that rounding may break ties between splits differently.
    """
    weight = when(col(examples.label) == 1, weights[1]).otherwise(weights[0])
    if examples.shards <= _MIN_PARTITIONS:
        return train_mllib(estimator, examples, scaler, weight)
    binning = fit_bins(examples, scaler, weights)
    cell_counts_df = checkpoint(
        with_cell(examples.rows, scaler, binning)
        .groupBy("cell", examples.label)
        .count()
    )
    # Keep up to minInstancesPerNode rows per group so that aggregation does not affect the minimum leaf size check.
    num_copies = least("count", lit(estimator.getMinInstancesPerNode())).cast("int")
    (row_count,) = cell_counts_df.agg(F.sum(num_copies)).first()
    partitioned_df = cell_counts_df.repartition(
        max(math.ceil(row_count / _ROWS_PER_PARTITION), _MIN_PARTITIONS), "cell"
    )
    train_df = partitioned_df.sortWithinPartitions("cell", examples.label).select(
        array_to_vector(decode_cell(scaler)).alias("features"),
        col(examples.label).cast("double").alias("label"),
        explode(array_repeat(weight * col("count") / num_copies, num_copies)).alias(
            "weight"
        ),
    )
    # MLlib samples maxBins^2 rows to find split thresholds. Covering all rows makes it recover exactly our bin edges.
    params = {
        estimator.weightCol: "weight",
        estimator.maxBins: max(math.isqrt(row_count) + 1, BINS),
    }
    return MllibClassifier(scaler, estimator.fit(checkpoint(train_df), params), binning)


def train_boosted_weighted(
    examples: Examples, scaler: Scaler, trees: int = NUM_TREES
) -> MllibClassifier:
    """Train gradient-boosted trees with a high learning rate and a 10x weight on positive rows."""
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=6, stepSize=0.3, seed=examples.seed
    )
    return _fit_boosted_trees(
        estimator, examples, scaler, (1.0, float(POSITIVE_WEIGHT))
    )


def train_boosted_balanced(
    examples: Examples, scaler: Scaler, trees: int = NUM_TREES
) -> MllibClassifier:
    """Train gradient-boosted trees with a low learning rate, at least 20 rows per leaf and balanced class weights."""
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=5,
        stepSize=0.1,
        minInstancesPerNode=20,
        seed=examples.seed,
    )
    return _fit_boosted_trees(
        estimator, examples, scaler, balanced_class_weights(examples.class_sizes)
    )


def train_neighbours(examples: Examples, scaler: Scaler) -> KnnClassifier:
    """Build a k-nearest-neighbours classifier. It only stores the examples, so no fitting is needed."""
    return KnnClassifier(examples.rows, examples.label, scaler)


TRAINERS: dict[str, Trainer] = {
    "boosted_weighted": train_boosted_weighted,
    "boosted_balanced": train_boosted_balanced,
    "random_forest": train_forest,
    "logistic": train_logistic,
    "mlp": train_network,
    "knn": train_neighbours,
}
