"""Feature attribution: logistic regression coefficients per label and Shapley values per prediction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    zeroifnull,
)

from starwake.functions.scores import flagged
from starwake.ml.classifiers import logistic_regression, to_mllib_input
from starwake.ml.examples import as_matrix
from starwake.ml.network import NetworkWeights, Network, logistic
from starwake.ml.scaling import fit_standard
from starwake.operators.sampling import balanced_weight, class_sizes
from starwake.rules import FEATURES, FLAG_THRESHOLD
from starwake.session import checkpoint, create_small_dataframe

_TERMS_SCHEMA = "term string, coefficient double, objective double"


def fit_logistic_coefficients(df: DataFrame, label_col: str) -> DataFrame:
    """Fit a class-balanced logistic regression on all rows and return its intercept and standardised coefficients.

    ``objective`` is the weighted log loss plus half the squared L2 norm. The result is empty if a class is missing.
    Duplicate rows are merged and their weights summed, which makes iterations cheaper without changing the fit.
    """
    class_counts = class_sizes(df, label_col)
    if not all(class_counts.values()):
        return create_small_dataframe(df.sparkSession, [], _TERMS_SCHEMA)
    scaler = fit_standard(df)
    distinct_df = checkpoint(df.groupBy(*FEATURES, label_col).count())
    weight = col("count") * balanced_weight(label_col, class_counts)
    estimator = (
        logistic_regression(sum(class_counts.values()))
        .setWeightCol("weight")
        .setTol(1e-8)
    )
    model = estimator.fit(to_mllib_input(distinct_df, label_col, scaler, weight))

    coefficients = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    margin = sum(
        (x * coefficients[name] for name, x in scaler.columns().items()),
        lit(model.intercept),
    )
    loss = (
        greatest(margin, lit(0.0))
        + log1p(exp(-F.abs(margin)))
        - col(label_col) * margin
    )
    objective = (
        distinct_df.agg(F.sum(weight * loss)).first()[0]
        + sum(coef**2 for coef in coefficients.values()) / 2
    )
    terms = coefficients | {"intercept": model.intercept}
    return create_small_dataframe(
        df.sparkSession,
        [(term, value, objective) for term, value in terms.items()],
        _TERMS_SCHEMA,
    )


def _shapley_values(
    layers: NetworkWeights, baseline: np.ndarray, scaled_features: Column
) -> Column:
    """Return an array column of the ``baseline`` probability followed by each feature's Shapley value."""
    num_features = len(baseline)
    coalitions = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    # Shapley weights: the fraction of permutations in which a feature directly follows a given coalition of each size.
    weight_by_size = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
        + [0]
    )
    coalition_sizes = coalitions.sum(axis=1, keepdims=True)
    weights = np.where(
        coalitions,
        weight_by_size[coalition_sizes - 1],
        -weight_by_size[coalition_sizes],
    )

    @arrow_udf("array<double>")
    def shapley_values(points: pa.Array) -> pa.Array:
        values = []
        for point in as_matrix(points):
            hidden = np.maximum(
                np.where(coalitions, point, baseline) @ layers.hidden_weights
                + layers.hidden_bias,
                0,
            )
            coalition_probs = logistic(
                hidden @ layers.output_weights + layers.output_bias
            )
            values.append(np.append(coalition_probs[0], coalition_probs @ weights))
        return pa.array(values, pa.list_(pa.float64()))

    return shapley_values(scaled_features)


def score_contributions(
    df: DataFrame, network: Network, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return exact Shapley values for each repository that the network flags, with one row per feature.

    Omitted features take their mean over ``df``, and ``base_prob`` is the score with all features omitted. A
    repository's contributions sum to ``viral_prob - base_prob``.
    """
    means_df = df.agg(*(zeroifnull(avg(name)).alias(name) for name in FEATURES))
    baseline = np.array(means_df.select(network.scaler.point()).first()[0])
    flagged_df = network.score(df.select("repo_id", *FEATURES), "viral_prob").filter(
        flagged("viral_prob", threshold)
    )
    explained_df = flagged_df.withColumn(
        "shares", _shapley_values(network.layers, baseline, network.scaler.point())
    )
    contributions = (
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            col("shares")[index].alias("contribution"),
        )
        for index, name in enumerate(FEATURES, 1)
    )
    return explained_df.select(
        "repo_id",
        inline(array(*contributions)),
        col("shares")[0].alias("base_prob"),
        "viral_prob",
    )
