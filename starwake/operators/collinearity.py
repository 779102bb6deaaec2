"""Multicollinearity diagnostics: pairwise correlations and variance inflation factors (VIF).

Correlations are plain aggregates. VIFs come from a single pass that reduces the table to the triangular factor R of
its QR decomposition. R has one row per column and the same inner products as the table. Unlike a Gram matrix, it
stays numerically stable when columns are nearly collinear, which is the case this report is meant to detect.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from starwake.rules import FEATURES
from starwake.session import create_small_dataframe

# A feature is treated as perfectly collinear when its residual sum of squares is below this fraction of the total.
_COLLINEARITY_TOLERANCE = 1e-10


def _qr_reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    r_factor = None
    for batch in batches:
        block = np.column_stack([column.to_numpy() for column in batch.columns])
        r_factor = np.linalg.qr(
            block if r_factor is None else np.vstack([r_factor, block]), mode="r"
        )
    if r_factor is not None:
        yield pa.RecordBatch.from_arrays(
            list(np.ascontiguousarray(r_factor.T)), schema=batch.schema
        )


def _triangular_factor(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    matrix_df = df.select(
        *(
            column.cast("double").alias(f"c{index}")
            for index, column in enumerate(columns)
        )
    ).dropna()
    # Stacked R factors can be QR-reduced again. Merge them in a few tasks to limit what the driver collects.
    num_partitions = math.isqrt(df.sparkSession.sparkContext.defaultParallelism) + 1
    factors_df = (
        matrix_df.mapInArrow(_qr_reduce_batches, matrix_df.schema)
        .repartition(num_partitions)
        .mapInArrow(_qr_reduce_batches, matrix_df.schema)
    )
    padding = np.zeros((len(columns), len(columns)))
    return np.linalg.qr(
        np.vstack([*map(np.array, factors_df.collect()), padding]), mode="r"
    )


def _centred_factor(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    # Subtracting any one row makes a constant column exactly zero; subtracting the mean can leave rounding error.
    origin = df.select(*columns).dropna().first() or [0] * len(columns)
    shifted = [col(name) - value for name, value in zip(columns, origin)]
    # With a leading intercept column, the remaining submatrix is the R factor of the mean-centred columns.
    return _triangular_factor(df, [lit(1), *shifted])[1:, 1:]


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for every ordered pair of ``columns``, or null if either is constant."""
    values_df = df.select(*(col(name).cast("double") for name in columns)).dropna()
    # Rounding error in a constant column's mean would give it a non-zero variance, so use its exact value.
    means = values_df.agg(
        *(when(F.min(x) == F.max(x), F.min(x)).otherwise(avg(x)) for x in columns)
    ).first()
    centred_df = values_df.select(
        *((col(name) - (mean or 0.0)).alias(name) for name, mean in zip(columns, means))
    )
    unique_pairs = list(combinations_with_replacement(sorted(columns), 2))
    products = dict(
        zip(
            unique_pairs,
            centred_df.selectExpr(
                *(f"sum(`{a}` * `{b}`)" for a, b in unique_pairs)
            ).first(),
        )
    )

    def correlation(a: str, b: str) -> float | None:
        if not (products[a, a] and products[b, b]):
            return None
        return float(
            np.clip(
                products[min(a, b), max(a, b)]
                / math.sqrt(products[a, a] * products[b, b]),
                -1,
                1,
            )
        )

    pairs = [(a, b, correlation(a, b)) for a in columns for b in columns]
    return create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )


def variance_inflation_factors(
    df: DataFrame, features: Sequence[str] = FEATURES, centred: bool = False
) -> DataFrame:
    """Rank features by VIF: total over residual sum of squares when regressed on the other features.

    The regressions have no intercept unless ``centred``. The VIF is null for a feature whose total sum of squares is
    zero, and infinite for a perfectly collinear one.
    """
    r_factor = (
        _centred_factor(df, features)
        if centred
        else _triangular_factor(df, list(map(col, features)))
    )
    norms = np.linalg.norm(r_factor, axis=0)
    normalised = r_factor / np.where(norms > 0, norms, 1)

    def compute_vif(index: int) -> float | None:
        if not norms[index]:
            return None
        target = normalised[:, index]
        predictors = np.delete(normalised, index, axis=1)
        residual_ss = np.sum(
            (target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-12)[0])
            ** 2
        )
        return (
            math.inf
            if residual_ss < _COLLINEARITY_TOLERANCE
            else max(float(1 / residual_ss), 1.0)
        )

    vifs = {name: compute_vif(index) for index, name in enumerate(features)}
    # Round to 12 significant digits so that equal VIFs tie and are ordered by name.
    sorted_features = sorted(
        vifs,
        key=lambda name: (vifs[name] is None, float(f"{vifs[name] or 0:.12g}"), name),
    )
    ranked = [(name, vifs[name], rank) for rank, name in enumerate(sorted_features, 1)]
    return create_small_dataframe(
        df.sparkSession, ranked, "feature string, vif double, rank int"
    )
