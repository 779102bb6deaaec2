"""Feature scaling with plain column expressions.

MLlib's scalers work on vectors, map a constant feature to 0.5 and use the sample standard deviation. These keep named
columns, map a constant feature to 0 and use the population standard deviation, as the saved networks expect.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from starwake.days import NotEnoughData
from starwake.rules import FEATURES
from starwake.session import create_small_dataframe

_SCALER_SCHEMA = "features array<string>, offsets array<double>, spreads array<double>"


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(x - offset) / spread`` without clipping. A spread of zero is treated as one."""

    features: tuple[str, ...]
    offsets: tuple[float, ...]
    spreads: tuple[float, ...]

    def columns(self) -> dict[str, Column]:
        """Return the scaled column expressions, keyed by feature name."""
        terms = zip(self.features, self.offsets, self.spreads)
        return {
            name: (col(name) - offset) / (spread or 1.0)
            for name, offset, spread in terms
        }

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the feature columns replaced by their scaled values."""
        return rows.withColumns(self.columns())

    def point(self) -> Column:
        """Return the scaled features, in order, as the array column that every classifier takes as input."""
        return array(*self.columns().values())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters as Parquet to a new directory."""
        create_small_dataframe(
            spark, [(self.features, self.offsets, self.spreads)], _SCALER_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(*map(tuple, spark.read.schema(_SCALER_SCHEMA).parquet(path).first()))


def _fit(
    rows: DataFrame,
    features: Sequence[str],
    offset_and_spread: Callable[[Column], Column],
) -> Scaler:
    stats = rows.agg(
        *(offset_and_spread(col(name).cast("double")) for name in features)
    ).first()
    if any(offset is None for offset, _ in stats):
        raise NotEnoughData("a scaler cannot be fitted without rows")
    return Scaler(tuple(features), *zip(*stats))


def fit_minmax(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a min-max scaler that maps each feature's range in ``rows`` to [0, 1]."""
    return _fit(rows, features, lambda x: array(F.min(x), F.max(x) - F.min(x)))


def fit_standard(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler that standardises each feature of ``rows`` to zero mean and unit variance."""

    def mean_and_stddev(x: Column) -> Column:
        # A constant's mean and standard deviation can carry floating-point error, which the division would amplify.
        is_constant = F.min(x) == F.max(x)
        return when(is_constant, array(F.min(x), lit(0.0))).otherwise(
            array(avg(x), stddev_pop(x))
        )

    return _fit(rows, features, mean_and_stddev)


UNSCALED = Scaler(FEATURES, (0.0,) * len(FEATURES), (1.0,) * len(FEATURES))

SCALINGS: dict[str, Callable[[DataFrame], Scaler]] = {
    "standard": fit_standard,
    "minmax": fit_minmax,
    "none": lambda rows: UNSCALED,
}
