"""Queries that preprocess model input: sampling, splitting, weighting and scaling."""

from pyspark.sql import DataFrame, SparkSession

from starwake.ml.scaling import fit_minmax, fit_standard
from starwake.operators import sampling
from starwake.rules import FEATURES, ROW_KEY
from starwake.sources.dataset import read_table


def _read_labels(spark: SparkSession, data_dir: str, label: str = "viral") -> DataFrame:
    return read_table(spark, data_dir, "training_rows").select(*ROW_KEY, label)


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training row with a ``kept`` flag, true for all viral rows and a random 2% of the negatives."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.withColumn(
        "kept", sampling.downsample_condition(labels_df, "viral")
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a position in a reproducible random order."""
    return sampling.with_random_position(_read_labels(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign 20% of the training rows to 'test' and the rest to 'train'."""
    return sampling.with_split(_read_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split, stratified by the trending label."""
    return sampling.with_split(
        _read_labels(spark, data_dir, "trending"), stratify="trending"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced and fixed class weights to each training row, to offset class imbalance in the viral label."""
    labels_df = _read_labels(spark, data_dir)
    balanced_weight = sampling.balanced_weight(
        "viral", sampling.class_sizes(labels_df, "viral")
    )
    return labels_df.withColumns(
        {
            "balanced_weight": balanced_weight,
            "fixed_weight": sampling.fixed_weight("viral"),
        }
    )


CLASS_WEIGHTS_SQL = """
SELECT repo_id, archive_date, viral, count(*) OVER () / (2 * count(*) OVER (PARTITION BY viral)) AS balanced_weight,
       (1 + 9 * viral)::DOUBLE AS fixed_weight
FROM training_rows
"""


def _scaled_sql(offset_template: str, scale_template: str) -> str:
    columns = (
        f"({feature} - (SELECT {offset_template.format(x=feature)} FROM training_rows))"
        f" / (SELECT if(min({feature}) = max({feature}), 1, {scale_template.format(x=feature)}) FROM training_rows) AS {feature}"
        for feature in FEATURES
    )
    return f"SELECT repo_id, {', '.join(columns)} FROM prediction_rows"


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the features of the prediction rows, using ranges from the training table."""
    scaler = fit_minmax(read_table(spark, data_dir, "training_rows"))
    return scaler.apply(
        read_table(spark, data_dir, "prediction_rows").select("repo_id", *FEATURES)
    )


MINMAX_SCALE_SQL = _scaled_sql("min({x})", "max({x}) - min({x})")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of the prediction rows, using means and standard deviations from the training table."""
    scaler = fit_standard(read_table(spark, data_dir, "training_rows"))
    return scaler.apply(
        read_table(spark, data_dir, "prediction_rows").select("repo_id", *FEATURES)
    )


STANDARD_SCALE_SQL = _scaled_sql("avg({x})", "stddev_pop({x})")
