"""Model training queries. Results depend on the fit, so tests check held-out accuracy instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from starwake.days import day_after_latest, collect_distinct_days
from starwake.ml.explain import fit_logistic_coefficients
from starwake.ml.neighbours import with_neighbours
from starwake.ml.scaling import UNSCALED, fit_minmax
from starwake.plans import experiments, training
from starwake.plans.loading import create_scratch_lake
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def retrain_viral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monthly retraining as of the day after the latest gold day and return every labelled row with its score."""
    lake = create_scratch_lake(spark, data_dir, "repo_days")
    return training.retrain(lake, day_after_latest(lake.gold.days()))


def retrain_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate on the last 30 days and promote it only if it outperforms the current model."""
    gold_df = read_table(spark, data_dir, "repo_days")
    return training.retrain_and_promote(
        create_scratch_lake(spark, data_dir, "saved_models"),
        gold_df,
        day_after_latest(collect_distinct_days(gold_df)),
    )


def train_viral_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production viral network, save it, and score every training row with the reloaded model."""
    return training.train_and_save_network(
        Lake.scratch(spark), _read_training_rows(spark, data_dir), "viral"
    ).scored


def train_trending_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network for the trending label on a stratified split, save it, and score every training row."""
    return training.train_and_save_network(
        Lake.scratch(spark), _read_training_rows(spark, data_dir), "trending"
    ).scored


def train_trending_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees for the trending label on a stratified split, save them, and score every training row."""
    return training.train_and_save_trending_trees(
        Lake.scratch(spark), _read_training_rows(spark, data_dir)
    ).scored


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on standardised features and score every training row."""
    return experiments.fit_and_score_model(
        _read_training_rows(spark, data_dir), "viral", "logistic", "standard"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and score every training row."""
    return experiments.fit_and_score_model(
        _read_training_rows(spark, data_dir), "viral", "random_forest"
    )


def fit_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with a 10x weight on viral rows and score every training row."""
    return experiments.fit_and_score_model(
        _read_training_rows(spark, data_dir), "viral", "boosted_weighted"
    )


def fit_boosted_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted trees and score every training row."""
    return experiments.fit_and_score_model(
        _read_training_rows(spark, data_dir), "viral", "boosted_balanced"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out rows by their five nearest training neighbours and return every row with its split."""
    return experiments.score_with_knn(_read_training_rows(spark, data_dir), "viral")


def viral_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six classifiers with three scaling methods by held-out F1 for the viral label."""
    return experiments.leaderboard(_read_training_rows(spark, data_dir), "viral")


def trending_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six classifiers with three scaling methods by held-out F1 for the trending label, on a stratified split."""
    return experiments.leaderboard(_read_training_rows(spark, data_dir), "trending")


def walk_forward_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's rows with a network trained only on earlier weeks."""
    return experiments.walk_forward_validate(_read_training_rows(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a class-balanced logistic regression fitted on the full training table."""
    return fit_logistic_coefficients(_read_training_rows(spark, data_dir), "viral")


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest labelled neighbours per scored repository, within 10% of the exact distances."""
    labelled_df = _read_training_rows(spark, data_dir)
    scored_df = read_table(spark, data_dir, "prediction_rows")
    scaler = UNSCALED if labelled_df.isEmpty() else fit_minmax(labelled_df)
    neighbours_df = with_neighbours(
        scored_df, labelled_df, scaler, carry=["viral"], slack=1.1
    )
    return neighbours_df.select(
        "repo_id", posexplode("neighbours").alias("index", "match")
    ).selectExpr(
        "repo_id",
        "index + 1 as rank",
        "match.neighbour.repo_id as neighbour_id",
        "match.neighbour.archive_date as neighbour_date",
        "match.neighbour.viral as neighbour_viral",
        "match.distance",
    )
