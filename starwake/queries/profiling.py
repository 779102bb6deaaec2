"""Profiling queries for the training table."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import collinearity, profiling
from starwake.operators.runs import viral_runs
from starwake.operators.sketches import feature_quantiles
from starwake.plans.features import compute_training_rows
from starwake.queries import common_sql
from starwake.rules import FEATURES, LABELS
from starwake.sources.dataset import read_table

_CORRELATION_COLUMNS = (*FEATURES, "activity_score", *LABELS)


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count, each label's positive rate, and the zero-star and zero-activity row counts."""
    return profiling.label_profile(read_table(spark, data_dir, "training_rows"))


TRAINING_PROFILE_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (viral = 1) AS viral_rows,
       count(*) FILTER (trending = 1) AS trending_rows, count(*) FILTER (viral + trending = 2) AS hot_rows,
       100 * sum(viral) / count(*) AS viral_pct, 100 * sum(trending) / count(*) AS trending_pct,
       count(*) FILTER (stars = 0) AS zero_star_rows, count(*) FILTER (activity_score = 0) AS zero_activity_rows
FROM training_rows
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of training rows in each class of each label."""
    return profiling.class_proportions(read_table(spark, data_dir, "training_rows"))


CLASS_DISTRIBUTION_SQL = """
SELECT label, label_value, count(*) AS row_count, count(*) / (SELECT count(*) FROM training_rows) AS share
FROM (UNPIVOT training_rows ON viral, trending INTO NAME label VALUE label_value) GROUP BY label, label_value
"""


def positive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 positive rows of each label for manual inspection."""
    return profiling.first_positives(read_table(spark, data_dir, "training_rows"))


POSITIVE_EXAMPLES_SQL = """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY archive_date, repo_id)::INT AS rank,
       repo_id, archive_date, repo_name, stars, avg_stars_7d, star_velocity, fork_ratio
FROM (UNPIVOT training_rows ON viral, trending INTO NAME label VALUE label_value)
WHERE label_value = 1 QUALIFY rank <= 20
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the features, the activity score and both labels."""
    return collinearity.correlations(
        read_table(spark, data_dir, "training_rows"), _CORRELATION_COLUMNS
    )


CORRELATION_MATRIX_SQL = f"""
WITH cells AS (UNPIVOT training_rows ON {", ".join(_CORRELATION_COLUMNS)} INTO NAME name VALUE x)
SELECT a.name AS column_a, b.name AS column_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (repo_id, archive_date) GROUP BY 1, 2
"""


def feature_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) against the other nine."""
    return collinearity.variance_inflation_factors(
        read_table(spark, data_dir, "training_rows")
    )


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature ranges between the stored training table and current gold data to detect a stale scaler."""
    current_df = compute_training_rows(read_table(spark, data_dir, "repo_days"))
    return profiling.range_drift(
        read_table(spark, data_dir, "training_rows"), current_df
    )


FEATURE_RANGE_DRIFT_SQL = f"""
WITH ranges AS (
    SELECT feature, min(x) AS old_min, max(x) AS old_max
    FROM (UNPIVOT training_rows ON {common_sql.FEATURE_COLUMNS} INTO NAME feature VALUE x) GROUP BY 1),
fresh AS ({common_sql.training_rows("repo_days")})
SELECT feature, old_min, old_max, min(x) AS new_min, max(x) AS new_max,
       count(*) FILTER (x < old_min) AS rows_below, count(*) FILTER (x > old_max) AS rows_above
FROM ranges FULL JOIN (UNPIVOT fresh ON {common_sql.FEATURE_COLUMNS} INTO NAME feature VALUE x) USING (feature)
GROUP BY 1, 2, 3
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles for viral and non-viral rows, to show long tails that min/max ranges miss."""
    return feature_quantiles(read_table(spark, data_dir, "training_rows"), "viral")


def viral_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive viral days into episodes, to distinguish short breakouts from sustained popularity."""
    return viral_runs(read_table(spark, data_dir, "training_rows"))


VIRAL_EPISODES_SQL = """
WITH days AS (SELECT * FROM training_rows WHERE viral = 1),
starts AS (
    SELECT repo_id, archive_date AS start_date FROM days d
    ANTI JOIN days p ON p.repo_id = d.repo_id AND p.archive_date = d.archive_date - 1)
SELECT d.repo_id, start_date, max(archive_date) AS end_date, count(*)::INT AS day_count, sum(stars)::BIGINT AS stars,
       max(star_velocity) AS peak_velocity, sum(trending)::INT AS hot_days
FROM days d ASOF JOIN starts s ON s.repo_id = d.repo_id AND d.archive_date >= s.start_date GROUP BY 1, 2
"""
