"""Dashboard queries over the published predictions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwake.operators import serving
from starwake.operators.serving import Filters
from starwake.sources.dataset import read_table

_LIST_COLUMNS_SQL = ", ".join(serving.LIST_COLUMNS)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_rows")


def _list_sql(condition: str, sort_by: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {sort_by} DESC, repo_id)::INT AS rank, {_LIST_COLUMNS_SQL}
FROM prediction_rows WHERE {condition} QUALIFY rank <= 50
"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI counts and slider bounds with the filters set to at most 50 stars and 10 forks."""
    return serving.compute_kpis(
        _read_predictions(spark, data_dir), Filters(max_stars=50, max_forks=10)
    )


DASHBOARD_KPIS_SQL = """
SELECT count(*) AS total_repos, max(stars) AS max_stars, max(forks) AS max_forks,
       count(*) FILTER (stars BETWEEN 0 AND 50 AND forks BETWEEN 0 AND 10 AND viral_prob >= 0.7) AS viral_count,
       count(*) FILTER (trending_prob >= 0.7) AS trending_count,
       count(*) FILTER (viral_prob >= 0.7 AND trending_prob >= 0.7) AS hot_count
FROM prediction_rows
"""


def filter_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions with 1 to 50 stars and at most 10 forks."""
    return serving.filter_by_ranges(
        _read_predictions(spark, data_dir),
        Filters(min_stars=1, max_stars=50, max_forks=10),
    )


FILTER_PREDICTIONS_SQL = f"""
SELECT {_LIST_COLUMNS_SQL} FROM prediction_rows WHERE stars BETWEEN 1 AND 50 AND forks BETWEEN 0 AND 10
"""


def top_viral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories predicted to go viral, for each of the three sort orders."""
    predictions_df = _read_predictions(spark, data_dir)
    ranked_dfs = (
        serving.viral_list(predictions_df, sort_by=column).select(
            lit(column).alias("sort_by"), "*"
        )
        for column in serving.VIRAL_SORT_COLUMNS
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


TOP_VIRAL_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS sort_by, * FROM ({_list_sql('viral_prob >= 0.7', column)})"
    for column in serving.VIRAL_SORT_COLUMNS
)


def top_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories predicted to trend."""
    return serving.trending_list(_read_predictions(spark, data_dir))


TOP_TRENDING_SQL = _list_sql("trending_prob >= 0.7", "trending_prob")


def top_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories predicted to be both viral and trending."""
    return serving.hot_list(_read_predictions(spark, data_dir))


TOP_HOT_SQL = _list_sql("viral_prob >= 0.7 AND trending_prob >= 0.7", "viral_prob")


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every scored repository by viral probability and include its predicted label."""
    return serving.rank_by_viral_probability(_read_predictions(spark, data_dir))


RANK_PREDICTIONS_SQL = """
SELECT repo_id, row_number() OVER (ORDER BY viral_prob DESC, repo_id) AS rank, repo_name, viral_prob,
       (viral_prob >= 0.7)::INT AS viral_pred
FROM prediction_rows
"""


def repo_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, percentages, gauge value and formatted numbers to display for each repository."""
    return serving.cards(_read_predictions(spark, data_dir))


REPO_CARDS_SQL = """
SELECT repo_id, 'https://github.com/' || repo_name AS github_url, floor(viral_prob * 100)::INT AS viral_pct,
       floor(coalesce(trending_prob, 0) * 100)::INT AS trending_pct, least(star_velocity * 10, 100) AS gauge,
       printf('%.1f', star_velocity) AS velocity_text, format('{:,}', stars) AS stars_text,
       format('{:,}', forks) AS forks_text
FROM prediction_rows
"""
