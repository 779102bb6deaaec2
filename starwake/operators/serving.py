"""Dashboard queries over the published predictions: filters, KPIs, top-N lists and repository cards."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, zeroifnull

from starwake.functions import display
from starwake.functions.scores import flagged
from starwake.operators.ordering import top_n, with_global_row_number
from starwake.rules import FLAG_THRESHOLD, TOP_LIST_SIZE

VIRAL_SORT_COLUMNS = ("viral_prob", "stars", "star_velocity")
LIST_COLUMNS = (
    "repo_id",
    "repo_name",
    "stars",
    "forks",
    "star_velocity",
    "viral_prob",
    "trending_prob",
)


@dataclass(frozen=True)
class Filters:
    """User-selected dashboard filters. All bounds are inclusive, and ``None`` means no upper bound."""

    min_stars: int = 0
    max_stars: int | None = None
    min_forks: int = 0
    max_forks: int | None = None
    threshold: float = FLAG_THRESHOLD

    def in_ranges(self) -> Column:
        """Return a condition selecting rows whose star and fork counts are both within the bounds."""
        condition = (col("stars") >= self.min_stars) & (col("forks") >= self.min_forks)
        for column, upper_bound in (
            ("stars", self.max_stars),
            ("forks", self.max_forks),
        ):
            if upper_bound is not None:
                condition &= col(column) <= upper_bound
        return condition


def _with_missing_columns(predictions: DataFrame, **column_types: str) -> DataFrame:
    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in column_types.items()
        if name not in predictions.columns
    }
    return predictions.withColumns(missing_cols)


def filter_by_ranges(predictions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Filter predictions by the star and fork ranges. ``trending_prob`` is null if the snapshot lacks that column."""
    return (
        _with_missing_columns(predictions, trending_prob="double")
        .filter(filters.in_ranges())
        .select(*LIST_COLUMNS)
    )


def compute_kpis(predictions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return one row with the snapshot size, slider bounds, and counts of viral, trending and hot repositories.

    ``filters`` applies only to the viral count. Trending and hot counts use the full snapshot and default threshold.
    """
    total_repos = count("*")
    if "total_repos_analyzed" in predictions.columns:
        total_repos = coalesce(F.max("total_repos_analyzed").cast("long"), total_repos)
    return _with_missing_columns(predictions, trending_prob="double").agg(
        total_repos.alias("total_repos"),
        F.max("stars").alias("max_stars"),
        F.max("forks").alias("max_forks"),
        count_if(filters.in_ranges() & flagged("viral_prob", filters.threshold)).alias(
            "viral_count"
        ),
        count_if(flagged("trending_prob")).alias("trending_count"),
        count_if(flagged("viral_prob") & flagged("trending_prob")).alias("hot_count"),
    )


def _top_list(
    predictions: DataFrame,
    filters: Filters,
    score_cols: list[str],
    sort_by: str,
    length: int,
) -> DataFrame:
    candidates = filter_by_ranges(predictions, filters)
    for score_col in score_cols:
        candidates = candidates.filter(flagged(score_col, filters.threshold))
    return top_n(candidates, [desc(sort_by), "repo_id"], length).select(
        "rank", *LIST_COLUMNS
    )


def viral_list(
    predictions: DataFrame,
    filters: Filters = Filters(),
    sort_by: str = "viral_prob",
    length: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Return the top repositories predicted to go viral, ranked by one of ``VIRAL_SORT_COLUMNS``."""
    if sort_by not in VIRAL_SORT_COLUMNS:
        raise ValueError(
            f"the viral list sorts by one of {VIRAL_SORT_COLUMNS}, not by {sort_by!r}"
        )
    return _top_list(predictions, filters, ["viral_prob"], sort_by, length)


def trending_list(
    predictions: DataFrame, filters: Filters = Filters(), length: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the repositories most likely to trend. The result is empty if the snapshot has no trending scores."""
    return _top_list(predictions, filters, ["trending_prob"], "trending_prob", length)


def hot_list(
    predictions: DataFrame, filters: Filters = Filters(), length: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top repositories predicted to be both viral and trending."""
    return _top_list(
        predictions, filters, ["viral_prob", "trending_prob"], "viral_prob", length
    )


def rank_by_viral_probability(
    predictions: DataFrame, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Rank all predictions by viral probability and add the predicted label."""
    scores = predictions.select("repo_id", "repo_name", "viral_prob")
    ranked_df = with_global_row_number(scores, [desc("viral_prob"), "repo_id"], "rank")
    predicted_label = flagged("viral_prob", threshold).cast("int")
    return ranked_df.select(
        "repo_id",
        "rank",
        "repo_name",
        "viral_prob",
        predicted_label.alias("viral_pred"),
    )


def cards(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each repository's URL and display-formatted metrics, preceded by ``extra_cols`` (e.g. ``rank``).

    A missing trending score, velocity or fork count defaults to 0.
    """
    velocity = zeroifnull("star_velocity")
    return _with_missing_columns(
        predictions, trending_prob="double", star_velocity="double", forks="long"
    ).select(
        *extra_cols,
        "repo_id",
        display.repo_url("repo_name").alias("github_url"),
        display.whole_percent(col("viral_prob")).alias("viral_pct"),
        display.whole_percent(zeroifnull("trending_prob")).alias("trending_pct"),
        display.velocity_gauge(velocity).alias("gauge"),
        display.format_one_decimal(velocity).alias("velocity_text"),
        display.format_thousands(col("stars")).alias("stars_text"),
        display.format_thousands(zeroifnull("forks")).alias("forks_text"),
    )
