import pytest
from pyspark.sql.functions import col, lit

from starwake.functions.display import format_one_decimal
from starwake.operators import serving
from starwake.operators.serving import Filters
from starwake.session import create_small_dataframe
from starwake.sources.dataset import read_table
from tests.support import get_data_dir, get_physical_plan, tuples

FILTERS = Filters(max_stars=50, max_forks=10, threshold=0.8)


@pytest.fixture
def predictions(spark):
    return create_small_dataframe(
        spark,
        [
            (1, "a/b ", 1204, 10, 12.0, 0.95, 0.9),
            (2, "c/ü", 50, 5, 2.0, 0.8, 0.75),
            (3, None, 10, 0, 5.0, 0.85, 0.8),
            (4, "e/f", 5, 1, 0.25, 0.29, 0.99),
            (5, "g/h", 10, 10, 1234.56, 0.85, None),
        ],
        "repo_id long, repo_name string, stars long, forks long, "
        "star_velocity double, viral_prob double, trending_prob double",
    )


def listed(ranked_df):
    return [repo_id for _, repo_id in tuples(ranked_df, "rank", "repo_id")]


def test_kpi_filters_apply_only_to_viral_count(predictions):
    assert tuples(serving.compute_kpis(predictions, FILTERS)) == [
        (5, 1204, 10, 3, 4, 3)
    ]
    assert tuples(serving.compute_kpis(predictions.limit(0))) == [
        (0, None, None, 0, 0, 0)
    ]


def test_stored_total_overrides_row_count(predictions):
    assert (
        serving.compute_kpis(
            predictions.withColumn("total_repos_analyzed", lit(900))
        ).first()[0]
        == 900
    )


def test_lists_apply_ranges_and_threshold_and_break_ties_by_id(predictions):
    assert listed(serving.viral_list(predictions, FILTERS)) == [3, 5, 2]
    assert listed(serving.viral_list(predictions, FILTERS, "stars")) == [2, 3, 5]
    assert listed(
        serving.viral_list(predictions, FILTERS, "star_velocity", length=2)
    ) == [5, 3]
    assert listed(serving.trending_list(predictions, FILTERS)) == [4, 3]
    assert listed(serving.hot_list(predictions, FILTERS)) == [3]
    assert listed(serving.rank_by_viral_probability(predictions)) == [1, 3, 5, 2, 4]
    assert tuples(
        serving.filter_by_ranges(predictions, Filters(10, 50, 5, 10)), "repo_id"
    ) == [(2,), (5,)]
    with pytest.raises(ValueError, match="sorts by"):
        serving.viral_list(predictions, sort_by="forks")


def test_top_n_query_pushes_down_filters_and_avoids_shuffle(spark):
    plan = get_physical_plan(
        serving.viral_list(
            read_table(spark, get_data_dir("sf0.001"), "prediction_rows"), FILTERS
        )
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "PushedFilters: [IsNotNull" in plan and "avg_stars_7d" not in plan


def test_handles_snapshot_without_trending_scores(predictions):
    viral_only_df = predictions.drop("trending_prob")
    assert tuples(
        serving.compute_kpis(viral_only_df),
        "viral_count",
        "trending_count",
        "hot_count",
    ) == [(4, 0, 0)]
    assert (
        listed(serving.trending_list(viral_only_df))
        == listed(serving.hot_list(viral_only_df))
        == []
    )


def test_cards(predictions):
    assert tuples(serving.cards(predictions.filter("repo_id <> 2"))) == [
        (1, "https://github.com/a/b ", 95, 90, 100.0, "12.0", "1,204", "10"),
        (3, None, 85, 80, 50.0, "5.0", "10", "0"),
        (4, "https://github.com/e/f", 28, 99, 2.5, "0.2", "5", "1"),
        (5, "https://github.com/g/h", 85, 0, 100.0, "1234.6", "10", "10"),
    ]
    defaults_df = serving.cards(
        predictions.filter("repo_id = 3").drop(
            "trending_prob", "star_velocity", "forks"
        )
    )
    assert tuples(defaults_df) == [(3, None, 85, 0, 0.0, "0.0", "10", "0")]


def test_format_one_decimal_matches_python_rounding(spark):
    values_df = spark.range(40_000).select((col("id") / 40).alias("value"))
    formatted_rows = values_df.select(
        "value", format_one_decimal(col("value"))
    ).collect()
    assert [
        (value, text) for value, text in formatted_rows if text != f"{value:.1f}"
    ] == []
