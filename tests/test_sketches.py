"""Compare sketch estimates with exact pandas results on skewed events with nulls and a missing day."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from starwake.operators import sketches
from starwake.queries.events import approx_daily_reach
from starwake.queries.profiling import approx_feature_quantiles
from starwake.sources.dataset import read_table
from tests.support import get_data_dir, day, make_events_df, tuples

ID_COLUMNS = {"repo": "repo_id", "actor": "actor_id"}


@pytest.fixture(scope="module")
def events(spark):
    return spark.range(200_000, numPartitions=4).selectExpr(
        f"date_add(date'{day(1)}', if(id % 12 = 4, 20, int(id % 12))) as archive_date",
        "if(id % 5 = 0, 'PushEvent', 'WatchEvent') as event_type",
        "case when id % 97 = 0 then null when id % 7 < 2 then 0 else 5000000 div (1 + pmod(xxhash64(id), 50000)) end"
        " as repo_id",
        "if(id % 12 = 4 or id % 31 = 0, null, pmod(xxhash64(id, 1), 90000) * 1000000007) as actor_id",
    )


def filter_trailing_week(pdf, end_date):
    return pdf[
        (pdf.archive_date <= end_date)
        & (pdf.archive_date > end_date - timedelta(days=7))
    ]


def assert_distinct_count_estimates(estimates_df, pdf):
    rows = estimates_df.collect()
    assert sorted(row.archive_date for row in rows) == sorted(set(pdf.archive_date))
    for row in rows:
        day_pdf, week_pdf = pdf[
            pdf.archive_date == row.archive_date
        ], filter_trailing_week(pdf, row.archive_date)
        expected = [
            window[column].nunique()
            for window in (day_pdf, week_pdf)
            for column in ID_COLUMNS.values()
        ]
        assert (row.event_count, list(row[2:])) == (
            len(day_pdf),
            pytest.approx(expected, rel=0.03),
        )


def test_reach(events):
    assert_distinct_count_estimates(
        sketches.reach(sketches.build_daily_reach_sketches(events)), events.toPandas()
    )


def test_reach_from_stored_sketches(spark):
    data_dir = get_data_dir("sf0.01")
    assert_distinct_count_estimates(
        approx_daily_reach(spark, data_dir),
        read_table(spark, data_dir, "repo_events").toPandas(),
    )


def test_count_stargazers(events):
    star_events = events.where(
        "event_type = 'WatchEvent' and repo_id is not null"
    ).toPandas()
    daily_actors = (
        star_events.groupby(["repo_id", "archive_date"]).actor_id.agg(list).to_dict()
    )
    rows = sketches.count_stargazers(events).collect()
    assert len(rows) == len(daily_actors)
    for repo_id, end_date, total, estimate in rows:
        actors = [
            actor
            for lag in range(7)
            for actor in daily_actors.get((repo_id, end_date - timedelta(days=lag)), [])
        ]
        distinct_count = len({actor for actor in actors if not np.isnan(actor)})
        assert (total, estimate) == (
            len(actors),
            pytest.approx(distinct_count, rel=0.03),
        )


def test_top_ids_by_event_count(events):
    events_pdf = events.toPandas()
    top_ids = sketches.top_ids_by_event_count(events, ID_COLUMNS).toPandas()
    for kind, column in ID_COLUMNS.items():
        counts = events_pdf[column].value_counts()
        ranked = top_ids[top_ids.kind == kind].sort_values("rank")
        assert (ranked["rank"].tolist(), set(ranked.total_events)) == (
            list(range(1, 21)),
            {counts.sum()},
        )
        assert (
            ranked.event_estimate.is_monotonic_decreasing and ranked.entity_id.is_unique
        )
        assert (
            np.abs(
                counts.loc[ranked.entity_id].to_numpy() - ranked.event_estimate
            ).max()
            <= 0.001 * counts.sum()
        )
        assert (
            counts.drop(ranked.entity_id).max()
            <= counts.loc[ranked.entity_id].min() + 0.002 * counts.sum()
        )


def test_top_ids_returns_full_list_for_uniform_counts(spark):
    uniform_df = spark.range(100_000).select(col("id").alias("repo_id"))
    top_ids_df = sketches.top_ids_by_event_count(uniform_df, {"repo": "repo_id"})
    assert tuples(top_ids_df, "rank", "event_estimate") == [
        (n, 1) for n in range(1, 21)
    ]


def test_top_ids_with_few_or_no_ids(spark):
    events = make_events_df(
        spark, [{"repo_id": repo_id, "actor_id": None} for repo_id in (2, 1, None)]
    )
    assert tuples(sketches.top_ids_by_event_count(events, ID_COLUMNS)) == [
        ("repo", 1, 1, 1, 2),
        ("repo", 2, 2, 1, 2),
    ]
    assert sketches.top_ids_by_event_count(events.limit(0), ID_COLUMNS).count() == 0


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    rows_by_label = dict(
        list(read_table(spark, data_dir, "training_rows").toPandas().groupby("viral"))
    )
    rows = approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 10 * 2 * 6
    for feature, label, percentile, row_count, estimate in rows:
        values = rows_by_label[label][feature]
        assert row_count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * row_count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * row_count - 1
