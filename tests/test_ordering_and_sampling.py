from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, desc, floor, lit, when

from starwake.operators import joins, sampling
from starwake.operators.ordering import (
    PARTITION_ID_COLUMN,
    range_partition,
    top_n_per_group,
    with_global_row_number,
    with_running_totals,
)
from tests.support import day, get_physical_plan, tuples


def labelled(spark, negatives, positives, num_partitions=3):
    return spark.range(negatives + positives, numPartitions=num_partitions).select(
        floor(col("id") / 10).alias("repo_id"),
        date_add(lit(day(1)), (col("id") % 10).cast("int")).alias("archive_date"),
        (col("id") < positives).cast("int").alias("viral"),
    )


def test_global_row_numbers_are_consecutive_across_partitions_with_many_ties(
    spark, many_partitions
):
    df = spark.range(3000).withColumn(
        "score", when(col("id") % 3 > 0, 5).otherwise(col("id") % 11)
    )
    order_by = [desc("score"), "id"]
    expected = sorted(tuples(df), key=lambda row: (-row[1], row[0]))
    ranked = tuples(
        with_global_row_number(df, order_by, "place"), "place", "id", "score"
    )
    assert ranked == [(row_number, *row) for row_number, row in enumerate(expected, 1)]
    assert (
        max(
            size
            for _, size in tuples(
                range_partition(df, order_by).groupBy(PARTITION_ID_COLUMN).count()
            )
        )
        < 750
    )
    assert with_global_row_number(df.limit(0), order_by, "place").count() == 0


def test_running_totals_reset_for_each_group(spark, many_partitions):
    df = spark.range(500).withColumn("large", col("id") % 5 > 0)
    totals_df = with_running_totals(df, ["large"], [desc("id")], {"so_far": "id"})
    for is_large_group in (False, True):
        ids = [
            number
            for number in reversed(range(500))
            if (number % 5 > 0) == is_large_group
        ]
        assert dict(
            tuples(totals_df.where(col("large") == is_large_group), "id", "so_far")
        ) == dict(zip(ids, accumulate(ids)))


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(labelled(spark, 100, 5), ["viral"], ["repo_id"], 3)
    )
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("limit", [0, 1000], ids=["salted", "broadcast"])
def test_salted_and_broadcast_joins_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    skewed_df = spark.range(300).withColumn(
        "key", when(col("id") < 200, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(0, 250).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
    assert tuples(joined_df, "id", "value") == [
        (n, 1 if n < 200 else n + 1 if n < 250 else None) for n in range(300)
    ]
    assert ("salt" in get_physical_plan(joined_df)) == (limit == 0)
    assert tuples(
        joins.semi_join(skewed_df, lookup_df.select("key"), ["id"]), "id"
    ) == [(n,) for n in range(250)]


@pytest.mark.parametrize(
    ("negatives", "kept"), [(0, 0), (25, 0), (75, 2), (125, 2), (126, 3), (5000, 100)]
)
def test_downsample_keeps_all_positives_and_exact_fraction_of_negatives(
    spark, negatives, kept
):
    sample_df = sampling.downsample(labelled(spark, negatives, 7), "viral")
    assert Counter(row.viral for row in sample_df.collect()) == Counter({1: 7, 0: kept})


def test_downsample_selects_lowest_hashes_regardless_of_histogram_size(
    spark, monkeypatch
):
    df = labelled(spark, 4000, 0)
    expected = tuples(df.orderBy(sampling.ticket("sample")).limit(1200))
    assert tuples(sampling.downsample(df, "viral", share=0.3)) == expected
    monkeypatch.setattr(sampling, "HISTOGRAM_BITS", 3)
    assert tuples(sampling.downsample(df, "viral", share=0.3)) == expected


@pytest.mark.parametrize(
    ("negatives", "positives", "test"),
    [(20, 10, (4, 2)), (1, 0, (1, 0)), (994, 7, (200, 1))],
)
def test_splits_have_exact_sizes(spark, negatives, positives, test):
    df = labelled(spark, negatives, positives)
    assert sampling.with_split(df).where("split = 'test'").count() == sum(test)
    stratified_df = sampling.with_split(df, stratify="viral").where("split = 'test'")
    assert sampling.class_sizes(stratified_df, "viral") == dict(enumerate(test))


def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = labelled(spark, 5000, 101)
    split_rows, sampled_rows = map(tuples, sampling.sample_and_split(df, "viral"))
    assert Counter(row[-1] for row in split_rows) == {
        "unused": 4900,
        "train": 160,
        "test": 41,
    }
    assert sampled_rows == [row for row in split_rows if row[-1] != "unused"]
    assert (
        tuples(
            sampling.sample_and_split(
                df.repartition(7).orderBy(desc("repo_id")), "viral"
            ).rows
        )
        == split_rows
    )
    assert tuples(sampling.sample_and_split(df, "viral", seed=1).rows) != split_rows


def test_split_is_uniform_across_days_and_not_grouped_by_repo(spark):
    test_pdf = (
        sampling.with_split(labelled(spark, 50_000, 0))
        .where("split = 'test'")
        .toPandas()
    )
    assert test_pdf.groupby("archive_date").size().between(880, 1120).all()
    # With ten rows per repository, each sampled independently at 20%, 10.7% of repositories have no test row.
    assert 0.09 < 1 - test_pdf.repo_id.nunique() / 5000 < 0.125


def test_random_positions_form_permutation_uncorrelated_with_key(
    spark, many_partitions
):
    df = labelled(spark, 4000, 100)
    positions = [row[-1] for row in tuples(sampling.with_random_position(df))]
    assert sorted(positions) == list(range(1, 4101))
    assert abs(np.corrcoef(positions, range(4100))[0, 1]) < 0.05
    assert [
        row[-1] for row in tuples(sampling.with_random_position(df.repartition(5)))
    ] == positions
    assert [
        row[-1] for row in tuples(sampling.with_random_position(df, seed=1))
    ] != positions


def test_class_weights(spark):
    df = labelled(spark, 20, 10)
    balanced_weight = sampling.balanced_weight(
        "viral", sampling.class_sizes(df, "viral")
    )
    weights_df = df.select(
        "viral", balanced_weight, sampling.fixed_weight("viral")
    ).distinct()
    assert tuples(weights_df) == [(0, 0.75, 1.0), (1, 1.5, 10.0)]


def test_downsample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.downsample_condition(labelled(spark, 1, 1), "viral", share=2)
