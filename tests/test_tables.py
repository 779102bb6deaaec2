from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from starwake import schemas
from starwake.sources.lake import Lake
from starwake.sources.tables import Batch
from tests.support import day, make_gold_df, tuples


def stars(table):
    return tuples(table.read(), "repo_id", "archive_date", "stars")


def list_data_files(lake):
    return set(Path(lake.root).rglob("*.parquet"))


def add_failing_column(df):
    return df.repartition(2).withColumn(
        "stars", when(col("repo_id") > 0, raise_error("stopped")).otherwise(0)
    )


def test_empty_table_preserves_schema(spark, lake):
    assert lake.gold.read().schema == schemas.GOLD
    lake.gold.replace(make_gold_df(spark, {}), [day(1)])
    assert (lake.gold.days(), lake.gold.read().schema, stars(lake.gold)) == (
        [],
        schemas.GOLD,
        [],
    )


def test_replace_overwrites_only_target_partitions(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {1: 1, 2: 2, 3: 3}, 2: {2: 4}}))
    original_files = lake.gold.read([day(1)]).inputFiles()
    assert lake.gold.replace(make_gold_df(spark, {3: {2: 9}}), [day(2), day(3)]) == [
        day(2)
    ]
    assert stars(lake.gold) == [(1, day(1), 1), (3, day(2), 9)]
    assert lake.gold.read([day(1), day(30)]).inputFiles() == original_files


def test_table_can_be_overwritten_from_itself(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {1: 1, 2: 2}}))
    lake.gold.overwrite(lake.gold.read([day(2)]).withColumn("stars", col("stars") + 5))
    lake.gold.append(make_gold_df(spark, {2: {2: 1}}))
    assert stars(lake.gold) == [(1, day(2), 7), (2, day(2), 1)]


def test_write_casts_to_schema_and_rejects_incompatible_data(spark, lake):
    df = make_gold_df(spark, {1: {1: 1}})
    lake.gold.replace(df.withColumn("stars", lit(3.0)))
    for invalid_df in (df.drop("forks"), df.withColumn("stars", lit("many"))):
        with pytest.raises(PySparkException):
            lake.gold.replace(invalid_df)
    assert stars(lake.gold) == [(1, day(1), 3)]


def test_failed_write_leaves_table_unchanged(spark, lake):
    df = make_gold_df(spark, {1: {1: 1}})
    lake.gold.replace(df)
    lake.predictions.publish(df)
    for write in (lake.gold.replace, lake.predictions.publish):
        with pytest.raises(PySparkException, match="stopped"):
            write(add_failing_column(make_gold_df(spark, {0: {1: 5, 2: 5}, 7: {1: 5}})))
    assert stars(lake.gold) == stars(lake.predictions) == [(1, day(1), 1)]


def test_cleanup_deletes_only_files_written_by_current_run(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {1: 1, 2: 2}}))
    original_files = list_data_files(lake)
    reopened_lake = Lake(spark, lake.root)
    reopened_lake.gold.replace(make_gold_df(spark, {1: {3: 3}}))
    reopened_lake.gold.drop([day(1), day(3)])
    reopened_lake.gold.sweep()
    assert stars(reopened_lake.gold) == [(1, day(2), 2)]
    assert list_data_files(lake) == original_files
    assert [path.rsplit("/", 1)[1] for path in reopened_lake.retired_folders()] == [
        f"archive_date={day(1)}"
    ]


def test_sweep_retains_only_current_version(spark, lake):
    for count in range(3):
        lake.predictions.publish(make_gold_df(spark, {1: {1: count}}))
    lake.predictions.sweep()
    assert (stars(lake.predictions), lake.predictions.version) == ([(1, day(1), 2)], 3)
    assert lake.retired_folders() == []


def test_batch_ids_are_tracked_per_stream_across_commits(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {1: 1}}), batch=Batch("a", 4))
    lake.gold.drop([day(1)])
    assert [
        lake.gold.holds(batch)
        for batch in (Batch("a", 4), Batch("a", 5), Batch("b", 0))
    ] == [True, False, False]


def test_concurrent_write_conflict_is_detected(spark, lake):
    def write_with_concurrent_commit(output_dir):
        make_gold_df(spark, {1: {1: 1}}).write.parquet(output_dir)
        Lake(spark, lake.root).predictions.publish(make_gold_df(spark, {2: {1: 2}}))

    with pytest.raises(RuntimeError, match="another writer"):
        lake.predictions.publish_with(write_with_concurrent_commit)
    assert stars(lake.predictions) == [(2, day(1), 2)]


def test_reading_unpublished_predictions_raises(lake):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        lake.predictions.read()


def test_lake_path_supports_spaces_and_non_ascii_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "my läke"))
    lake.gold.replace(make_gold_df(spark, {1: {1: 1}}))
    assert stars(lake.gold) == [(1, day(1), 1)]
