"""Tests for exporting tables to and importing tables from external tools."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from starwake.days import day_folder
from starwake.plans.export import export_parquet
from starwake.plans.ingest import expire_gold
from starwake.plans.loading import import_silver_folders
from starwake.sources.lake import Lake
from tests.support import day, make_gold_df, tuples


def test_reexport_exposes_only_current_rows_to_parquet_readers(
    spark, lake, tmp_path, many_partitions
):
    def make_predictions_df(repo_ids):
        return make_gold_df(
            spark, {repo_id: {20: 1} for repo_id in repo_ids}
        ).withColumn("viral_prob", col("repo_id") / 100)

    export_dir = tmp_path / "export"
    lake.gold.replace(
        make_gold_df(
            spark, {repo_id: {1: 1, 20: 1} for repo_id in range(20)}
        ).repartition(3),
        regroup=False,
    )
    lake.predictions.publish(make_predictions_df(range(40)))
    export_parquet(lake, str(export_dir))
    unmanaged_file = (
        export_dir / "gold" / day_folder(day(1)) / "metrics.parquet" / "_note.txt"
    )
    unmanaged_file.write_text("not ours")

    reopened_lake = Lake(spark, lake.root)
    expire_gold(reopened_lake, as_of=day(21))
    reopened_lake.gold.replace(make_gold_df(spark, {7: {20: 5}}))
    reopened_lake.predictions.publish(make_predictions_df([2, 9, 4]))
    export_parquet(reopened_lake, str(export_dir))
    gold_table = pq.read_table(
        export_dir / "gold", columns=["repo_id", "stars", "date"]
    )
    assert gold_table.to_pylist() == [{"repo_id": 7, "stars": 5, "date": "2025-12-20"}]
    assert pq.read_table(export_dir / "predictions/latest.parquet")[
        "repo_id"
    ].to_pylist() == [9, 4, 2]
    assert unmanaged_file.read_text() == "not ours"


def test_silver_import_overwrites_only_gold_partitions_with_valid_input(
    spark, lake, tmp_path
):
    def prepare_silver_path(day_number):
        path = tmp_path / "silver" / day_folder(day(day_number)) / "events.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        return path

    def make_star_events(repo_ids, repo_names):
        return pa.table(
            {
                "event_type": ["WatchEvent"] * len(repo_ids),
                "repo_id": repo_ids,
                "repo_name": repo_names,
            }
        )

    pq.write_table(
        make_star_events([2**60 + 1] * 3, [None, "z/first", "a/second"]),
        prepare_silver_path(1),
        row_group_size=1,
    )
    pq.write_table(
        make_star_events([5.0, math.nan, None], [None] * 3), prepare_silver_path(2)
    )
    # Write a synthetic, intentionally corrupt Parquet file.
    prepare_silver_path(4).write_bytes(b"PAR1 and then nothing")
    pq.write_table(pa.table({}), prepare_silver_path(5))
    pq.write_table(make_star_events([1], ["out/of-range"]), prepare_silver_path(6))
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("silver/**/*.*")
    }
    lake.gold.replace(make_gold_df(spark, {9: dict.fromkeys(range(1, 7), 9)}))

    report = tuples(import_silver_folders(lake, f"{tmp_path}/silver", last=day(5)))
    assert [status for *_, status in report] == [
        "recounted",
        "recounted",
        "missing",
        "unreadable",
        "no_columns",
    ]
    assert report[0][:2] == (day(1), "silver/year=2025/month=12/day=01/events.parquet")
    assert tuples(
        lake.gold.read(), "archive_date", "repo_id", "repo_name", "stars"
    ) == [
        (day(1), 2**60 + 1, "z/first", 3),
        (day(2), 5, None, 1),
        *((day(day_number), 9, "owner/r9", 9) for day_number in range(3, 7)),
    ]
    assert {
        path: path.read_bytes() for path in tmp_path.glob("silver/**/*.*")
    } == original_contents
