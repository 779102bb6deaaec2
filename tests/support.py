"""Shared test helpers."""

import gzip
import itertools
import json
import math
import os
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starwake import schemas
from starwake.ml.network import NetworkWeights, Network
from starwake.ml.scaling import Scaler
from starwake.rules import FEATURES
from starwake.session import create_small_dataframe


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of exported tables for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2025-12-01."""
    return date(2025, 11, 30) + timedelta(days=number)


def frame(spark: SparkSession, schema, rows: list[dict], **defaults) -> DataFrame:
    """Build a DataFrame from partial rows. Missing fields use ``defaults``, then 0 if numeric and null otherwise."""
    type_defaults = {
        field.name: {"bigint": 0, "int": 0, "double": 0.0}.get(
            field.dataType.simpleString()
        )
        for field in schema
    }
    return create_small_dataframe(
        spark,
        [
            [(type_defaults | defaults | row)[name] for name in schema.names]
            for row in rows
        ],
        schema,
    )


def make_gold_df(
    spark: SparkSession, stars_by_repo: dict[int, dict[int, int]]
) -> DataFrame:
    """Build a gold DataFrame from ``{repo_id: {day number: stars}}``."""
    rows = [
        {
            "repo_id": repo,
            "archive_date": day(day_number),
            "repo_name": f"owner/r{repo}",
            "stars": count,
        }
        for repo, daily_stars in stars_by_repo.items()
        for day_number, count in daily_stars.items()
    ]
    return frame(spark, schemas.GOLD, rows)


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a silver DataFrame. Rows default to star events for repository 1 on day 1, sequenced in input order."""
    sequenced_rows = [{"event_seq": seq} | row for seq, row in enumerate(rows)]
    return frame(
        spark,
        schemas.SILVER,
        sequenced_rows,
        event_type="WatchEvent",
        repo_id=1,
        archive_date=day(1),
    )


def make_training_df(
    spark: SparkSession, feature_matrix: np.ndarray, labels=None
) -> DataFrame:
    """Build a training DataFrame from features and viral labels (default 0), using the row index as ``repo_id``."""
    rows = [
        dict(
            zip(FEATURES, features),
            repo_id=index,
            archive_date=day(1),
            viral=0 if labels is None else labels[index],
        )
        for index, features in enumerate(feature_matrix.astype(float).tolist())
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_random_network(seed: int) -> Network:
    """Build an untrained network whose scaler has one feature with zero range."""
    rng = np.random.default_rng(seed)
    num_features = len(FEATURES)
    scaler = Scaler(
        FEATURES, (1.0,) * num_features, (*(20.0,) * (num_features - 1), 0.0)
    )
    return Network(
        scaler,
        NetworkWeights(
            rng.normal(0, 0.3, (num_features, 100)), *rng.normal(0, 0.3, (2, 100)), 0.5
        ),
    )


def make_constant_network(probability: float) -> Network:
    """Build a network that predicts the same probability for every row."""
    network = make_random_network(0)
    logit = math.log(probability / (1 - probability))
    return Network(
        network.scaler,
        network.layers._replace(output_weights=np.zeros(100), output_bias=logit),
    )


def make_event_line(
    kind="WatchEvent", repo=1, name="owner/name", actor=7, time="2025-12-01T03:00:00Z"
) -> str:
    """Return a synthetic archive event as a JSON line."""
    return json.dumps(
        {
            "type": kind,
            "repo": {"id": repo, "name": name},
            "actor": {"id": actor},
            "created_at": time,
        }
    )


def write_hourly_archive(
    output_dir: Path, archive_date: date, hour: int, lines: list[str], cut: bool = False
) -> None:
    """Write a gzipped hourly archive file, truncating it if ``cut`` is set."""
    output_dir.mkdir(exist_ok=True)
    compressed = gzip.compress("".join(f"{line}\n" for line in lines).encode())
    (output_dir / f"{archive_date}-{hour}.json.gz").write_bytes(
        compressed[:-10] if cut else compressed
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    target_class: type,
    method_name: str,
    fail_on_call: int = 1,
    fail_after: bool = False,
):
    """Return a context manager that makes a method raise ``Stopped`` on call number ``fail_on_call``.

    The failing call skips the original method, or runs it first if ``fail_after`` is set.
    """
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) != fail_on_call:
            return original(*args, **kwargs)
        if fail_after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target_class, method_name, call_or_fail)


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def roc_auc(labels, scores) -> float:
    """Compute the area under the ROC curve, giving tied scores half credit."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    normalized_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(
        normalized_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(normalized_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, comparing doubles with a relative tolerance of 1e-9."""
    actual = _normalize_for_comparison(result_df.toArrow())
    expected = _normalize_for_comparison(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_doubles = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            matches = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
                if both_doubles
                else actual_value == expected_value
            )
            assert matches, (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )
