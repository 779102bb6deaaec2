"""Small synthetic tables covering edge cases that are rare in real data.

They include extreme ids, names that differ only in case or Unicode form, nulls wherever allowed, duplicate rows, a gap
longer than the lookback window, a day without repositories, a constant feature, and scores exactly on thresholds.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starwake import schemas
from starwake.rules import BASELINES, INGESTED_EVENT_TYPES
from tests.support import day, make_event_line

_EDGE_CASE_IDS = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(1, 60)]
_EDGE_CASE_NAMES = [
    None,
    "a/b",
    "A/b",
    "a/b ",
    "café/x",
    "café/x",
    "🌱/x",
    "",
    "12",
    'q"/\\',
]
_GOLD_DAYS = [1, 2, 3, 5, 6, 7, 8, 9, 10, 19, 20, 22, 23, 24, 29, 30, 31]
_EDGE_CASE_SCORES = [
    0.0,
    0.29,
    0.5,
    0.57,
    0.6999999999999998,
    0.7,
    0.7,
    0.85,
    0.99,
    1.0,
    1.0,
]


def _generate_gold_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "repo_id": repo_id,
            "archive_date": day(day_number),
            "repo_name": rng.choice(_EDGE_CASE_NAMES),
            "stars": rng.choice([0, 0, 0, 1, 2, 5, 10, 10, 19, 3_000_000]),
            "forks": rng.choice([0, 0, 1, 10, 11]),
            "pushes": rng.choice([0, 3, 2**33]),
            "prs": rng.randrange(2),
            "issues": 0,
        }
        for repo_id in _EDGE_CASE_IDS
        for day_number in _GOLD_DAYS
        if rng.random() < 0.6
    ]


def _add_random_features(rng: random.Random, row: dict) -> dict:
    baselines = {
        name: rng.choice([0.0, 0.05, 0.25, 0.35, 1 / 3, 10.0, 1234.5])
        for name in BASELINES
    }
    return (
        row
        | baselines
        | {"star_velocity": rng.randrange(300) / 20, "fork_ratio": rng.random()}
    )


def _generate_event_rows(rng: random.Random) -> list[dict]:
    midnight = datetime(2025, 12, 1, tzinfo=UTC)
    timestamps = [
        None,
        *(
            midnight + timedelta(seconds=offset)
            for offset in (0, -1, 43_200, 86_399, -2_000_000_000)
        ),
    ]
    rows = [
        {
            "event_seq": seq * rng.choice([-1, 1]),
            "event_type": rng.choice([*INGESTED_EVENT_TYPES, *["WatchEvent"] * 6]),
            "repo_id": rng.choice(
                [
                    None,
                    _EDGE_CASE_IDS[0],
                    _EDGE_CASE_IDS[0],
                    rng.choice(_EDGE_CASE_IDS),
                    rng.choice(_EDGE_CASE_IDS),
                ]
            ),
            "repo_name": rng.choice(_EDGE_CASE_NAMES),
            "actor_id": rng.choice([None, *_EDGE_CASE_IDS[:8]]),
            "created_at": rng.choice(timestamps),
            "archive_date": day(rng.choice([-20, -3, 0, 1, 3, 4, 14])),
            "archive_hour": rng.choice([0, 2, 10, 23]),
        }
        for seq in rng.sample(range(1, 2**62), 2500)
    ]
    return [
        row | {"repo_id": None} if row["archive_date"] == day(3) else row
        for row in rows
    ]


def _generate_archive_line(rng: random.Random) -> str:
    line = make_event_line(
        kind=rng.choice([*INGESTED_EVENT_TYPES, "WatchEvent ", "", None, 7]),
        repo=rng.choice([*_EDGE_CASE_IDS[:8], None, "1", 2**63, 1.5]),
        name=rng.choice([*_EDGE_CASE_NAMES, 5]),
        actor=rng.choice([1, 2, None]),
        time=rng.choice(
            [
                "2026-01-01T23:59:59Z",
                "2026-03-08T02:30:00-08:00",
                "2026-02-30T00:00:00Z",
                "soon",
                None,
            ]
        ),
    )
    return rng.choice(
        [
            *[line] * 8,
            f" {line}\t",
            line[:-3],
            line * 2,
            line.replace("actor", "user"),
            "",
            " ",
            "[]",
        ]
    )


def _generate_network_row(rng: random.Random, model_name: str) -> dict:
    def sample_weights(count: int) -> list[float]:
        return [rng.gauss(0, 0.4) for _ in range(count)]

    return {
        "model_name": model_name,
        "feature_min": [0.0] * 10,
        "feature_max": [20.0, 10.0, 1e10, 1.0, 0.0, 1e3, 1e3, 1e3, 15.0, 1.0],
        "hidden_weights": sample_weights(1000),
        "hidden_bias": sample_weights(100),
        "output_weights": sample_weights(100),
        "output_bias": 0.5,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write each table as Parquet with its rows in random order, and return the output directory."""
    rng = random.Random(seed)

    def write_table(name: str, rows: list[dict], schema=None) -> None:
        table = pa.Table.from_pylist(
            rng.sample(rows, len(rows)), schema and to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    hour_keys = [
        {"archive_date": day(day_number), "archive_hour": hour}
        for day_number in (31, 32, 35, 41)
        for hour in range(24)
    ]
    archive_hours = [
        hour_key
        | {"file_name": "{archive_date}-{archive_hour}.json.gz".format(**hour_key)}
        | {
            "http_status": rng.choice([200, 200, 200, 404, None]),
            "cut_short": rng.random() < 0.2,
        }
        for hour_key in hour_keys[:-3]
    ]
    write_table("archive_hours", archive_hours, schemas.ARCHIVE_HOURS)
    archive_lines = [
        rng.choice(hour_keys)
        | {"line_id": index - 100, "raw_line": _generate_archive_line(rng)}
        for index in range(400)
    ]
    write_table("archive_lines", archive_lines, schemas.ARCHIVE_LINES)
    write_table("repo_events", _generate_event_rows(rng), schemas.SILVER)
    write_table("repo_days", _generate_gold_rows(rng), schemas.GOLD)

    feature_rows = [_add_random_features(rng, row) for row in _generate_gold_rows(rng)]
    labelled_rows = [
        row
        | {name: rng.randrange(2) for name in ("activity_score", "viral", "trending")}
        for row in feature_rows
    ]
    write_table("training_rows", labelled_rows, schemas.TRAINING_ROWS)
    latest_rows = {
        row["repo_id"]: row | {"archive_date": day(1)} for row in feature_rows
    }.values()
    scores = [
        {
            "viral_prob": rng.choice(_EDGE_CASE_SCORES[3:]),
            "trending_prob": rng.choice([None, *_EDGE_CASE_SCORES]),
        }
        for _ in latest_rows
    ]
    write_table(
        "prediction_rows", [row | score for row, score in zip(latest_rows, scores)]
    )
    score_log = [
        row
        | {
            "prob_model1": rng.choice(_EDGE_CASE_SCORES),
            "prob_model2": rng.choice(_EDGE_CASE_SCORES),
        }
        for row in labelled_rows
    ]
    write_table("scored_rows", score_log + score_log[::3], schemas.SCORE_LOG)

    model_names = [
        "viral",
        "viral_20251210",
        "viral_20251222",
        "trending",
        "trending_20251231",
    ]
    write_table(
        "saved_models",
        [_generate_network_row(rng, name) for name in model_names],
        schemas.SAVED_MODELS,
    )
    user_events = [
        {
            "user_id": rng.choice([None, *_EDGE_CASE_IDS[:3]]),
            "ts": rng.choice(
                [
                    None,
                    *[
                        datetime(
                            2024, 3, rng.choice(_GOLD_DAYS), rng.choice([0, 23]), 30
                        )
                    ]
                    * 9,
                ]
            ),
            "event_type": rng.choice(["view", "view", "View", None]),
        }
        for _ in range(400)
    ]
    write_table("events", user_events)
    return str(output_dir)
