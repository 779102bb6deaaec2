"""Explicit table schemas, so that reads skip schema inference and empty tables keep their columns."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starwake.rules import BASELINES, COUNT_COLUMNS

_DATE = DateType()
_TIMESTAMP = TimestampType()
_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DOUBLE_ARRAY = ArrayType(DoubleType())


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


ARCHIVE_HOURS = _schema(
    file_name=_STRING,
    archive_date=_DATE,
    archive_hour=_INT,
    http_status=_INT,
    cut_short=BooleanType(),
)
ARCHIVE_LINES = _schema(
    line_id=_LONG, archive_date=_DATE, archive_hour=_INT, raw_line=_STRING
)
QUARANTINE = _schema(
    line_id=_LONG,
    archive_date=_DATE,
    archive_hour=_INT,
    reason=_STRING,
    raw_line=_STRING,
)

SILVER = _schema(
    event_type=_STRING,
    repo_id=_LONG,
    repo_name=_STRING,
    actor_id=_LONG,
    created_at=_TIMESTAMP,
    archive_date=_DATE,
    archive_hour=_INT,
    event_seq=_LONG,
)
REACH = _schema(
    archive_date=_DATE, event_count=_LONG, repos=BinaryType(), actors=BinaryType()
)

GOLD = _schema(
    repo_id=_LONG,
    archive_date=_DATE,
    repo_name=_STRING,
    **dict.fromkeys(COUNT_COLUMNS, _LONG)
)
# Gold plus the hour and sequence number of the event that set repo_name, so that new events can be merged in.
MERGEABLE_GOLD = _schema(*GOLD, name_hour=_INT, name_seq=_LONG)

MODEL_INPUT = _schema(
    *GOLD,
    **dict.fromkeys(BASELINES, _DOUBLE),
    star_velocity=_DOUBLE,
    fork_ratio=_DOUBLE
)
FEATURE_ROWS = _schema(*MODEL_INPUT, activity_score=_LONG)
TRAINING_ROWS = _schema(*FEATURE_ROWS, viral=_INT, trending=_INT)

SCORE_LOG = _schema(
    repo_id=_LONG,
    archive_date=_DATE,
    viral=_INT,
    prob_model1=_DOUBLE,
    prob_model2=_DOUBLE,
)
SAVED_MODELS = _schema(
    model_name=_STRING,
    feature_min=_DOUBLE_ARRAY,
    feature_max=_DOUBLE_ARRAY,
    hidden_weights=_DOUBLE_ARRAY,
    hidden_bias=_DOUBLE_ARRAY,
    output_weights=_DOUBLE_ARRAY,
    output_bias=_DOUBLE,
)

DAILY_STARS = _schema(repo_id=_LONG, archive_date=_DATE, stars=_LONG)
MATURED_LABELS = _schema(
    repo_id=_LONG,
    archive_date=_DATE,
    avg_stars_7d=_DOUBLE,
    future_stars=_LONG,
    viral=_INT,
    trending=_INT,
)
STAR_SLOTS = _schema(repo_id=_LONG, slot=_LONG, stars=_LONG, week=_DATE)
STAR_WINDOWS = _schema(
    repo_id=_LONG,
    window_start=_TIMESTAMP,
    window_end=_TIMESTAMP,
    stars=_LONG,
    window_date=_DATE,
)
ALERTS = _schema(
    repo_id=_LONG,
    first_date=_DATE,
    last_date=_DATE,
    flagged_days=_LONG,
    first_prob=_DOUBLE,
    peak_prob=_DOUBLE,
)
LIVE_SCORES = _schema(
    repo_id=_LONG,
    archive_date=_DATE,
    model_name=_STRING,
    viral_prob=_DOUBLE,
    viral_pred=_INT,
)
