"""Readers for a read-only directory of exported tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starwake import schemas

# Tables with a fixed schema. Other tables, such as predictions with their optional columns, use the stored schema.
_SCHEMAS = {
    "archive_hours": schemas.ARCHIVE_HOURS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "repo_events": schemas.SILVER,
    "repo_days": schemas.GOLD,
    "training_rows": schemas.TRAINING_ROWS,
    "scored_rows": schemas.SCORE_LOG,
    "saved_models": schemas.SAVED_MODELS,
}

_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream, with micro-batches sized to the cluster's parallelism."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces make the path a glob, which lets the file stream source accept a single file as well as a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
