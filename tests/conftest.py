import pytest
from pyspark.sql import SparkSession

from starwake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["exported", "odd"])
def tables(request, tmp_path_factory):
    """Return the input table directory, parametrized over the exported dataset and a small edge-case dataset."""
    return (
        get_data_dir("sf0.01")
        if request.param == "exported"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test tables span multiple shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
