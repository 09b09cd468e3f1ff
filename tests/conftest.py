"""Shared Spark session and source data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from armlog.session import create_local_session
from tests.support.messy import generate_messy_tables
from tests.support.sessions import create_session
from tests.support.tables import write_source

# The inputs are tiny, so the JVM's optimising compiler would never pay off.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """A session with a low ``maxGroupRows``, so even small groups are split across tasks."""
    return create_session(spark, maxGroupRows=40)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small source dataset covering every kind of edge-case row."""
    return write_source(tmp_path_factory.mktemp("messy"), **generate_messy_tables())
