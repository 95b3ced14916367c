"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from slateworks.operators.ordering import SMALL_GROUP_SETTING
from slateworks.schemas import TABLE_SCHEMAS
from slateworks.session import build_session
from tests import odd_tables
from tests.builders import write_table

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a half-hour offset and a DST change within the data. Neither may affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Compilation dominates the runtime of thousands of tiny jobs, so use a cheap JIT tier and cache the code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    """A session that forces large-table code paths: groups are split into slices and auto-broadcast is disabled."""
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build().items():
        write_table(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory for a deployment with a catalog, models and requests, but no traffic yet."""
    data_dir = tmp_path_factory.mktemp("idle")
    traffic_tables = (
        "event_log",
        "event_messages",
        "backfill_lines",
        "serving_log",
        "offset_samples",
    )
    for name, rows in odd_tables.build().items():
        write_table(
            data_dir / f"{name}.parquet",
            TABLE_SCHEMAS[name],
            [] if name in traffic_tables else rows,
        )
    return str(data_dir)
