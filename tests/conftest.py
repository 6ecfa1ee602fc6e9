"""Shared fixtures for Spark sessions and input tables."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from settlebook.runtime.session import get_session
from settlebook.sources.warehouse import Warehouse
from tests.support.messy import generate_messy_tables
from tests.support.rows import write_input_tables, write_input_tables_in_parts
from tests.support.sessions import FAST_CONF, SKEW_HANDLING_CONF, create_session

# Without native libraries, Hadoop spawns a process for every file it writes; vfork speeds this up.
JVM_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def default_spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session that plans and compiles queries as it would in production."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Concurrently started streams would otherwise race to start the Py4J callback server.
    ensure_callback_server_started(session.sparkContext._gateway)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(default_spark: SparkSession) -> SparkSession:
    """A session tuned for fast execution on small datasets."""
    return create_session(default_spark, FAST_CONF)


@pytest.fixture(scope="session")
def spreading_spark(default_spark: SparkSession) -> SparkSession:
    """A session that triggers the large-table and skew-handling code paths on small datasets."""
    return create_session(default_spark, FAST_CONF | SKEW_HANDLING_CONF)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    """A directory of realistic input tables with a few thousand charges."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of input tables with many nulls, duplicates and ties, in two files each."""
    return write_input_tables_in_parts(
        str(tmp_path_factory.mktemp("messy")), generate_messy_tables(seed=1), 2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of empty input tables."""
    return write_input_tables(str(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """A temporary path for a single test's input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """A temporary warehouse for a single test's output."""
    return Warehouse(spark, str(tmp_path / "out"))
