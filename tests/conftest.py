import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetpulse import Layout, Store, build_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a non-UTC SparkSession, since results must not depend on the session time zone.

    Checksum and _SUCCESS files are disabled: on tiny tables they cost more than the data itself.
    """
    session = build_session(
        "fleetpulse tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "8g",
            "spark.buffer.pageSize": "2m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, pytestconfig: pytest.Config) -> str:
    return str(data_root / pytestconfig.getoption("tables"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"), Layout(period_days=1, shards=4))
