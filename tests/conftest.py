import os
import time
from pathlib import Path

import pytest

from motewatch.folders import Folder
from motewatch.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are naive and use the process time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        cores=8,
        settings={
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -Dderby.system.home={base_dir}",
            "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the archive at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
