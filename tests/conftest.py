import os
from pathlib import Path

import pytest

from tests.odd_data import HEADER, csv_line
from tests.support import Sale
from tillsift import Warehouse
from tillsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that forces small inputs through the code paths for large, skewed data."""
    session = spark.newSession()
    for key, value in {
        "spark.tillsift.hotGroupRows": "4",
        "spark.tillsift.broadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def deliver(landing):
    """Return a function that writes `Sale` records or raw lines to the landing zone as a CSV file with a header."""

    def write_csv(name: str, *records: Sale | str) -> None:
        lines = [
            HEADER,
            *(
                record if isinstance(record, str) else csv_line(record)
                for record in records
            ),
        ]
        (landing / name).parent.mkdir(exist_ok=True)
        (landing / name).write_text("\n".join(lines) + "\n", encoding="utf-8")

    return write_csv
