import os
from pathlib import Path

import pytest

from ledgerhound.session import build_local_session
from tests.builders import write_dataset
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        8,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Ledger timestamps are timezone-naive. A zone with DST exposes accidental conversions.
            "spark.sql.session.timeZone": "Europe/Warsaw",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Use many uncoalesced shuffle partitions so that groups span partition boundaries."""
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(sample_dir) -> str:
    """Return the sample variant with extra nulls and duplicates, or ``sample_dir`` if absent."""
    data_dir = _sample_folder("odd")
    return data_dir if Path(data_dir).is_dir() else sample_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
