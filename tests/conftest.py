from __future__ import annotations

import os
from datetime import date

import pytest

from reviewsieve.session import local_session
from reviewsieve.settings import FeedSettings
from tests import odd_tables
from tests.helpers import write_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session. The time zone is deliberately not UTC, since results must not depend on it."""
    spark_config = {
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.shuffle.partitions": "4",
        # Thousands of tiny jobs run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(8, "6g", **spark_config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def full_sample_dir() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(tmp_path) -> FeedSettings:
    """Return settings for a feed in a temporary directory. Its word list has one placeholder term, "yuck"."""
    (tmp_path / "landing").mkdir()
    return FeedSettings(
        input_path=str(tmp_path / "landing"),
        word_list_path=write_lines(tmp_path / "words.txt", "yuck"),
        output_path=str(tmp_path / "output"),
        summary_path=str(tmp_path / "summaries"),
        as_of=date(2024, 7, 1),
    )
