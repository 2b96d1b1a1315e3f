import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import settings
from tomelens.session import build_session
from tomelens.sources import pieces


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd tables"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["read whole", "read in splits"])
def both_readers(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice, the second time forcing every dump file to be read in splits."""
    if request.param == "read in splits":
        monkeypatch.setattr(pieces, "WHOLE_FILE_BYTES", 0)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
            df.explain()
        return capsys.readouterr().out

    return explain
