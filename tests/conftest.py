import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.lakes import EdgeCaseTableGenerator, sample_lake_path, write_lake
from tests.support.session import create_local_session, create_shuffle_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        help="compare jobs on this folder of TEST_DATA_DIR instead of the awkward lake",
    )
    parser.addoption(
        "--lake-seed", type=int, default=1, help="seed of the awkward lake"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with create_local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    return create_shuffle_session(spark)


@pytest.fixture(scope="session")
def awkward_tables(request: pytest.FixtureRequest) -> dict:
    return EdgeCaseTableGenerator(request.config.getoption("--lake-seed")).build()


@pytest.fixture(scope="session")
def awkward_lake(awkward_tables: dict, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("awkward"), awkward_tables, files=2)


@pytest.fixture(scope="session")
def lake(request: pytest.FixtureRequest, awkward_lake: str) -> str:
    """Return the lake used to compare jobs with their SQL or brute-force reference implementations."""
    scale = request.config.getoption("--scale")
    return sample_lake_path(scale) if scale else awkward_lake


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def schema() -> str:
    """Return a catalog schema name unique to this test."""
    return f"mart_{uuid.uuid4().hex}"
