import pytest

from tests.support.lakes import sample_lake_path


@pytest.fixture(scope="session")
def corpus(request: pytest.FixtureRequest) -> str:
    return sample_lake_path(request.config.getoption("--scale") or "sf0.01")
