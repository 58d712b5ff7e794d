"""One local Spark session for all tests."""

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    yield session
    session.stop()
