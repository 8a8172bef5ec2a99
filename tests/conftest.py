import pytest

from tests.odd_market import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, configured, start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield
