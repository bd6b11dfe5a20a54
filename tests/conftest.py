import os

import pytest

from playatlas.session import local_session
from tests import awkward_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the generated sample dataset of 1,000 apps and 10,000 reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small edge-case dataset with many nulls, duplicates, ties and malformed files."""
    return awkward_store.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset whose tables are all empty."""
    return awkward_store.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
