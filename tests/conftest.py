import pytest

from rollbook.session import create_local_session, overriding
from tests.awkward import write_awkward_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC that observes DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Test queries are too short to benefit from the optimising JIT compiler.
    session = create_local_session(
        4, memory="4g", settings=settings, java_options=["-XX:TieredStopAtLevel=1"]
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_awkward_tables(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Simulate large tables by forcing multiple partitions and slices and disabling automatic broadcast joins."""
    monkeypatch.setattr("rollbook.operators.ordering.MIN_SLICE_ROWS", 1)
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield
