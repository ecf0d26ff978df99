"""Shared test fixtures: a local Spark session and input data directories."""

import pytest

from shopmetrics.session import build_session, temporary_settings
from tests import odd_shop
from tests.support import event, sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shopmetrics-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Reduce per-query overhead, which dominates when running thousands of tiny queries.
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    """Unset the database environment variables so that tests never overwrite a real serving table."""
    monkeypatch.delenv("SERVING_JDBC_URL", raising=False)
    monkeypatch.delenv("POSTGRES_HOST", raising=False)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_split_dir(tmp_path_factory):
    """Write 100,000 distinct events, ten per session, as a single input split (about 20 MB in memory)."""
    events = [
        event(
            f"2020-04-01 12:00:0{step}",
            product_id=step % 2,
            user_id=session_id,
            user_session=f"{session_id:036}",
        )
        | {"price": float(step)}
        for session_id in range(10_000)
        for step in range(10)
    ]
    return write_tables(tmp_path_factory.mktemp("one_split"), shop_events=events)


@pytest.fixture(scope="session")
def supplied_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(params=["supplied", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["odd", "empty"])
def small_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def large_cluster(spark):
    """Simulate large tables by disabling automatic broadcast joins and shrinking partitions to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, settings):
        yield
