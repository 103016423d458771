import itertools
import os
from pathlib import Path

import pytest

from supplymart.errors import JobError
from supplymart.jobs.deploy import deploy
from supplymart.session import build_session
from supplymart.sources.table import Table
from supplymart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_copy
from tests.building import SMALL_MART, make_df

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Small inputs need few tasks and files. Disabling artifact isolation lets streams share compiled code.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def scratch_left(spark):
    """Return a function that lists the labels of scratch directories the test created and has not cleaned up."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(root.iterdir())
    return lambda: sorted(
        folder.name.rpartition("-")[0] for folder in set(root.iterdir()) - existing_dirs
    )


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, since most tables on a cluster are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(sample_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def mart(spark, warehouse):
    """Deploy a warehouse with a few dimension rows and four facts, two of which are duplicate loads of one line."""
    deploy(warehouse)
    for name, rows in SMALL_MART.items():
        warehouse.mart(name).append(make_df(spark, name, rows).coalesce(1))
    return warehouse


@pytest.fixture(scope="session")
def registry(spark):
    return make_df(
        spark,
        "facility_registry",
        [(1, "100", "Hospital Zultavo", " costa", "p", "d", "-1,5", "x")],
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure just before a commit to the named table, after `passing` successful commits to it."""

    def inject_failure(table_name, passing=0):
        original_commit = Table._commit
        countdown = itertools.count(passing, -1)

        def commit_or_fail(table, *args):
            if table.path.endswith(f"/{table_name}") and next(countdown) == 0:
                raise JobError("stopped by the test")
            original_commit(table, *args)

        monkeypatch.setattr(Table, "_commit", commit_or_fail)

    return inject_failure
