"""Shared test fixtures: one local Spark session and the table folders."""

import os
import tempfile

import pytest

from natlens.session import build_session


def _data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session("natlens-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="natlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def rows_moved(spark):
    """A function that runs a new DataFrame and gives the number of rows written to shuffles."""
    def below(node):
        children = node.children()
        written = node.metrics().get("shuffleRecordsWritten")
        return (written.get().value() if written.isDefined() else 0) + sum(below(children.apply(i)) for i in range(children.size()))

    def run(df):
        df.collect()
        return below(df._jdf.queryExecution().executedPlan())

    # Adaptive plans keep their counts elsewhere. Large tables are joined by shuffle.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield run
    for name, value in before.items():
        spark.conf.set(name, value)
