import os
from pathlib import Path

import pytest

from estate_analytics.entities import ENTITIES
from estate_analytics.session import build_session
from tests.helpers import write_tables
from tests.odd_data import generate_edge_case_tables

# Tuned for many small queries, which produce a lot of generated code and few long-lived objects.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=400m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
    }
    session = build_session("local[6]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(ENTITIES, []))


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes rows to a new source folder. Omitted columns are null."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)
