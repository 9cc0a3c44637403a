import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import LARGE_DATA_CONF, changed_settings, read_table_rows
from ticketmill.session import LOCAL_DEFAULTS, build_session

JAVA_OPTIONS = "spark.driver.extraJavaOptions"


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes jobs that apply it to timezone-naive timestamps.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The inputs are too small to benefit from the optimising JIT compiler.
            JAVA_OPTIONS: f"{LOCAL_DEFAULTS[JAVA_OPTIONS]} -XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward") / "a b+c", **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory):
    """Return a directory of the edge-case rows plus the sf0.001 rows whose keys do not collide with them."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        sample_rows = read_table_rows(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", name
        )
        key_col = next(iter(sample_rows[0]))
        existing_keys = {row[key_col] for row in rows}
        rows += [row for row in sample_rows if row[key_col] not in existing_keys]
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
