import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from lentigo.session import build_session
from lentigo.workspace import get_shared_root
from tests.odd_data import write_edge_case_tables
from tests.support import changed_settings, paths_of_large_tables, success_markers_off


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the JVM's optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def no_success_markers(spark):
    with success_markers_off(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with paths_of_large_tables(spark):
        yield


@pytest.fixture
def mounted_workspace(spark, tmp_path_factory):
    """Put the shared workspace on a Hadoop ViewFS mount, which Arrow cannot open, and yield the backing directory."""
    backing_dir = tmp_path_factory.mktemp("mount")
    original_root = get_shared_root(spark)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{backing_dir.name}.link./shared", backing_dir.as_uri()
    )
    spark.sparkContext.setCheckpointDir(f"viewfs://{backing_dir.name}/shared")
    yield backing_dir
    spark.sparkContext.setCheckpointDir(original_root)
