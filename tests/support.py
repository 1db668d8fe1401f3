"""Test helpers for comparing tables, copying data directories and overriding Spark configuration."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import repeat
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TABLES = (
    "train_metadata",
    "test_metadata",
    "metadata_csv",
    "train_images",
    "test_images",
    "epoch_logits",
    "model_scores",
    "model_files",
    "image_models",
    "tree_models",
    "events",
    "orders",
)


def run_sql(data_dir: str | Path, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.register(name, pq.read_table(path))
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def copy_tables(
    source: str | Path, target: Path, **edits: Callable[[list[dict]], list[dict]]
) -> str:
    """Copy a data directory, transforming the rows of each table named in ``edits``."""
    target.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        if name in edits:
            table = pa.Table.from_pylist(edits[name](table.to_pylist()), table.schema)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def group_rows(table: DataFrame | pa.Table | list[dict], *key_cols: str) -> dict:
    """Group rows into lists keyed by one column's value, or by a tuple for multiple columns."""
    groups = defaultdict(list)
    for row in to_rows(table):
        groups[itemgetter(*key_cols)(row)].append(row)
    return dict(groups)


def index_by_key(table: DataFrame | pa.Table | list[dict], *key_cols: str) -> dict:
    """Map each key to its row. Keys must be unique."""
    return {key: row for key, (row,) in group_rows(table, *key_cols).items()}


def close(actual, expected, tolerance: float = 1e-9) -> bool:
    """Check equality within a floating-point tolerance, distinguishing null, NaN and each infinity."""
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(close, actual, expected, repeat(tolerance))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same rows in any order. The non-float, non-list columns must identify each row."""
    actual, expected = to_rows(actual), to_rows(expected)
    assert len(actual) == len(expected)
    approx_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def row_key(row: dict) -> list[str]:
        return [str(row[name]) for name in sorted(row) if name not in approx_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{row_key(actual_row)[:6]}: {str(mismatches)[:500]}"


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, order and types match, then compare the data with ``assert_same_rows``."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected, tolerance)


def run_jobs_concurrently(run_job: Callable, jobs: Iterable) -> dict[Callable, Future]:
    """Run jobs concurrently, since one small job leaves most cores idle. Each job's future captures its exception."""
    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


@contextmanager
def paths_of_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable partition coalescing and auto-broadcast, and lower the skew thresholds."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    skew_threshold_patch = patch.multiple(
        "lentigo.operators.skew", HOT_GROUP_ROWS=10, ROWS_PER_SLICE=4
    )
    with changed_settings(spark, settings), skew_threshold_patch:
        yield


@contextmanager
def success_markers_off(spark: SparkSession) -> Iterator[None]:
    """Simulate a cluster whose output committer does not write ``_SUCCESS`` markers."""
    conf_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(conf_key, "false")
    try:
        yield
    finally:
        hadoop_conf.unset(conf_key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
