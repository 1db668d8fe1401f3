"""DataFrame utilities for local data, bounded collects, validation, partitioning and joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lentigo import session
from lentigo.functions.sql import quoted
from lentigo.workspace import materialize


class Fingerprint(NamedTuple):
    """A checksum of a DataFrame's content that is independent of row order and partitioning."""

    n_rows: int
    hash_sum: int


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark has size statistics for it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint and count a join input, then hint a broadcast join up to ``max_rows`` and a sort-merge join above."""
    materialized_df = materialize(df)
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_rows else "merge"
    )


def disable_broadcast_if_large(scan_df: DataFrame) -> DataFrame:
    """Count a file-backed join input and hint a sort-merge join if it exceeds ``session.ROWS_PER_TASK`` rows.

    Spark estimates size from the selected columns' share of the file bytes, so it could otherwise broadcast
    millions of narrow rows.
    """
    return scan_df.hint("merge") if scan_df.count() > session.ROWS_PER_TASK else scan_df


def assert_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``ValueError`` with an example row if ``violations_df`` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise ValueError(f"{message}, for example {example.asDict()}")


def fingerprint(df: DataFrame) -> Fingerprint:
    """Hash all rows in one scan. Spark's hash skips nulls, so a null flag for each column is hashed too."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    n_rows, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38)))"
    ).first()
    return Fingerprint(n_rows, int(hash_sum or 0))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned or checkpointed DataFrame across all cores before expensive per-row work.

    The shuffle is skipped if there are already at least half as many partitions as cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the size in bytes of the files backing an untransformed table scan."""
    return scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def repartition_small_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if it is smaller than one file split."""
    spark = scan_df.sparkSession
    if (
        get_scan_bytes(scan_df)
        >= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return scan_df
    return scan_df.repartition(spark.sparkContext.defaultParallelism, key)


def join_with_parallelism(
    scan_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Inner join a large table with a narrow lookup, preserving parallelism for expensive per-row work downstream.

    If ``scan_df`` is not bucketed, ``lookup_df`` is counted and, when small enough, broadcast to avoid a shuffle join.
    """
    if not _get_bucket_count(scan_df):
        lookup_df = materialize(lookup_df)
        if lookup_df.count() <= max_broadcast_rows:
            return ensure_parallelism(scan_df).join(
                lookup_df.hint("broadcast"), join_key
            )
    return join_bucketed(scan_df, lookup_df, join_key)


def join_bucketed(
    scan_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a large table with a narrow lookup that has about one row per ``join_key``.

    If ``scan_df`` is bucketed by the join key, only ``lookup_df`` is shuffled. Otherwise both are shuffled into as many
    partitions as ``scan_df`` had, because sizing partitions by bytes would leave the downstream work to a few tasks.
    The count is rounded up to a multiple of the core count: partitions are equally sized, so a single extra one would
    need another task wave and could double the runtime.
    """
    if n_partitions := _get_bucket_count(scan_df):
        return scan_df.join(
            lookup_df.repartition(n_partitions, join_key).hint("shuffle_hash"),
            join_key,
            how,
        )
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(math.ceil(scan_df.rdd.getNumPartitions() / n_cores), 1)
    return scan_df.repartition(n_partitions, join_key).join(
        lookup_df.repartition(n_partitions, join_key).hint("merge"), join_key, how
    )


def _get_bucket_count(scan_df: DataFrame) -> int:
    partitioning = scan_df._jdf.queryExecution().sparkPlan().outputPartitioning()
    return (
        partitioning.numPartitions()
        if partitioning.getClass().getSimpleName() == "HashPartitioning"
        else 0
    )
