"""Parquet tables bucketed by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from a catalog. Here the bucket spec is stored in the name of an empty marker file
in the table directory, and a catalog entry exists only while the table is being written or opened. Other readers
see plain Parquet.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lentigo.functions.sql import quoted
from lentigo.workspace import list_names_with_prefix, qualify_path, touch

# Spark's default limit.
MAX_BUCKETS = 100_000

_MARKER_PREFIX = "_BUCKETS-"
_MARKER_PATTERN = re.compile(_MARKER_PREFIX + r"([0-9]+)-(\w+)")


def estimate_bucket_count(
    spark: SparkSession, table_size: int, size_per_bucket: int
) -> int:
    """Estimate the bucket count for a table, with at least one per core because a join runs one task per bucket."""
    return min(
        max(
            math.ceil(table_size / size_per_bucket),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_BUCKETS,
    )


def write_bucketed(
    df: DataFrame, location: str, key: str, n_buckets: int, overwrite: bool = True
) -> None:
    """Write a bucketed table. ``df`` must derive from ``repartition(n_buckets, key)`` to get one file per bucket.

    Repartitioning is left to the caller so that it can shuffle narrow rows first and add large columns afterwards.
    """
    spark = df.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.write.bucketBy(n_buckets, key)
            .sortBy(key)
            .option("path", qualify_path(spark, location))
        )
        writer.saveAsTable(table_name, "parquet", "overwrite" if overwrite else "error")
    touch(spark, f"{location}/{_MARKER_PREFIX}{n_buckets}-{key}")


def read_bucketed(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, restoring its bucketing metadata if it was written by ``write_bucketed``."""
    df = spark.read.parquet(location)
    markers = [
        match
        for match in map(
            _MARKER_PATTERN.fullmatch,
            list_names_with_prefix(spark, location, _MARKER_PREFIX),
        )
        if match
    ]
    if not markers:
        return df
    n_buckets, key = markers[0].groups()
    table_ddl = f"({df.schema.toDDL()}) USING parquet CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :location",
            {"location": qualify_path(spark, location)},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files and DataFrames stay valid."""
    table_name = f"lentigo_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
