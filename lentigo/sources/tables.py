"""Readers for the input tables: Parquet files or folders named ``<table>.parquet`` in one data directory."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from lentigo.operators.cleaning import parse_number
from lentigo.operators.frames import union_all
from lentigo.operators.records import current_scores
from lentigo.schema import NUMERIC_COLUMNS
from lentigo.session import apply_job_defaults, run_concurrently, partitions_for
from lentigo.sources.buckets import read_bucketed

DATASETS = ("train", "test")

# Approximate per-row memory cost of an aggregation relative to a shuffle sort.
_GROUPING_COST_FACTOR = 3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without any transformation."""
    apply_job_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_in_splits(
    spark: SparkSession, data_dir: str, name: str, n_splits: int | None
) -> DataFrame:
    """Like ``read_table``, but limit each task to ``1 / n_splits`` of the table, as far as its row groups allow.

    A map task for a shuffle with many partitions sorts every row it reads, and a default-sized split of a highly
    compressed table holds tens of millions of rows. Split size is a session-level config, so the table is read in
    a separate session to avoid affecting the caller's other scans.
    """
    df = read_table(spark, data_dir, name)
    if not n_splits:
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Configs that cannot be set on a session are application-level, so both sessions already share them.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.minPartitionNum", n_splits)
    scan_session.conf.set("spark.sql.files.openCostInBytes", 1)
    # A union uses the session of its left operand, so the result belongs to the caller's session.
    return df.limit(0).union(
        scan_session.read.schema(df.schema).parquet(table_path(data_dir, name))
    )


def choose_partitions_after_scan(
    scan_df: DataFrame, n_partitions: int | None
) -> int | None:
    """Return ``n_partitions`` for aggregating a scan, or fewer if that reduces the largest task's memory use.

    Row groups cannot be split, and a typical 128 MB one holds tens of millions of narrow rows. Its task sorts them
    all if the partition count exceeds the bypass merge threshold, but otherwise streams them without buffering.
    """
    bypass_threshold = int(
        scan_df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if not n_partitions or n_partitions <= bypass_threshold:
        return n_partitions
    task_counts_df = (
        scan_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    n_rows, max_task_rows = task_counts_df.agg(F.sum("count"), F.max("count")).first()
    return (
        bypass_threshold
        if n_rows and max_task_rows * bypass_threshold > _GROUPING_COST_FACTOR * n_rows
        else n_partitions
    )


def read_lesions(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the ``train`` or ``test`` lesion metadata, with every numeric column parsed as a double."""
    lesions_df = read_table(spark, data_dir, f"{dataset}_metadata")
    non_double_cols = [
        name
        for name, dtype in lesions_df.dtypes
        if name in NUMERIC_COLUMNS and dtype != "double"
    ]
    return lesions_df.withColumns(
        {name: parse_number(lesions_df, name) for name in non_double_cols}
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image ID, patient ID and label of every training lesion."""
    return read_table(spark, data_dir, "train_metadata").select(
        "image_id", "patient_id", "target"
    )


def read_images(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the ID and encoded ``content`` of the ``train`` or ``test`` images, preserving any bucketing."""
    apply_job_defaults(spark)
    return read_bucketed(spark, table_path(data_dir, f"{dataset}_images")).select(
        "image_id", "content"
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current score for each lesion and logged tree model."""
    n_partitions = estimate_score_partitions(spark, data_dir)
    score_log_df = read_in_splits(spark, data_dir, "model_scores", n_partitions)
    return current_scores(
        score_log_df, choose_partitions_after_scan(score_log_df, n_partitions)
    )


def estimate_score_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Estimate the score log's partition count from its row count. It compresses too well to estimate from file size."""
    return partitions_for(spark, read_table(spark, data_dir, "model_scores").count())


def run_for_both_datasets(
    spark: SparkSession, job: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``job`` concurrently for train and test, and union the results with a ``dataset`` column."""

    def make_dataset_job(dataset: str) -> Callable[[], DataFrame]:
        return lambda: job(dataset).select(lit(dataset).alias("dataset"), "*")

    return union_all(run_concurrently(spark, *map(make_dataset_job, DATASETS)))
