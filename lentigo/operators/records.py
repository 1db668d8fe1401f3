"""Deduplicate logs that contain repeated and corrected records, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, row_number

from lentigo.functions.ieee import is_finite

EPOCH_KEY = ("pattern", "fold", "epoch", "phase")
MODEL_KEY = ("pattern", "family", "fold", "set_no")


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``version_cols`` per key. Each task shuffles only one row per key."""
    newest_first = Window.partitionBy(*key_cols).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where("_age = 1")
        .drop("_age")
    )


def get_latest_logits(log: DataFrame) -> DataFrame:
    """Return the latest record with two finite logits per lesion, image model, epoch and phase."""
    valid_df = log.where(f"{is_finite('logit_0')} AND {is_finite('logit_1')}")
    return _deduplicate_log(
        valid_df, ["image_id", *EPOCH_KEY], ["target", "logit_0", "logit_1"]
    )


def with_margin(logits_df: DataFrame) -> DataFrame:
    """Add ``margin``, the malignant logit minus the benign one, in double precision."""
    return logits_df.withColumn(
        "margin", expr("CAST(logit_1 AS DOUBLE) - CAST(logit_0 AS DOUBLE)")
    )


def current_scores(log: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return the latest record with a score in [0, 1] per lesion and tree model, with the score cast to double.

    The log is partitioned by lesion only, so downstream blends and joins by lesion need no further shuffle.
    Each task holds all keys of its partition, so scale ``n_partitions`` with the size of the log.
    """
    valid_df = log.where("score BETWEEN 0 AND 1").withColumn(
        "score", col("score").cast("double")
    )
    partitioned_df = (
        valid_df.repartition(n_partitions, "image_id")
        if n_partitions
        else valid_df.repartition("image_id")
    )
    return _deduplicate_log(
        partitioned_df, ["image_id", *MODEL_KEY], ["score", "logged_at"]
    )


def _deduplicate_log(
    log: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Keep the values of the highest ``record_id`` per key.

    Rows with the same record ID are duplicates, so fixed-width columns can be aggregated independently without a sort.
    """
    latest_values = (max_by(name, "record_id").alias(name) for name in value_cols)
    return log.groupBy(*key_cols).agg(
        F.max("record_id").alias("record_id"), *latest_values
    )
