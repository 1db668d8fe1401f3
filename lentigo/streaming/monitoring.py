"""Streaming jobs over model outputs: live training metrics and blended scores per lesion.

Corrections and duplicates can arrive at any time, so results cannot be finalized with a watermark.
Only the results affected by a micro-batch are recomputed, using the same operators as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, struct
from pyspark.sql.types import StructType

from lentigo.functions.scores import mean_of
from lentigo.operators.blending import MEMBERS, count_models, compute_member_means
from lentigo.operators.metrics import loss_and_auc
from lentigo.operators.records import (
    EPOCH_KEY,
    MODEL_KEY,
    get_latest_logits,
    current_scores,
    with_margin,
)
from lentigo.sources.batch_table import AppendTable, UpsertTable
from lentigo.sources.outputs import OutputFolder
from lentigo.streaming.runner import run_foreach_batch, read_stream
from lentigo.workspace import materialize

_METRIC_SCHEMA = "pattern int, fold int, epoch int, phase string, n_rows long, n_positives long, loss double, pauc double"


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the loss and partial AUC per image model, epoch and phase into ``metrics``."""
    out = OutputFolder.for_job(spark, output_dir, "stream_epoch_metrics")
    records = read_stream(spark, data_dir, "epoch_logits", files_per_batch)
    record_log = AppendTable(
        out.subfolder("records"), get_latest_logits(records).schema
    )
    metrics_table = UpsertTable(
        out.subfolder("metrics"), StructType.fromDDL(_METRIC_SCHEMA), EPOCH_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table.upsert(
            loss_and_auc(
                with_margin(
                    _log_batch_and_read_affected_epochs(record_log, batch_df, batch_id)
                ),
                EPOCH_KEY,
            ),
            batch_id,
        )

    run_foreach_batch(records, process_batch, out)
    return metrics_table.read()


def stream_score_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each lesion's mean over the six ensemble members into ``scores``; null while any is missing.

    The keyed state holds each lesion's distinct records, one per model and restart. A micro-batch reads
    and writes state only for its own lesions.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_score_blend")
    records = read_stream(spark, data_dir, "model_scores", files_per_batch)
    record_struct = struct(*MODEL_KEY, "record_id", "score", "logged_at")
    records_by_lesion = records.groupBy("image_id").agg(
        collect_set(record_struct).alias("records")
    )
    scores_table = UpsertTable(
        out.subfolder("scores"),
        _blend_scores(current_scores(records)).schema,
        ["image_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.upsert(
            _blend_scores(
                current_scores(
                    materialize(batch_df).select("image_id", inline("records"))
                )
            ),
            batch_id,
        )

    run_foreach_batch(records_by_lesion, process_batch, out)
    return scores_table.read()


def _log_batch_and_read_affected_epochs(
    record_log: AppendTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a micro-batch to the log and return the latest records, across all batches, of the affected epochs."""
    record_log.append(get_latest_logits(batch_df), batch_id)
    new_records = record_log.read_batches([batch_id])
    if batch_id == 0:
        return new_records
    affected_keys = materialize(new_records.select(*EPOCH_KEY).distinct())
    previous_records = record_log.read_batches(range(batch_id))
    # Filter on the min/max of the affected keys so the scan can skip whole files, such as those of other epochs.
    key_ranges = affected_keys.agg(
        *(array(F.min(name), F.max(name)) for name in EPOCH_KEY)
    ).first()
    for name, bounds in zip(EPOCH_KEY, key_ranges, strict=True):
        previous_records = previous_records.where(col(name).between(*bounds))
    return get_latest_logits(
        new_records.unionByName(
            previous_records.join(affected_keys, list(EPOCH_KEY), "left_semi")
        )
    )


def _blend_scores(scores: DataFrame) -> DataFrame:
    means = compute_member_means(
        scores, ["image_id"], count_models(), F.max("logged_at").alias("last_logged_at")
    )
    return means.select(
        "image_id", "n_models", mean_of(MEMBERS).alias("target"), "last_logged_at"
    )
