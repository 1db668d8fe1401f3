"""Jobs that evaluate a logged image model training run and export its out-of-fold scores for stacking."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    min_by,
    stddev_samp,
    when,
)

from lentigo.functions.scores import logistic
from lentigo.operators.frames import union_all
from lentigo.operators.metrics import (
    TIE_TOLERANCE,
    select_best_and_last_epoch,
    loss_and_auc,
    partial_auc,
)
from lentigo.operators.records import EPOCH_KEY, get_latest_logits, with_margin
from lentigo.schema import BEST_IMAGE_SCORE, IMAGE_SCORE, PATTERNS, validate_pattern
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_labels, read_table
from lentigo.workspace import materialize

_MODEL_KEY = ["pattern", "fold"]


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and partial AUC for each logged image model, epoch and phase."""
    return loss_and_auc(_read_margins(spark, data_dir), EPOCH_KEY)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image model's best validation epoch and its last epoch, which is the one deployed."""
    return _select_epochs(_read_margins(spark, data_dir).where("phase = 'valid'"))


def epoch_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validation metrics across folds per pattern and epoch, flagging the stopping epoch as ``chosen``.

    Only epochs with the maximum fold count are eligible, so a model that stopped early cannot bias the selection.
    """
    metrics_df = loss_and_auc(
        _read_margins(spark, data_dir).where("phase = 'valid'"), [*_MODEL_KEY, "epoch"]
    )
    epoch_stats_df = (
        metrics_df.where("pauc IS NOT NULL")
        .groupBy("pattern", "epoch")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("pauc").alias("mean_pauc"),
            F.min("pauc").alias("min_pauc"),
            stddev_samp("pauc").alias("std_pauc"),
            avg("loss").alias("mean_loss"),
        )
    )
    pattern_window = Window.partitionBy("pattern")
    eligible_pauc = when(
        col("n_folds") == F.max("n_folds").over(pattern_window), col("mean_pauc")
    )
    tied_for_best = when(
        col("competing") >= F.max("competing").over(pattern_window) - TIE_TOLERANCE,
        col("epoch"),
    )
    return (
        epoch_stats_df.withColumn("competing", eligible_pauc)
        .withColumn("tied_for_best", tied_for_best)
        .select(
            *epoch_stats_df.columns,
            (col("epoch") == F.min("tied_for_best").over(pattern_window)).alias(
                "chosen"
            ),
        )
    )


def oof_score_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pattern's out-of-fold scores at the last and best epochs to CSV and return the reloaded data."""
    output = OutputFolder.for_job(spark, output_dir, "oof_score_sink")
    scores_df = materialize(_get_oof_scores(_read_margins(spark, data_dir)))

    def write_and_reload(pattern: int) -> DataFrame:
        output.write_csv(
            f"pattern_{pattern}", scores_df.where(col("pattern") == pattern)
        )
        return output.read_csv(f"pattern_{pattern}", scores_df.schema)

    return union_all(
        run_concurrently(
            spark, *(partial(write_and_reload, pattern) for pattern in PATTERNS)
        )
    )


def stack_oof_scores(spark: SparkSession, data_dir: str, pattern: int = 1) -> DataFrame:
    """Join each training lesion to the out-of-fold image scores from its lowest fold; unscored lesions get nulls."""
    scores_df = _get_oof_scores(
        _read_margins(spark, data_dir).where(
            col("pattern") == validate_pattern(pattern)
        )
    )
    lowest_fold_df = scores_df.groupBy("image_id").agg(
        F.min("fold").alias("score_fold"),
        *(min_by(name, "fold").alias(name) for name in (IMAGE_SCORE, BEST_IMAGE_SCORE)),
    )
    return read_labels(spark, data_dir).join(lowest_fold_df, "image_id", "left")


def _read_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_margin(get_latest_logits(read_table(spark, data_dir, "epoch_logits")))


def _select_epochs(validation_df: DataFrame) -> DataFrame:
    return select_best_and_last_epoch(
        partial_auc(validation_df, [*_MODEL_KEY, "epoch"], "margin"), _MODEL_KEY
    )


def _get_oof_scores(margins: DataFrame) -> DataFrame:
    """Return the validation probabilities at the last and best epochs for each model and lesion."""
    validation_df = materialize(
        margins.where("phase = 'valid'").select(
            *_MODEL_KEY, "epoch", "image_id", "target", "margin"
        )
    )
    model_epochs_df = broadcast(_select_epochs(validation_df))
    probability = logistic(col("margin"))
    return (
        validation_df.join(model_epochs_df, _MODEL_KEY)
        .where("epoch IN (last_epoch, best_epoch)")
        .groupBy(*_MODEL_KEY, "image_id")
        .agg(
            F.max(when(expr("epoch = last_epoch"), probability)).alias(IMAGE_SCORE),
            F.max(when(expr("epoch = best_epoch"), probability)).alias(
                BEST_IMAGE_SCORE
            ),
        )
    )
