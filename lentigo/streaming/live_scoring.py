"""Streaming inference on images and lesions with the deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lentigo.features import FeatureTable, Repairs, add_derived_features
from lentigo.functions.ieee import is_infinite
from lentigo.models.catalog import read_deployed_image_models
from lentigo.models.image_scoring import score_images
from lentigo.models.two_stage import TwoStageModel, load_image_ensembles
from lentigo.operators.cleaning import fill_cells, is_nan
from lentigo.operators.frames import create_local_df
from lentigo.operators.skew import HotGroups
from lentigo.session import run_concurrently
from lentigo.sources.batch_table import AppendTable, UpsertTable
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_images
from lentigo.sources.tiered_runs import GroupLog
from lentigo.streaming.medians import IncrementalImputer
from lentigo.streaming.runner import run_foreach_batch, read_stream, run_available_now
from lentigo.workspace import materialize

_IMPUTATION_SCHEMA = "nan map<string, double>, infinity map<string, double>"
_SCORE_SCHEMA = (
    "image_id string, patient_id string, count_per_patient long, target double"
)


def stream_image_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming test image's mean probability per pattern to ``scores``. The query is stateless."""
    out = OutputFolder.for_job(spark, output_dir, "stream_image_scoring")
    images = read_stream(spark, data_dir, "test_images", files_per_batch).select(
        "image_id", "content"
    )
    scores = score_images(
        images, load_image_ensembles(read_deployed_image_models(spark, data_dir))
    )
    run_available_now(
        scores.writeStream.format("parquet").option("path", out.location("scores")), out
    )
    return out.read("scores", scores.schema)


def stream_two_stage_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally update ``scores`` to match ``two_stage_predict`` on all test lesions received so far.

    A micro-batch changes the z-scores and counts of its patients, and may change the medians used to impute
    NaN and infinity. Only potentially affected scores are recomputed (see ``_find_changed_ids``). The medians
    are exact and come from an index, and reads of earlier lesions are pruned to the data around the affected
    patients. The images are static and are scored once.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_two_stage_predict")
    model = TwoStageModel.load(spark, data_dir, model_dir or data_dir)
    if not out.has("image_scores"):
        out.write(
            "image_scores", model.first_stage(read_images(spark, data_dir, "test"))
        )
    image_scores = out.read("image_scores")
    lesion_stream = read_stream(spark, data_dir, "test_metadata", files_per_batch)
    lesion_log = GroupLog(out.subfolder("lesions"), lesion_stream.schema)
    scores_table = UpsertTable(
        out.subfolder("scores"), StructType.fromDDL(_SCORE_SCHEMA), ["image_id"]
    )
    imputation_table = AppendTable(
        out.subfolder("repairs"), StructType.fromDDL(_IMPUTATION_SCHEMA)
    )
    imputer = IncrementalImputer(out.subfolder("medians"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fill_values, _ = run_concurrently(
            spark,
            lambda: imputer.update(batch_df, batch_id),
            lambda: lesion_log.add(batch_df, batch_id),
        )
        imputation_table.append(
            create_local_df(
                spark,
                [(fill_values.nan, fill_values.infinity)],
                imputation_table.schema,
            ),
            batch_id,
        )
        previous_fill_values = (
            Repairs(
                *imputation_table.read_batches([batch_id - 1]).drop("batch_no").first()
            )
            if batch_id
            else fill_values
        )
        changed_patients, changed_lesions = _find_changed_ids(
            batch_df, imputer.irregular(batch_id), fill_values, previous_fill_values
        )
        lesions = lesion_log.around(
            changed_patients.union(changed_lesions.select("patient_id")), batch_id
        )
        hot_groups = HotGroups.of_rows(lesions)
        stale_ids = materialize(
            hot_groups.join(lesions.select(changed_lesions.columns), changed_patients)
            .unionByName(changed_lesions)
            .distinct()
        )
        patient_lesions = hot_groups.join(
            lesions, stale_ids.select("patient_id").distinct()
        )
        features = FeatureTable(
            patient_lesions, model.vocabulary, fill_values, hot_groups
        )
        rescore_df = stale_ids.select("image_id", lit(True).alias("is_stale")).join(
            image_scores, "image_id", "left"
        )
        scores_table.upsert(
            model.second_stage(
                features, rescore_df, ["patient_id", "count_per_patient"], "is_stale"
            ),
            batch_id,
        )

    run_foreach_batch(lesion_stream, process_batch, out)
    return scores_table.read()


def _find_changed_ids(
    batch_df: DataFrame,
    non_finite_df: DataFrame,
    fill_values: Repairs,
    previous_fill_values: Repairs,
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of the patients and of the individual lesions whose features changed in a micro-batch.

    A new lesion or a new NaN fill value changes the patient's statistics, which affects all of that
    patient's lesions. A new infinity fill value affects only the lesions that contain the infinity.
    """
    changed_nan_columns, changed_inf_columns = fill_values.moved_since(
        previous_fill_values
    )
    reimputed_df = non_finite_df.where(
        " OR ".join(map(is_nan, changed_nan_columns)) or "false"
    )
    changed_patients = (
        batch_df.select("patient_id")
        .union(reimputed_df.select("patient_id"))
        .distinct()
    )
    derived_df = (
        add_derived_features(fill_cells(non_finite_df, is_nan, fill_values.nan))
        if changed_inf_columns
        else non_finite_df
    )
    changed_lesions = derived_df.where(
        " OR ".join(map(is_infinite, changed_inf_columns)) or "false"
    )
    return changed_patients, changed_lesions.select("image_id", "patient_id")
