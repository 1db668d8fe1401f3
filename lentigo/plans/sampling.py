"""Patient-grouped cross-validation folds, and the sampling jobs that run within each fold.

Per-fold sizes are aggregated from the patient table rather than from the lesions. The aggregates have
at most twenty rows and are broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, explode, expr, lit

from lentigo.features import (
    CLINIC_PREFIX,
    active_indicator_names,
    fit_vocabulary,
    add_combined_site,
)
from lentigo.operators import sampling
from lentigo.operators.folds import (
    join_group_columns,
    count_classes,
    assign_round_robin_folds,
    fold_sizes,
    assign_stratified_folds,
    training_folds,
    with_round_robin_folds,
)
from lentigo.operators.frames import ensure_parallelism
from lentigo.operators.group_stats import with_group_features
from lentigo.operators.skew import HotGroups
from lentigo.operators.vectors import Vectors
from lentigo.schema import (
    CLINIC,
    N_EPOCHS,
    N_FOLDS,
    N_SETS,
    NEGATIVE_CAP,
    SEED,
    SPLIT_SEEDS,
)
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_labels, read_table
from lentigo.workspace import materialize


def stratified_group_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each training lesion to a fold. Writes ``patient_folds`` and reports ``fold_sizes``."""
    output = OutputFolder.for_job(spark, output_dir, "stratified_group_folds")
    lesions = read_labels(spark, data_dir)
    patients = output.store(
        "patient_folds", assign_stratified_folds(count_classes(lesions), [seed])
    )
    output.report("fold_sizes", fold_sizes(patients))
    return join_group_columns(lesions, patients).select(*lesions.columns, "fold")


def repeated_folds(
    spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = SPLIT_SEEDS
) -> DataFrame:
    """Assign each patient to a fold once per seed. The splits are numbered from 1."""
    return assign_stratified_folds(
        count_classes(read_labels(spark, data_dir)), seeds
    ).select(
        array_position(lit(list(seeds)), col("split_seed"))
        .cast("int")
        .alias("split_no"),
        "patient_id",
        col("n_rows").alias("n_lesions"),
        "n_positives",
        "fold",
    )


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lesion and fold, with its role (train or valid) and its class count in that role."""

    def explode_folds(df: DataFrame) -> DataFrame:
        exploded = df.withColumnRenamed("fold", "own").withColumn(
            "fold", explode(lit(list(range(N_FOLDS))))
        )
        return exploded.withColumn("role", expr("IF(fold = own, 'valid', 'train')"))

    lesions, patients = _assign_folds(spark, data_dir)
    counts = fold_sizes(patients).selectExpr(
        "fold", "posexplode(array(n_negatives, n_positives)) AS (target, n)"
    )
    join_keys = ["fold", "role", "target"]
    class_sizes = (
        explode_folds(counts).groupBy(join_keys).agg(F.sum("n").alias("n_class"))
    )
    splits = explode_folds(lesions).join(broadcast(class_sizes), join_keys)
    return splits.select("fold", "image_id", "patient_id", "target", "role", "n_class")


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return all training lesions with a reproducible random ``position``."""
    return sampling.shuffle(read_labels(spark, data_dir), seed)


def cap_per_group(
    spark: SparkSession, data_dir: str, seed: int = SEED, cap: int = NEGATIVE_CAP
) -> DataFrame:
    """Sample at most ``cap`` negatives per patient, so that patients with many lesions do not dominate."""
    lesions = read_labels(spark, data_dir)
    with_counts = join_group_columns(lesions, materialize(count_classes(lesions)))
    return sampling.downsample_negatives(with_counts, seed, cap).select(
        "patient_id", "slot", "image_id", "n_negatives"
    )


def epoch_samples(
    spark: SparkSession, data_dir: str, n_epochs: int = N_EPOCHS
) -> DataFrame:
    """Build each fold's training epochs, each a new capped sample of negatives plus all positives, shuffled."""
    lesions = with_round_robin_folds(read_labels(spark, data_dir)).drop(
        "n_rows", "n_positives"
    )
    plan = sampling.plan_epochs(ensure_parallelism(materialize(lesions)), n_epochs)
    return plan.select(
        "fold",
        "epoch",
        "patient_id",
        "target",
        "slot",
        "image_id",
        "position",
        "epoch_size",
    )


def validation_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return each lesion with its validation fold, flagging the fixed, capped sample used to compare epochs."""
    lesions, patients = _assign_folds(spark, data_dir)
    fold_sample_sizes = patients.groupBy("fold").agg(
        F.sum(sampling.sample_size()).alias("fold_sample_size")
    )
    flagged = sampling.with_sample_flag(lesions, seed).join(
        broadcast(fold_sample_sizes), "fold"
    )
    patient_size = sampling.sample_size().alias("patient_sample_size")
    return flagged.select(
        "image_id",
        "patient_id",
        "target",
        "fold",
        "in_sample",
        patient_size,
        "fold_sample_size",
    )


def negative_shards(
    spark: SparkSession, data_dir: str, n_sets: int = N_SETS, seed: int = SEED
) -> DataFrame:
    """Split each fold's training negatives into disjoint random shards for the tree models."""
    lesions, patients = _assign_folds(spark, data_dir)
    training_sizes = fold_sizes(patients).withColumn("fold", explode(training_folds()))
    negative_counts = training_sizes.groupBy("fold").agg(
        F.sum("n_negatives").alias("n_negatives")
    )
    shards = sampling.shard_negatives(lesions, n_sets, seed).select(
        "fold", "image_id", "patient_id", "set_no"
    )
    return shards.join(broadcast(negative_counts), "fold")


def epoch_negative_shards(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Run ``negative_shards`` with one shard per epoch, so that an image model sees every negative once."""
    return negative_shards(spark, data_dir, N_EPOCHS, seed)


def balanced_sets(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Build each fold's undersampled training sets, each with a tenth of the negatives plus all positives."""
    training_sets = sampling.balance_sets(
        with_round_robin_folds(read_labels(spark, data_dir)), seed=seed
    )
    return training_sets.select(
        "fold", "image_id", "copy_no", "set_no", "patient_id", "target"
    )


def masked_copy_union(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build ``balanced_sets`` with an extra copy of each row in which only the clinic indicators are zeroed."""
    train = read_table(spark, data_dir, "train_metadata")
    vocabulary, patients = run_concurrently(
        spark,
        lambda: fit_vocabulary(train),
        lambda: assign_round_robin_folds(count_classes(train)),
    )
    hot_groups = HotGroups.of_sizes(patients, "n_rows")
    lesions = hot_groups.join(add_combined_site(train), patients)
    encoded = vocabulary.encode(
        with_group_features(
            lesions, (), {"patient_attr": CLINIC}, hot_groups, measured_on=train
        )
    )
    vectors = Vectors.assemble(
        encoded,
        vocabulary.inputs,
        ["image_id", "target", "fold", "count_per_patient_attr"],
    )
    augmented = vectors.with_masked_copies(CLINIC_PREFIX).rows
    with_indicators = augmented.withColumn(
        "indicators", active_indicator_names(vocabulary, "values")
    )
    return sampling.balance_sets(with_indicators, seed=seed).select(
        "fold",
        "image_id",
        "copy_no",
        "masked",
        "set_no",
        "target",
        "indicators",
        "count_per_patient_attr",
    )


def _assign_folds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the lesions and the patients, both with round-robin folds and per-patient class counts."""
    lesions = read_labels(spark, data_dir)
    patients = assign_round_robin_folds(count_classes(lesions))
    return join_group_columns(lesions, patients), patients
