"""Jobs for derived features, per-patient statistics and the final feature tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    row_number,
    stddev_samp,
    try_divide,
)

from lentigo.features import (
    NUMERIC_FEATURES,
    FeatureTable,
    active_indicator_names,
    fit_vocabulary,
    no_vocabulary,
    save_vocabulary,
    add_combined_site,
)
from lentigo.functions import formulas, ieee, sql
from lentigo.operators.encoding import Vocabulary
from lentigo.operators.frames import create_local_df
from lentigo.operators.group_stats import (
    Scopes,
    count_names,
    with_group_features,
    zscore_names,
)
from lentigo.operators.skew import HotGroups
from lentigo.operators.vectors import Vectors
from lentigo.schema import (
    ALL_SCOPES,
    COMBINED_SITE,
    MEASUREMENTS,
    PATIENT_SCOPE,
    PATTERNS,
    SUBGROUP_SCOPES,
)
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import run_for_both_datasets, read_lesions, read_table


def derive_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, border and symmetry features for each training lesion."""
    return _apply_formulas(
        read_lesions(spark, data_dir, "train"), formulas.SHAPE_FORMULAS
    )


def derive_color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hue, lightness and contrast features for each training lesion relative to the surrounding skin."""
    return _apply_formulas(
        read_lesions(spark, data_dir, "train"), formulas.COLOR_FORMULAS
    )


def derive_texture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute color variation features and their interactions with shape for each training lesion."""
    return _apply_formulas(
        read_lesions(spark, data_dir, "train"), formulas.TEXTURE_FORMULAS
    )


def derive_age_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features based on patient age and body position for each training lesion."""
    return _apply_formulas(
        read_lesions(spark, data_dir, "train"), formulas.AGE_POSITION_FORMULAS
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined anatomical site and all derived features for each training lesion, in model input order."""
    return _apply_formulas(
        add_combined_site(read_lesions(spark, data_dir, "train")),
        formulas.FORMULAS,
        COMBINED_SITE,
    )


def group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-patient z-scores of each training lesion's measurements."""
    zscores_df = _compute_group_features(spark, data_dir, MEASUREMENTS, PATIENT_SCOPE)
    return sql.select_columns(
        zscores_df,
        ["image_id", "patient_id", *zscore_names(MEASUREMENTS, PATIENT_SCOPE)],
    )


def subgroup_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores within each patient's training lesions by lighting, location, simple location or clinic."""
    zscores_df = _compute_group_features(spark, data_dir, MEASUREMENTS, SUBGROUP_SCOPES)
    return sql.select_columns(
        zscores_df,
        ["image_id", "patient_id", *zscore_names(MEASUREMENTS, SUBGROUP_SCOPES)],
    )


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training lesion, count its patient's lesions overall and within each of its four subgroups."""
    counts_df = _compute_group_features(spark, data_dir, (), ALL_SCOPES)
    return sql.select_columns(
        counts_df, ["image_id", "patient_id", *count_names(ALL_SCOPES)]
    )


def unusual_lesions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each patient's ``top`` lesions by outlier score (``oddness``, the mean absolute z-score).

    Each task shuffles only its local top rows per patient, so a patient with many lesions is never
    loaded into a single partition.
    """
    zscore_cols = zscore_names(MEASUREMENTS, PATIENT_SCOPE)
    scored_df = _compute_group_features(
        spark, data_dir, MEASUREMENTS, PATIENT_SCOPE
    ).selectExpr(
        "patient_id",
        "image_id",
        "target",
        " + ".join(f"coalesce(abs({name}), 0)" for name in zscore_cols) + " AS total",
        " + ".join(f"IF({name} IS NULL, 0, 1)" for name in zscore_cols) + " AS n_used",
        "count_per_patient AS n_lesions",
    )
    rank_window = Window.partitionBy("patient_id").orderBy(
        F.round("oddness", 6).desc_nulls_last(), "image_id"
    )
    return (
        scored_df.withColumn("oddness", try_divide("total", "n_used"))
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") <= top) & (col("n_used") > 0))
        .select(
            "patient_id",
            "place",
            "image_id",
            "target",
            "oddness",
            "n_used",
            "n_lesions",
        )
    )


def read_features(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    vocabulary: Callable[[], Vocabulary] | None = None,
) -> FeatureTable:
    """Build the feature table for the ``train`` or ``test`` lesions, using the training vocabulary by default."""
    build_table = (
        FeatureTable.for_training if dataset == "train" else FeatureTable.for_scoring
    )
    vocabulary = vocabulary or (
        lambda: fit_vocabulary(read_table(spark, data_dir, "train_metadata"))
    )
    return build_table(read_lesions(spark, data_dir, dataset), vocabulary)


def feature_generation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``train`` and ``test`` feature tables, with identical columns, and the ``vocabulary``.

    The test label is 0. In the returned rows, ``indicators`` lists the indicator columns that are 1.
    ``column_counts`` reports how many columns were added to the training table.
    """
    output = OutputFolder.for_job(spark, output_dir, "feature_generation")
    raw_df = read_table(spark, data_dir, "train_metadata")
    vocabulary = fit_vocabulary(raw_df)
    passthrough_cols = ["image_id", "patient_id", "target", *NUMERIC_FEATURES]

    def write_metadata() -> None:
        save_vocabulary(vocabulary, output)
        n_before = len(raw_df.columns)
        n_after = len(passthrough_cols) + len(vocabulary.inputs)
        counts_df = create_local_df(
            spark,
            [(n_before, n_after, n_after - n_before)],
            "n_before int, n_after int, n_added int",
        )
        output.report("column_counts", counts_df)

    def write_features(dataset: str) -> DataFrame:
        feature_table = read_features(spark, data_dir, dataset, lambda: vocabulary)
        label_expr = "target" if dataset == "train" else "0 AS target"
        feature_cols = map(sql.quoted, feature_table.inputs().values())
        features_df = feature_table.columns().selectExpr(
            "image_id", "patient_id", label_expr, *feature_cols
        )
        stored_df = output.store(dataset, features_df, dictionary=False)
        assembled_df = Vectors.assemble(
            stored_df, feature_table.vocabulary.inputs, passthrough_cols
        ).rows
        return assembled_df.withColumn(
            "indicators", active_indicator_names(feature_table.vocabulary, "values")
        ).drop("values")

    return run_concurrently(
        spark, lambda: run_for_both_datasets(spark, write_features), write_metadata
    )[0]


def feature_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature in train and test: null and infinity counts, range, mean and standard deviation."""

    def profile_dataset(dataset: str) -> DataFrame:
        features_df = read_features(spark, data_dir, dataset, no_vocabulary).columns()
        exploded_df = features_df.selectExpr(
            f"posexplode({sql.double_array(NUMERIC_FEATURES)}) AS (position, value)"
        )
        summary_df = (
            exploded_df.withColumn("finite", expr(ieee.finite_or_null("value")))
            .groupBy("position")
            .agg(
                expr("count_if(value IS NULL) AS n_null"),
                expr(f"count_if({ieee.is_infinite('value')}) AS n_infinite"),
                count("finite").alias("n_finite"),
                F.min("finite").alias("min_value"),
                F.max("finite").alias("max_value"),
                avg("finite").alias("mean_value"),
                stddev_samp("finite").alias("std_value"),
            )
        )
        names_expr = sql.array(f"'{name}'" for name in NUMERIC_FEATURES)
        return summary_df.selectExpr(f"{names_expr}[position] AS feature", "*").drop(
            "position"
        )

    return run_for_both_datasets(spark, profile_dataset)


def select_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: tuple[int, ...] = PATTERNS,
) -> DataFrame:
    """Return the ordered feature vector for each test lesion and pattern, and write the names to ``feature_names``."""
    feature_table = read_features(spark, data_dir, "test")
    inputs = {pattern: feature_table.inputs(pattern) for pattern in patterns}
    name_rows = [
        (pattern, position, name)
        for pattern in patterns
        for position, name in enumerate(inputs[pattern])
    ]
    output = OutputFolder.for_job(spark, output_dir, "select_features")
    output.write_rows(
        "feature_names", name_rows, "pattern int, position int, feature string"
    )

    vectors_expr = sql.array(
        f"({pattern}, {sql.double_array(inputs[pattern].values())})"
        for pattern in patterns
    )
    return (
        feature_table.columns()
        .selectExpr("image_id", f"inline({vectors_expr}) AS (pattern, features)")
        .selectExpr(
            "image_id",
            "pattern",
            "size(features) AS n_features",
            "size(filter(features, value -> value IS NULL)) AS n_missing",
            "features",
        )
    )


def _apply_formulas(
    lesions: DataFrame, features: dict[str, str], *keep: str
) -> DataFrame:
    """Evaluate the formulas on raw values without imputation, so NaN and infinity stay visible in the output."""
    return lesions.selectExpr(
        "image_id",
        *keep,
        *(f"{formula} AS {name}" for name, formula in features.items()),
    )


def _compute_group_features(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...], scopes: Scopes
) -> DataFrame:
    lesions_df = read_lesions(spark, data_dir, "train")
    return with_group_features(
        lesions_df, columns, scopes, HotGroups.of_rows(lesions_df)
    )
