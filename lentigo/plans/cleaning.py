"""Jobs that clean numeric columns and align the test table with the training schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import signum

from lentigo.features import (
    NUMERIC_FEATURES,
    ROW_FEATURES,
    FeatureTable,
    Repairs,
    no_vocabulary,
    add_derived_features,
)
from lentigo.functions import ieee, sql
from lentigo.operators.alignment import align_columns, align_types, clean_column_names
from lentigo.operators.cleaning import (
    fill_cells,
    compute_finite_medians,
    is_nan,
    is_unusable,
    compute_nan_medians,
    nan_to_null,
    parse_number,
    parse_status,
)
from lentigo.operators.frames import assert_no_violations, create_local_df
from lentigo.operators.quantiles import approx_medians, profile_columns
from lentigo.schema import AGE, NUMERIC_COLUMNS
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import run_for_both_datasets, read_lesions, read_table


def sentinel_to_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each lesion's age and add a status of ok, missing or invalid. With ``strict``, fail on invalid ages."""

    def parse_ages(dataset: str) -> DataFrame:
        lesions_df = read_table(spark, data_dir, f"{dataset}_metadata")
        age = parse_number(lesions_df, AGE)
        status = parse_status(lesions_df, AGE)
        return lesions_df.select("image_id", age.alias(AGE), status.alias("status"))

    parsed_df = run_for_both_datasets(spark, parse_ages)
    if strict:
        assert_no_violations(
            parsed_df.where("status = 'invalid'"), "an age is neither a number nor NA"
        )
    return parsed_df


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and the null, NaN and infinite value counts for each numeric column."""

    def profile_dataset(dataset: str) -> DataFrame:
        profiles = profile_columns(
            read_lesions(spark, data_dir, dataset), NUMERIC_COLUMNS
        )
        rows = [
            (name, p.n_values, p.n_null, p.n_nan, p.n_infinite, p.median)
            for name, p in profiles.items()
        ]
        counts_schema = (
            "n_values bigint, n_null bigint, n_nan bigint, n_infinite bigint"
        )
        return create_local_df(
            spark, rows, f"column_name string, {counts_schema}, median double"
        )

    return run_for_both_datasets(spark, profile_dataset)


def approx_column_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the medians of all numeric training features in a single pass, to within ``rank_error``."""
    features_df = FeatureTable.for_training(
        read_lesions(spark, data_dir, "train"), no_vocabulary
    ).columns()
    return approx_medians(features_df, NUMERIC_FEATURES, rank_error).withColumnRenamed(
        "column_name", "feature"
    )


def fill_nan_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute NaNs in numeric columns with each dataset's own median. Nulls and infinities are left unchanged."""

    def impute_nans(dataset: str) -> DataFrame:
        numeric_df = _read_numbers(spark, data_dir, dataset)
        return fill_cells(
            numeric_df,
            is_nan,
            compute_nan_medians(numeric_df, NUMERIC_COLUMNS),
            count_as="n_filled",
        )

    return run_for_both_datasets(spark, impute_nans)


def fill_inf_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute infinite test features with their median, write the ``repaired`` table and return the imputed values."""
    test_df = read_lesions(spark, data_dir, "test")
    fill_values = Repairs.for_scoring(test_df)
    derived_df = add_derived_features(fill_cells(test_df, is_nan, fill_values.nan))
    features_df = sql.select_columns(derived_df, ["image_id", *ROW_FEATURES])
    output = OutputFolder.for_job(spark, output_dir, "fill_inf_median")
    output.write(
        "repaired",
        fill_cells(features_df, ieee.is_infinite, fill_values.infinity),
        dictionary=False,
    )

    array_expr = sql.array(
        f"('{name}', {name} AS value, {sql.double(median)})"
        for name, median in fill_values.infinity.items()
    )
    typed_array_expr = f"CAST({array_expr} AS ARRAY<STRUCT<feature: STRING, value: DOUBLE, new_value: DOUBLE>>)"
    infinite_df = features_df.selectExpr(
        "image_id", f"inline({typed_array_expr})"
    ).where(ieee.is_infinite("value"))
    return infinite_df.select(
        "image_id", "feature", signum("value").cast("int").alias("sign"), "new_value"
    )


def impute_with_train_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the training ``medians``, then use them to impute null, NaN and infinite test values."""
    train_medians = compute_finite_medians(
        _read_numbers(spark, data_dir, "train"), NUMERIC_COLUMNS
    )
    output = OutputFolder.for_job(spark, output_dir, "impute_with_train_medians")
    output.write_rows(
        "medians", train_medians.items(), "column_name string, median double"
    )
    saved_medians = dict(output.read("medians").collect())
    return fill_cells(
        _read_numbers(spark, data_dir, "test"),
        is_unusable,
        saved_medians,
        count_as="n_filled",
    )


def align_test_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the test table's columns, order and types with the cleaned training schema, converting NaN to null."""
    train_schema = clean_column_names(read_lesions(spark, data_dir, "train")).schema
    test_df = clean_column_names(read_table(spark, data_dir, "test_metadata"))
    test_df = nan_to_null(test_df.withColumn(AGE, parse_number(test_df, AGE)))
    return align_types(align_columns(test_df, train_schema), train_schema)


def _read_numbers(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return sql.select_columns(
        read_lesions(spark, data_dir, dataset), ["image_id", *NUMERIC_COLUMNS]
    )
