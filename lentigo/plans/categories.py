"""Jobs that fit a category vocabulary on the training set and use it to encode the train and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count, size

from lentigo.features import fit_vocabulary, add_combined_site
from lentigo.functions import sql
from lentigo.operators.encoding import (
    unpivot_categories,
    count_categories,
    build_vocabulary,
    with_ordinal_codes,
)
from lentigo.schema import CATEGORICAL_COLUMNS, COMBINED_SITE
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import run_for_both_datasets, read_table


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the training ``vocabulary``, with each category's ordinal, count and indicator name."""
    vocab_df = build_vocabulary(
        _read_categories(spark, data_dir, "train"), CATEGORICAL_COLUMNS
    )
    output = OutputFolder.for_job(spark, output_dir, "category_vocabulary")
    return output.store("vocabulary", vocab_df.withColumnRenamed("n_rows", "n_lesions"))


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the five categorical columns with the training vocabulary; missing or unseen values map to null."""
    vocab_df = category_vocabulary(spark, data_dir, output_dir)
    lesions_df = run_for_both_datasets(
        spark,
        lambda dataset: _read_categories(spark, data_dir, dataset).select(
            "image_id", *CATEGORICAL_COLUMNS
        ),
    )
    encoded_df = with_ordinal_codes(lesions_df, vocab_df, CATEGORICAL_COLUMNS)
    return encoded_df.select(
        "dataset",
        "image_id",
        COMBINED_SITE,
        *(f"{name}_code" for name in CATEGORICAL_COLUMNS),
    )


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one-hot encoded ``train`` and ``test`` tables and return each lesion's indicators as an array."""
    output = OutputFolder.for_job(spark, output_dir, "one_hot")
    vocabulary = fit_vocabulary(read_table(spark, data_dir, "train_metadata"))
    bits_expr = f"CAST({sql.array(map(sql.quoted, vocabulary.inputs.values()))} AS ARRAY<INT>) AS bits"

    def encode_and_write(dataset: str) -> DataFrame:
        encoded_df = output.store(
            dataset, vocabulary.encode(_read_categories(spark, data_dir, dataset))
        )
        return encoded_df.selectExpr("image_id", bits_expr)

    return run_for_both_datasets(spark, encode_and_write).withColumn(
        "n_set", size(array_remove("bits", 0))
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test categories that are absent from the training set, with affected lesion and patient counts."""
    test_df = _read_categories(spark, data_dir, "test")
    key_cols = ["column_name", "category"]
    train_counts_df = count_categories(
        _read_categories(spark, data_dir, "train"), CATEGORICAL_COLUMNS
    )
    per_patient_df = (
        unpivot_categories(test_df, CATEGORICAL_COLUMNS, keep=["patient_id"])
        .groupBy(*key_cols, "patient_id")
        .count()
    )
    test_counts_df = per_patient_df.groupBy(*key_cols).agg(
        F.sum("count").alias("n_lesions"), count("*").alias("n_patients")
    )
    return test_counts_df.join(train_counts_df, key_cols, "left_anti").withColumn(
        "share", col("n_lesions") / test_df.count()
    )


def _read_categories(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return add_combined_site(read_table(spark, data_dir, f"{dataset}_metadata"))
