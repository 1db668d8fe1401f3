"""Feature preparation jobs for user-supplied tables. Defaults use the sample tables ``events`` and ``orders``."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from lentigo.functions import ieee
from lentigo.operators.sparse import SparseEncoding
from lentigo.preparation import FeaturePreparation
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import run_for_both_datasets, read_table

EVENT_PARAMS = {
    "idCol": "event_id",
    "groupCol": "user_id",
    "groupName": "user",
    "numberCols": ["value"],
    "formulas": {"log_value": ieee.ln("value + 1")},
    "subgroupCols": {"type": "event_type"},
    "categoryCols": ["event_type", "props"],
}


def fitted_feature_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "events",
    train_where: str = "ts < '2024-01-21T00:00:00Z'",
    params: Mapping[str, Any] = EVENT_PARAMS,
) -> DataFrame:
    """Fit a ``FeaturePreparation`` with ``params`` on the training rows, save it, and apply the reloaded model.

    All other rows form the test set. Medians and group statistics are computed separately for each set, and
    infinities are imputed only in test. The ``PipelineModel`` is saved to ``pipeline``; the job fails rather than
    overwrite an existing one.
    """
    output = OutputFolder.for_job(spark, output_dir, "fitted_feature_spec")
    input_df = _with_train_test_split(read_table(spark, data_dir, table), train_where)
    pipeline_model = Pipeline(stages=[FeaturePreparation(**params)]).fit(
        input_df.where("dataset = 'train'")
    )
    pipeline_model.save(output.location("pipeline"))
    (model,) = PipelineModel.load(output.location("pipeline")).stages
    n_indicators_col = lit(model.encoding.n_indicators).alias("n_indicators")

    def transform_dataset(dataset: str) -> DataFrame:
        features_df = model.transform(
            input_df.where(col("dataset") == dataset),
            {model.repairInfinities: dataset == "test"},
        )
        return features_df.select(
            params["idCol"],
            params["groupCol"],
            *model.spec.names,
            n_indicators_col,
            "indicators"
        )

    return run_for_both_datasets(spark, transform_dataset)


def sparse_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "orders",
    train_where: str = "o_orderdate < '1999-01-01T00:00:00Z'",
    id_column: str = "o_orderkey",
    numbers: Sequence[str] = ("o_totalprice",),
    categories: Sequence[str] = ("o_custkey", "o_orderstatus", "o_orderpriority"),
) -> DataFrame:
    """Encode each row as a sparse vector, one-hot encoding all training category values regardless of cardinality.

    Saves the ``vocabulary`` and encodes with the reloaded copy. The ``vectors`` table also stores each row as an
    MLlib vector in the ``features`` column.
    """
    output = OutputFolder.for_job(spark, output_dir, "sparse_feature_vectors")
    input_df = _with_train_test_split(read_table(spark, data_dir, table), train_where)
    fitted_encoding = SparseEncoding.fit(
        input_df.where("dataset = 'train'"), numbers, categories
    )
    encoding = replace(
        fitted_encoding,
        vocabulary=output.store("vocabulary", fitted_encoding.vocabulary),
    )
    size_col = lit(encoding.n_features).alias("n_features")
    vector_col = encoding.vector().alias("features")
    vectors_df = encoding.encode(input_df, id_column).select(
        id_column, "dataset", size_col, "indices", "entries", vector_col
    )
    return output.store("vectors", vectors_df).drop("features")


def _with_train_test_split(rows: DataFrame, train_where: str) -> DataFrame:
    return rows.withColumn(
        "dataset", when(expr(train_where), "train").otherwise("test")
    )
