"""Jobs that manage and report on the model store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from lentigo.models.catalog import catalog_files, read_deployed_trees, describe_trees
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deployed model files with their pattern, family, split, fold, seed, set number and load order."""
    load_order_window = Window.partitionBy("pattern", "family").orderBy(
        "split_no", "path", "file_id"
    )
    catalog_df = catalog_files(read_table(spark, data_dir, "model_files"))
    return catalog_df.withColumn("load_order", row_number().over(load_order_window) - 1)


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each deployed tree model family splits on each feature."""
    nodes_df = read_deployed_trees(spark, data_dir).selectExpr(
        "pattern", "family", "file_id", "inline(nodes)"
    )
    usage_df = (
        nodes_df.where("feature IS NOT NULL")
        .groupBy("pattern", "family", "feature")
        .agg(
            count("*").alias("n_splits"),
            expr("count_if(node = 1) AS n_root_splits"),
            count_distinct("file_id").alias("n_models"),
        )
    )
    family_window = Window.partitionBy("pattern", "family")
    return usage_df.withColumns(
        {
            "share": col("n_splits") / F.sum("n_splits").over(family_window),
            "place": row_number().over(
                family_window.orderBy(desc("n_splits"), "feature")
            ),
        }
    )
