"""Discover the deployed models in a model store and summarize their trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from lentigo.functions.sql import with_expressions
from lentigo.sources.tables import read_table

IMAGE_FAMILY = "pt"
MODEL_ID_COLUMNS = ("pattern", "family", "split_no", "fold", "model_seed", "set_no")

# Path patterns for deployed models. Any other file in the store is a checkpoint, a log or another experiment.
_EXTENSIONS = {"lgb": "txt", "xgb": "json", "catb": "cbm"}
_NUMBER_PATTERN = "[0-9]{1,9}"
_DEPLOYED_PATH_PATTERNS = [
    rf"model_exp10[12](_[2-5])?/{IMAGE_FAMILY}/img_model_{_NUMBER_PATTERN}\.pt",
    *(
        rf"model_exp20[12](_[2-5])?/{family}/fold_{_NUMBER_PATTERN}/model_seed_{_NUMBER_PATTERN}/{family}_{_NUMBER_PATTERN}\.{extension}"
        for family, extension in _EXTENSIONS.items()
    ),
]


def catalog_files(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path`` and the ``MODEL_ID_COLUMNS`` for each deployed model in a file listing."""

    def extract_int(pattern: str) -> Column:
        return regexp_extract("path", pattern, 1).try_cast("int")

    return files.where(
        col("path").rlike(rf"\A({'|'.join(_DEPLOYED_PATH_PATTERNS)})\z")
    ).select(
        "file_id",
        "path",
        extract_int("model_exp.0([12])").alias("pattern"),
        regexp_extract("path", "/([a-z]+)/", 1).alias("family"),
        coalesce(extract_int("model_exp..._([2-5])"), lit(1)).alias("split_no"),
        extract_int("/(?:fold|img_model)_([0-9]+)").alias("fold"),
        extract_int("/model_seed_([0-9]+)").alias("model_seed"),
        extract_int(r"/model_seed_[0-9]+/[a-z]+_([0-9]+)").alias("set_no"),
    )


def read_deployed_trees(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the ID columns, ``base_margin`` and ``nodes`` of the deployed models present in ``tree_models``."""
    deployed = catalog_files(read_table(spark, model_dir, "model_files")).where(
        col("family") != IMAGE_FAMILY
    )
    return deployed.drop("path").join(
        read_table(spark, model_dir, "tree_models"), "file_id"
    )


def read_deployed_image_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the ID columns, weights and biases of the deployed models present in ``image_models``."""
    deployed = catalog_files(read_table(spark, model_dir, "model_files")).where(
        col("family") == IMAGE_FAMILY
    )
    return deployed.drop("path").join(
        read_table(spark, model_dir, "image_models"), "file_id"
    )


def checkpoint_path(pattern: int, fold: int, best: bool) -> str:
    """Return the path of a fold's best-epoch or last-epoch image model checkpoint in the first split."""
    return f"model_exp10{pattern}/{IMAGE_FAMILY}/{'best_' if best else ''}img_model_{fold}.pt"


def describe_trees(models: DataFrame) -> DataFrame:
    """Replace each model's ``nodes`` with tree, split and leaf counts, the maximum depth and two checksums."""
    splits = "filter(nodes, n -> n.feature IS NOT NULL)"
    leaves = "filter(nodes, n -> n.feature IS NULL)"
    summary = {
        "n_trees": "size(array_distinct(nodes.tree))",
        "n_splits": f"size({splits})",
        "n_leaves": f"size({leaves})",
        "max_depth": "length(bin(array_max(nodes.node))) - 1",
        "base_margin": "base_margin",
        "leaf_abs_sum": f"aggregate({leaves}, 0D, (total, n) -> total + abs(n.leaf))",
        "threshold_abs_sum": f"aggregate({splits}, 0D, (total, n) -> total + abs(n.threshold))",
    }
    return with_expressions(models, summary, drop=["nodes", "base_margin"])
