"""Score lesions with the two-stage (image, then tree) model for both patterns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, transform, when

from lentigo.features import FeatureTable, fit_vocabulary, load_vocabulary
from lentigo.models.catalog import (
    IMAGE_FAMILY,
    read_deployed_image_models,
    read_deployed_trees,
)
from lentigo.models.image_scoring import (
    ImageEnsemble,
    load_linear_ensembles,
    score_images,
)
from lentigo.models.training_run import finished_runs
from lentigo.models.tree_scoring import TreeEnsemble
from lentigo.operators.blending import (
    MEMBERS,
    PATTERN_SCORES,
    blend_members,
    member_name,
)
from lentigo.operators.encoding import Vocabulary
from lentigo.operators.frames import create_local_df, ensure_parallelism, union_all
from lentigo.schema import FAMILIES, IMAGE_SCORE, PATTERNS, validate_pattern
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table, table_path
from lentigo.workspace import exists


def load_image_ensembles(models_df: DataFrame) -> dict[str, ImageEnsemble]:
    """Load one image ensemble per pattern, keyed by the names in ``PATTERN_SCORES``."""
    return load_linear_ensembles(
        models_df, concat(lit("pattern_"), "pattern"), PATTERN_SCORES
    )


def name_by_pattern(
    ensembles: Mapping[int, ImageEnsemble] | None,
) -> dict[str, ImageEnsemble]:
    """Re-key caller-supplied ensembles to match the keys returned by ``load_image_ensembles``."""
    return {
        f"pattern_{validate_pattern(pattern)}": ensemble
        for pattern, ensemble in (ensembles or {}).items()
    }


def load_tree_ensemble(models_df: DataFrame) -> TreeEnsemble:
    """Load a tree ensemble with one member per pattern and family.

    Each pattern's trees are remapped to that pattern's image score column, so one pass scores both patterns.
    """
    image_score_name = concat(lit("pattern_"), "pattern")
    nodes = transform(
        "nodes",
        lambda node: when(
            node.feature == IMAGE_SCORE, node.withField("feature", image_score_name)
        ).otherwise(node),
    )
    return TreeEnsemble.load(
        models_df.withColumn("nodes", nodes),
        concat_ws("_", "pattern", "family"),
        MEMBERS,
    )


@dataclass(frozen=True)
class TwoStageModel:
    """Artifacts required for scoring: the training vocabulary and both patterns' image and tree ensembles."""

    vocabulary: Vocabulary
    image_ensembles: dict[str, ImageEnsemble]
    trees: TreeEnsemble
    tree_models: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str
    ) -> "TwoStageModel":
        """Load the deployed models if ``model_dir`` has a ``model_files`` table, otherwise its training runs."""
        if exists(spark, table_path(model_dir, "model_files")):
            return cls.deployed(spark, data_dir, model_dir)
        return cls.trained(OutputFolder(spark, model_dir))

    @classmethod
    def deployed(
        cls, spark: SparkSession, data_dir: str, model_dir: str
    ) -> "TwoStageModel":
        """Load the models listed in the catalog and fit the vocabulary on the training table in ``data_dir``."""
        trees_df = read_deployed_trees(spark, model_dir)
        components = run_concurrently(
            spark,
            lambda: fit_vocabulary(read_table(spark, data_dir, "train_metadata")),
            lambda: load_image_ensembles(read_deployed_image_models(spark, model_dir)),
            lambda: load_tree_ensemble(trees_df),
        )
        return cls(*components, trees_df)

    @classmethod
    def trained(cls, root: OutputFolder) -> "TwoStageModel":
        """Load the trees and last-epoch image models of all finished training runs under ``root``."""
        runs = finished_runs(root)
        trees_df = union_all(run.tree_models() for run in runs)
        components = run_concurrently(
            root.spark,
            lambda: load_vocabulary(root),
            lambda: load_image_ensembles(union_all(run.image_models() for run in runs)),
            lambda: load_tree_ensemble(trees_df),
        )
        return cls(*components, trees_df)

    def with_image_models(
        self, overrides: Mapping[int, ImageEnsemble] | None
    ) -> "TwoStageModel":
        """Return a copy with the image ensembles of the given patterns overridden."""
        return replace(
            self, image_ensembles=self.image_ensembles | name_by_pattern(overrides)
        )

    def model_counts(self, spark: SparkSession) -> DataFrame:
        """Return the number of models per pattern and family."""
        counts = []
        for pattern, ensemble in zip(
            PATTERNS, self.image_ensembles.values(), strict=True
        ):
            counts.append((pattern, IMAGE_FAMILY, len(ensemble.models)))
            counts += [
                (pattern, family, self.trees.n_models(member_name(pattern, family)))
                for family in FAMILIES
            ]
        return create_local_df(
            spark, counts, "pattern int, family string, n_models int"
        ).coalesce(1)

    def first_stage(self, images_df: DataFrame) -> DataFrame:
        """Score images, returning ``image_id``, ``readable`` and the mean probability for each pattern."""
        return score_images(ensure_parallelism(images_df), self.image_ensembles)

    def second_stage(
        self,
        features: FeatureTable,
        image_scores_df: DataFrame,
        keep_cols: Sequence[str] = (),
        filter_col: str | None = None,
    ) -> DataFrame:
        """Score lesions, returning ``keep_cols``, ``has_image``, each pattern's blend and their mean, ``target``.

        ``filter_col`` optionally names a boolean column of ``image_scores_df`` that selects the lesions to score.
        """
        filter_cols = [filter_col] if filter_col else []
        vectors_df = features.vectors(
            ["image_id", *keep_cols, "readable", *filter_cols],
            image_scores_df,
            more=PATTERN_SCORES,
        )
        blended_df = blend_members(
            self.trees.score(vectors_df.where(filter_col or "true"))
        )
        return blended_df.selectExpr(
            "image_id",
            *keep_cols,
            "readable IS TRUE AS has_image",
            *PATTERN_SCORES,
            "target",
        )
