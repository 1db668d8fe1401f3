"""Batch inference jobs that score lesions with saved models."""

from collections.abc import Mapping
from dataclasses import replace
from functools import cache, partial
from itertools import groupby, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, min_by

from lentigo.features import CLINIC_PREFIX, FeatureTable, load_vocabulary
from lentigo.functions import sql
from lentigo.models.catalog import (
    checkpoint_path,
    read_deployed_image_models,
    read_deployed_trees,
)
from lentigo.models.explanations import explain
from lentigo.models.image_scoring import (
    ImageEnsemble,
    load_linear_ensembles,
    score_images,
)
from lentigo.models.store import TreeStore
from lentigo.models.tree_scoring import TreeEnsemble
from lentigo.models.two_stage import (
    TwoStageModel,
    load_image_ensembles,
    load_tree_ensemble,
    name_by_pattern,
)
from lentigo.operators.blending import PATTERN_SCORES, blend_members, member_name
from lentigo.operators.folds import with_round_robin_folds
from lentigo.operators.frames import (
    collect_bounded,
    create_local_df,
    ensure_parallelism,
)
from lentigo.operators.metrics import compare_scores
from lentigo.operators.vectors import Vectors
from lentigo.plans.features import read_features
from lentigo.schema import (
    BEST_IMAGE_SCORE,
    FAMILIES,
    IMAGE_SCORE,
    N_FOLDS,
    PATTERNS,
    validate_pattern,
)
from lentigo.session import run_concurrently
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.submission import write_submission
from lentigo.sources.tables import read_images, read_labels, read_lesions, read_table
from lentigo.workspace import materialize

_MAX_TESTED_FEATURES = 1_000_000
_EXPLANATION_SCHEMA = (
    "image_id string, pattern int, family string, n_models int, "
    "baseline double, margin double, contributions array<double>"
)


def oof_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pattern: int = 1
) -> DataFrame:
    """Compute out-of-fold image scores from each fold's last and best checkpoints, and report their ``pauc``.

    All ten heads score every image before the join, which is cheaper than shuffling the images to look up their folds.
    """
    paths = {
        name: [
            checkpoint_path(validate_pattern(pattern), fold, best)
            for fold in range(N_FOLDS)
        ]
        for name, best in ((IMAGE_SCORE, False), (BEST_IMAGE_SCORE, True))
    }
    checkpoints = read_table(spark, data_dir, "model_files").join(
        read_table(spark, data_dir, "image_models"), "file_id"
    )
    heads, lesions = run_concurrently(
        spark,
        lambda: load_linear_ensembles(
            checkpoints, col("path"), paths[IMAGE_SCORE] + paths[BEST_IMAGE_SCORE]
        ),
        lambda: with_round_robin_folds(read_labels(spark, data_dir)),
    )
    checkpoint_scores = score_images(
        ensure_parallelism(read_images(spark, data_dir, "train")), heads
    )
    oof_exprs = (
        f"{sql.array(map(sql.quoted, fold_paths))}[fold] AS {name}"
        for name, fold_paths in paths.items()
    )
    joined = lesions.join(checkpoint_scores, "image_id", "left")
    scores = materialize(
        joined.selectExpr("image_id", "patient_id", "target", "fold", *oof_exprs)
    )
    OutputFolder.for_job(spark, output_dir, "oof_score").report(
        "pauc", compare_scores(scores, list(paths))
    )
    return scores


def stage1_ensemble_score(
    spark: SparkSession,
    data_dir: str,
    own_models: Mapping[int, ImageEnsemble] | None = None,
) -> DataFrame:
    """Return each test lesion's mean image-model probability per pattern, or null if it has no readable image.

    ``own_models`` overrides a pattern's deployed models, for example with a ``TensorEnsemble``.
    """
    ensembles = load_image_ensembles(
        read_deployed_image_models(spark, data_dir)
    ) | name_by_pattern(own_models)
    scores = score_images(
        ensure_parallelism(read_images(spark, data_dir, "test")), ensembles
    )
    pattern_structs = sql.array(
        f"({pattern} AS pattern, {len(ensembles[name].models)} AS n_models, {name} AS {IMAGE_SCORE})"
        for pattern, name in zip(PATTERNS, PATTERN_SCORES, strict=True)
    )
    lesions = read_table(spark, data_dir, "test_metadata").select("image_id")
    return lesions.join(scores, "image_id", "left").selectExpr(
        "image_id", f"inline({pattern_structs})"
    )


def gbt_ensemble_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each test lesion's mean probability per deployed pattern and family, using only its metadata.

    To use other models, set ``model_dir`` to the output directory of a ``resumable_tree_training`` run.
    """
    vectors, ensemble = _load_test_vectors_and_ensemble(spark, data_dir, model_dir)
    members = {
        member_name(pattern, family): (pattern, family)
        for pattern in PATTERNS
        for family in FAMILIES
    }
    member_structs = sql.array(
        f"({pattern} AS pattern, '{family}' AS family, {ensemble.n_models(name)} AS n_models, `{name}` AS score)"
        for name, (pattern, family) in members.items()
    )
    scored = ensemble.score(vectors)
    return scored.selectExpr("image_id", f"inline({member_structs})").where(
        "n_models > 0"
    )


def masked_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test lesion's blended tree score per pattern, with and without its clinic indicators masked."""
    vectors, ensemble = _load_test_vectors_and_ensemble(spark, data_dir)
    clinic_exprs = [
        f"values[{i}]"
        for i, name in enumerate(vectors.names)
        if name.startswith(CLINIC_PREFIX)
    ]
    known_clinic = expr(f"array_contains({sql.array(['0', *clinic_exprs])}, 1)")
    flagged = replace(
        vectors, rows=vectors.rows.withColumn("known_clinic", known_clinic)
    )
    blends = blend_members(
        ensemble.score(
            flagged.with_masked_copies(CLINIC_PREFIX).where(
                "known_clinic OR NOT masked"
            )
        )
    )
    pattern_structs = sql.array(
        f"({pattern} AS pattern, pattern_{pattern} AS blend)" for pattern in PATTERNS
    )
    return (
        blends.selectExpr("*", f"inline({pattern_structs})")
        .groupBy("image_id", "pattern", "known_clinic")
        .agg(
            min_by("blend", "masked").alias("score"),
            max_by("blend", "masked").alias("masked_score"),
        )
    )


def two_stage_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    single_file: bool = False,
    own_models: Mapping[int, ImageEnsemble] | None = None,
    id_column: str = "image_id",
) -> DataFrame:
    """Score every test lesion with both stages and both patterns, and write the ``submission``.

    ``model_dir`` is a deployed model store (by default the one in ``data_dir``) or the output directory of a
    training job; ``own_models`` overrides a pattern's image models. ``id_column`` names the submission's
    ID column. Reports ``model_counts`` and ``without_image``, the lesions that have no image.
    """
    output = OutputFolder.for_job(spark, output_dir, "two_stage_predict")
    # Load the models lazily, so that loading overlaps with computing the lesion statistics.
    get_model = cache(
        lambda: TwoStageModel.load(
            spark, data_dir, model_dir or data_dir
        ).with_image_models(own_models)
    )
    features = FeatureTable.for_scoring(
        read_lesions(spark, data_dir, "test"), lambda: get_model().vocabulary
    )
    image_scores = get_model().first_stage(read_images(spark, data_dir, "test"))
    scores = materialize(get_model().second_stage(features, image_scores))
    run_concurrently(
        spark,
        lambda: write_submission(scores, output, single_file, id_column),
        lambda: output.report("model_counts", get_model().model_counts(spark)),
        lambda: output.report(
            "without_image", scores.where("NOT has_image").select("image_id")
        ),
    )
    return scores


def score_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``explanations``: each feature's contribution to each tree family's mean margin, per test lesion.

    Contributions are exact Shapley values against an all-missing baseline, for the models and inputs of
    ``two_stage_predict``. Their order matches ``feature_names``: a family's split features, sorted by code point.
    """
    output = OutputFolder.for_job(spark, output_dir, "score_explanations")
    model = TwoStageModel.load(spark, data_dir, model_dir or data_dir)
    splits = (
        model.tree_models.selectExpr(
            "pattern", "family", "explode(nodes.feature) AS feature"
        )
        .dropna()
        .distinct()
    )
    split_rows = sorted(
        collect_bounded(splits, _MAX_TESTED_FEATURES, "features in the trees")
    )
    split_features = {
        member: [row.feature for row in rows]
        for member, rows in groupby(split_rows, key=lambda row: row[:2])
    }
    feature_rows = [
        (*member, i, name)
        for member, names in split_features.items()
        for i, name in enumerate(names)
    ]
    output.write_rows(
        "feature_names",
        feature_rows,
        "pattern int, family string, position int, feature string",
    )

    inputs, member_structs = {}, []
    for pattern, family in product(PATTERNS, FAMILIES):
        if n_models := model.trees.n_models(member := member_name(pattern, family)):
            names = split_features.get((pattern, family), [])
            inputs[member] = [
                f"pattern_{pattern}" if name == IMAGE_SCORE else name for name in names
            ]
            member_structs.append(
                f"({pattern} AS pattern, '{family}' AS family, {n_models} AS n_models, `{member}` AS found)"
            )
    if not inputs:
        return output.store(
            "explanations", create_local_df(spark, [], _EXPLANATION_SCHEMA)
        )
    features = FeatureTable.for_scoring(
        read_lesions(spark, data_dir, "test"), lambda: model.vocabulary
    )
    image_scores = model.first_stage(read_images(spark, data_dir, "test"))
    vectors = features.vectors(
        ["image_id"], image_scores, more=PATTERN_SCORES
    ).materialized()
    unpivoted = explain(model.trees, vectors, inputs).selectExpr(
        "image_id", f"inline({sql.array(member_structs)})"
    )
    return output.store(
        "explanations", unpivoted.select("*", "found.*").drop("found"), dictionary=False
    )


def _load_test_vectors_and_ensemble(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[Vectors, TreeEnsemble]:
    model_folder = OutputFolder(spark, str(model_dir)) if model_dir else None
    vocabulary_loader = partial(load_vocabulary, model_folder) if model_folder else None
    return run_concurrently(
        spark,
        lambda: read_features(spark, data_dir, "test", vocabulary_loader).vectors(
            ["image_id"]
        ),
        lambda: load_tree_ensemble(
            TreeStore(model_folder).load()
            if model_folder
            else read_deployed_trees(spark, data_dir)
        ),
    )
