"""Jobs that compute the partial ROC AUC (pAUC) of logged tree models and their blends."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from lentigo.functions import sql
from lentigo.operators import metrics
from lentigo.operators.blending import (
    PATTERN_SCORES,
    blend_families,
    blend_members,
    compute_member_means,
    member_name,
)
from lentigo.operators.bootstrap import bootstrap_partial_auc
from lentigo.operators.encoding import unpivot_categories
from lentigo.operators.frames import disable_broadcast_if_large, create_local_df
from lentigo.operators.records import MODEL_KEY
from lentigo.schema import CLINIC, FAMILIES, N_SETS, PATTERNS, SEED
from lentigo.sources.tables import (
    read_labels,
    read_scores,
    read_table,
    estimate_score_partitions,
)
from lentigo.workspace import materialize

_AUDITED_CATEGORIES = (CLINIC, "tbp_tile_type", "tbp_lv_location_simple")


def partial_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pAUC of each logged tree model."""
    labeled_df = _join_labels(read_scores(spark, data_dir), data_dir)
    return metrics.partial_auc(
        labeled_df, MODEL_KEY, n_partitions=estimate_score_partitions(spark, data_dir)
    )


def approx_partial_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.001
) -> DataFrame:
    """Approximate the pAUC per pattern, family and undersampled set, pooled across folds, to within ``max_error``."""
    group_cols = ["pattern", "family", "set_no"]
    labeled_df = materialize(
        _join_labels(read_scores(spark, data_dir), data_dir).select(
            *group_cols, "score", "target"
        )
    )
    return metrics.approx_partial_auc(labeled_df, group_cols, max_error=max_error)


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pAUC of each pattern's family blend per fold and pooled across folds (reported as fold -1)."""
    blended_df = blend_families(
        read_scores(spark, data_dir), ["image_id", "pattern", "fold"]
    )
    return metrics.compute_fold_metrics(_join_labels(blended_df, data_dir), ["pattern"])


def blend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled pAUC of every combination of families and patterns on lesions scored by all six members."""
    members_by_blend = {
        ("+".join(families), "+".join(map(str, patterns))): [
            member_name(p, f) for p in patterns for f in families
        ]
        for families in _non_empty_subsets(FAMILIES)
        for patterns in _non_empty_subsets(PATTERNS)
    }
    blend_exprs = [
        f"({' + '.join(map(sql.quoted, members))}) / {len(members)}"
        for members in members_by_blend.values()
    ]
    complete_df = compute_member_means(
        read_scores(spark, data_dir), ["image_id"]
    ).dropna()
    return _compare_blends(
        complete_df,
        data_dir,
        blend_exprs,
        list(members_by_blend),
        "families string, patterns string",
    )


def bagging_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled pAUC of each pattern's blend using the first 1 to ``N_SETS`` undersampled sets."""
    set_counts = range(1, N_SETS + 1)

    def build_blend_expr(n_sets: int) -> str:
        mean_exprs = (
            f"avg(IF(set_no < {n_sets} AND family = '{family}', score, NULL))"
            for family in FAMILIES
        )
        return f"({' + '.join(mean_exprs)}) / {len(FAMILIES)}"

    grouped = read_scores(spark, data_dir).groupBy("image_id", "pattern")
    curves_df = grouped.agg(
        expr(sql.array(map(build_blend_expr, set_counts))).alias("curve")
    )
    blend_keys = [(pattern, n_sets) for pattern in PATTERNS for n_sets in set_counts]
    blend_exprs = [
        f"IF(pattern = {pattern}, curve[{n_sets - 1}], NULL)"
        for pattern, n_sets in blend_keys
    ]
    return _compare_blends(
        curves_df, data_dir, blend_exprs, blend_keys, "pattern int, n_sets int"
    )


def pauc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pAUC of the final blend for each clinic, lighting type and body site."""
    blended_df = blend_members(
        compute_member_means(read_scores(spark, data_dir), ["image_id"])
    )
    scores_df = blended_df.selectExpr("image_id", "target AS score").where(
        "score IS NOT NULL"
    )
    lesions_df = disable_broadcast_if_large(
        read_table(spark, data_dir, "train_metadata")
    ).join(scores_df, "image_id")
    labeled_df = materialize(
        lesions_df.select("patient_id", "target", "score", *_AUDITED_CATEGORIES)
    )
    unpivoted_df = unpivot_categories(
        labeled_df, _AUDITED_CATEGORIES, keep=["patient_id", "target", "score"]
    )
    key_cols = ["column_name", "category"]
    patient_counts_df = unpivoted_df.groupBy(key_cols).agg(
        count_distinct("patient_id").alias("n_patients")
    )
    pauc_df = metrics.partial_auc(
        unpivoted_df, key_cols, row_means={"mean_score": (col("score"), col("score"))}
    )
    output_cols = (
        "n_rows AS n_lesions",
        "n_patients",
        "n_positives",
        "mean_score",
        "pauc",
    )
    return pauc_df.join(patient_counts_df, key_cols).selectExpr(*key_cols, *output_cols)


def pauc_confidence(
    spark: SparkSession,
    data_dir: str,
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute patient-level bootstrap confidence intervals for the pooled pAUC of each pattern and their blend.

    ``gain_1`` and ``gain_2`` are the blend's improvement over each pattern; a gain whose interval contains 0 is not
    statistically significant. Only lesions scored by all six members are used, and resamples missing a class are ignored.
    """
    blended_df = blend_members(
        compute_member_means(read_scores(spark, data_dir), ["image_id"])
    ).where("target IS NOT NULL")
    labeled_df = materialize(
        _join_labels(blended_df.withColumnRenamed("target", "blend"), data_dir)
    )
    score_cols = [*PATTERN_SCORES, "blend"]
    paucs = dict(
        zip(
            score_cols,
            bootstrap_partial_auc(labeled_df, score_cols, n_resamples, seed),
            strict=True,
        )
    )
    paucs |= {
        f"gain_{pattern}": paucs["blend"] - paucs[f"pattern_{pattern}"]
        for pattern in PATTERNS
    }
    counts = labeled_df.agg(count("*"), count_distinct("patient_id")).first()

    def compute_interval(values: np.ndarray) -> list[float | None]:
        valid_samples = values[1:][~np.isnan(values[1:])]
        bounds = (
            np.quantile(valid_samples, [(1 - confidence) / 2, (1 + confidence) / 2])
            if len(valid_samples)
            else [None, None]
        )
        return [None if np.isnan(values[0]) else values[0], *bounds]

    schema = "statistic string, n_lesions long, n_patients long, estimate double, low double, high double"
    return create_local_df(
        spark,
        ((name, *counts, *compute_interval(values)) for name, values in paucs.items()),
        schema,
    )


def _join_labels(scores_df: DataFrame, data_dir: str) -> DataFrame:
    return scores_df.join(
        disable_broadcast_if_large(read_labels(scores_df.sparkSession, data_dir)),
        "image_id",
    )


def _non_empty_subsets(items: tuple) -> list[tuple]:
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def _compare_blends(
    scores_df: DataFrame,
    data_dir: str,
    blend_exprs: list[str],
    blend_keys: list[tuple],
    key_schema: str,
) -> DataFrame:
    """Compute the pAUC of each SQL blend expression, returning one row per key even if a blend scores no lesions."""
    labeled_df = _join_labels(scores_df, data_dir)
    exploded_df = labeled_df.selectExpr(
        "target", f"posexplode({sql.array(blend_exprs)}) AS (blend, score)"
    )
    key_rows = [(blend_id, *key) for blend_id, key in enumerate(blend_keys)]
    keys_df = create_local_df(
        labeled_df.sparkSession, key_rows, f"blend int, {key_schema}"
    )
    pauc_df = metrics.partial_auc(
        exploded_df,
        ["blend"],
        n_partitions=estimate_score_partitions(labeled_df.sparkSession, data_dir),
    )
    result_df = keys_df.join(pauc_df, "blend", "left").drop("blend")
    return result_df.fillna(0, ["n_rows", "n_positives"]).withColumnRenamed(
        "n_rows", "n_lesions"
    )
