"""Jobs that blend and audit the logged out-of-fold scores of a grid of tree models."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull

from lentigo.functions import sql
from lentigo.operators.blending import (
    MEMBERS,
    blend_families,
    blend_members,
    count_models,
    compute_member_means,
)
from lentigo.operators.frames import assert_no_violations
from lentigo.operators.skew import HotGroups
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.submission import write_submission
from lentigo.sources.tables import read_labels, read_scores
from lentigo.workspace import materialize


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted probability per lesion, pattern and model family."""
    grouped = read_scores(spark, data_dir).groupBy("image_id", "pattern", "family")
    return grouped.agg(count_models(), avg("score").alias("score"))


def family_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the three model families with equal weights for each lesion and pattern."""
    return blend_families(
        read_scores(spark, data_dir), ["image_id", "pattern"], count_models()
    )


def pattern_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Blend both patterns into one score per lesion and write the complete rows to ``submission``.

    With ``strict``, the job fails before writing if any lesion is missing a model family's scores.
    """
    blended_df = blend_members(
        compute_member_means(read_scores(spark, data_dir), ["image_id"])
    )
    result_df = materialize(blended_df.withColumn("complete", isnotnull("target")))
    if strict:
        assert_no_violations(
            result_df.where("NOT complete"), "lesions lack the scores of a family"
        )
    write_submission(
        result_df.where("complete"),
        OutputFolder.for_job(spark, output_dir, "pattern_blend"),
    )
    return result_df


def family_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute difference and correlation between the six ensemble members on pairwise shared lesions."""
    pairs_expr = sql.array(
        f"('{a}' AS member_a, '{b}' AS member_b, `{a}` AS a, `{b}` AS b)"
        for a, b in combinations(sorted(MEMBERS), 2)
    )
    pairs_df = (
        compute_member_means(read_scores(spark, data_dir), ["image_id"])
        .selectExpr(f"inline({pairs_expr})")
        .dropna()
    )
    correlation_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return pairs_df.groupBy("member_a", "member_b").agg(
        count("*").alias("n_lesions"),
        expr("avg(abs(a - b)) AS mean_abs_diff"),
        expr(
            f"IF(min(a) < max(a) AND min(b) < max(b), {correlation_expr}, NULL) AS correlation"
        ),
    )


def oof_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-fold coverage per lesion, with a status that flags fold leakage and missing scores or labels."""
    fold_counts_df = read_scores(spark, data_dir).groupBy("image_id", "fold").count()
    coverage_df = fold_counts_df.groupBy("image_id").agg(
        F.sum("count").alias("n_scores"),
        count("*").cast("int").alias("n_folds"),
        F.min("fold").alias("fold"),
        F.max("fold").alias("highest_fold"),
    )
    lesions_df = materialize(
        read_labels(spark, data_dir).join(coverage_df, "image_id", "full")
    )
    labeled_df = lesions_df.where("patient_id IS NOT NULL")
    patients_df = labeled_df.groupBy("patient_id").agg(
        expr("min(fold) < max(highest_fold) AS is_split")
    )
    flagged_df = HotGroups.of_rows(labeled_df).join(labeled_df, patients_df)
    return flagged_df.unionByName(
        lesions_df.where("patient_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "image_id",
        "patient_id",
        "target",
        "coalesce(n_scores, 0) AS n_scores",
        "coalesce(n_folds, 0) AS n_folds",
        "fold",
        """CASE WHEN patient_id IS NULL THEN 'unknown_lesion' WHEN fold IS NULL THEN 'unscored'
           WHEN fold < highest_fold THEN 'repeated' WHEN is_split THEN 'patient_split' ELSE 'ok' END AS status""",
    )
