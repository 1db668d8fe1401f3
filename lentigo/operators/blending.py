"""Average ensemble scores hierarchically: over models within a family, then over families, then over patterns.

Members of a level are weighted equally regardless of how many models they contain. A level's score is
null if any member is missing. All levels are computed from a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from lentigo.functions.scores import mean_of
from lentigo.schema import FAMILIES, PATTERNS

FAMILY_SCORES = tuple(f"{family}_score" for family in FAMILIES)
PATTERN_SCORES = tuple(f"pattern_{pattern}" for pattern in PATTERNS)


def member_name(pattern: int, family: str) -> str:
    """Return the ensemble member name for a pattern and model family, such as ``1_lgb``."""
    return f"{pattern}_{family}"


MEMBERS = tuple(
    member_name(pattern, family) for pattern in PATTERNS for family in FAMILIES
)


def count_models() -> Column:
    """Return the ``n_models`` aggregate expression for a DataFrame with one row per model score."""
    return count("*").cast("int").alias("n_models")


def blend_families(
    scores_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs``, each family's mean score and the mean of those means (``score``) per group."""
    mean_aggs = (
        expr(f"avg(IF(family = '{family}', score, NULL)) AS {family}_score")
        for family in FAMILIES
    )
    return (
        scores_df.groupBy(*group_cols)
        .agg(*extra_aggs, *mean_aggs)
        .withColumn("score", mean_of(FAMILY_SCORES))
    )


def compute_member_means(
    scores_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs`` and the mean score of each of the ``MEMBERS`` per group."""
    mean_aggs = (
        expr(
            f"avg(IF(pattern = {pattern} AND family = '{family}', score, NULL))"
        ).alias(member_name(pattern, family))
        for pattern in PATTERNS
        for family in FAMILIES
    )
    return scores_df.groupBy(*group_cols).agg(*extra_aggs, *mean_aggs)


def blend_members(means_df: DataFrame) -> DataFrame:
    """Replace the ``MEMBERS`` columns with each pattern's mean over families and the overall mean, ``target``."""
    pattern_means = {
        name: mean_of(member_name(pattern, family) for family in FAMILIES)
        for pattern, name in zip(PATTERNS, PATTERN_SCORES, strict=True)
    }
    return (
        means_df.withColumns(pattern_means)
        .drop(*MEMBERS)
        .withColumn("target", mean_of(PATTERN_SCORES))
    )
