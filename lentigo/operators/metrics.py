"""Partial AUC and cross-entropy loss for many models at once.

Partial AUC (pAUC) is the unnormalized area under the ROC curve and above a minimum true-positive rate.
At the default of 0.8, a perfect ranking gives 0.2, constant scores 0.02 and a reversed ranking 0. Tied
scores form one linear segment, and pAUC is null unless both classes are present.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnan,
    lit,
    max_by,
    min_by,
    when,
)

from lentigo.functions import sql
from lentigo.functions.scores import softplus
from lentigo.operators.frames import broadcast_if_small
from lentigo.operators.ordering import with_running_totals

MIN_SENSITIVITY = 0.8
POOLED_FOLD = -1
# pAUC values within this tolerance are tied, so rounding error never determines the best epoch.
TIE_TOLERANCE = 1e-9

_MAX_BROADCAST_CUTS = 4_000_000
_CLASSES = ("positives", "negatives")


def partial_auc(
    scores_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    label_col: str = "target",
    min_sensitivity: float = MIN_SENSITIVITY,
    row_means: Mapping[str, tuple[Column, Column]] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the exact ``pauc`` per group, with ``n_rows`` and ``n_positives`` counted over scored rows.

    ``row_means`` defines extra columns to compute in the same pass. Each is the mean over all rows of a
    function of the score, given as one expression for positives and one for negatives. ``n_partitions``
    overrides the session's partition count for every shuffle that can have as many rows as the input.
    """
    valid_df = _drop_missing_scores(scores_df, score_col)
    counts_df = _count_classes(
        (
            valid_df.repartition(n_partitions, *by, score_col)
            if n_partitions
            else valid_df
        ),
        [*by, score_col],
        label_col,
    )
    mean_aggs = [
        (
            F.sum(col("positives") * positive_expr + col("negatives") * negative_expr)
            / _n_rows()
        ).alias(name)
        for name, (positive_expr, negative_expr) in (row_means or {}).items()
    ]
    return _integrate_roc(
        with_running_totals(counts_df, by, [score_col], _CLASSES, n_partitions),
        by,
        min_sensitivity,
        mean_aggs,
    )


def approx_partial_auc(
    scores_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    label_col: str = "target",
    min_sensitivity: float = MIN_SENSITIVITY,
    max_error: float = 0.001,
) -> DataFrame:
    """Approximate ``partial_auc`` within ``max_error``, using a few hundred counters per group and no full sort.

    The curve is evaluated only at quantiles of the positives' scores, so the error bound holds for any
    score distribution. A bucket between two quantiles holds at most ``2 * max_error`` of the positives, and
    linear interpolation across it is off by at most half its area. The ``by`` columns must not contain nulls.
    """
    valid_df = _drop_missing_scores(scores_df, score_col)
    step = 1.5 * max_error
    probabilities = [
        min(1.0, step * i)
        for i in range(1, math.ceil((1 - min_sensitivity) / step) + 2)
    ]
    sketch = f"percentile_approx({sql.quoted(score_col)}, {sql.array(map(sql.double, probabilities))}, {math.ceil(8 / max_error)})"
    cuts_df = (
        valid_df.where(col(label_col) == 1)
        .groupBy(*by)
        .agg(expr(sketch).alias("_cuts"))
    )
    joined_df = valid_df.join(
        broadcast_if_small(cuts_df, _MAX_BROADCAST_CUTS // len(probabilities)),
        list(by),
        "left",
    )
    bucketed_df = _with_score_bucket(
        joined_df, sql.quoted(score_col), len(probabilities)
    )
    counts_df = _count_classes(bucketed_df, [*by, "_strip"], label_col)
    group_window = Window.partitionBy(*by)
    prefix_sums = {
        f"{name}_before": F.sum(name).over(group_window.orderBy("_strip")) - col(name)
        for name in _CLASSES
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in _CLASSES}
    return _integrate_roc(
        counts_df.withColumns(prefix_sums | totals), by, min_sensitivity
    )


def compute_fold_metrics(
    scores_df: DataFrame,
    by: Sequence[str],
    score_col: str = "score",
    label_col: str = "target",
) -> DataFrame:
    """Compute ``partial_auc`` per ``fold`` and, as fold -1, over all rows pooled (not the mean of the folds)."""
    exploded_df = scores_df.withColumn("fold", explode(array("fold", lit(POOLED_FOLD))))
    return partial_auc(exploded_df, [*by, "fold"], score_col, label_col)


def compare_scores(
    scores_df: DataFrame, score_cols: Sequence[str], label_col: str = "target"
) -> DataFrame:
    """Run ``compute_fold_metrics`` on several score columns, identified by ``score_name`` in the result."""
    unpivoted_df = scores_df.unpivot(
        ["fold", label_col], list(score_cols), "score_name", "_score"
    )
    return compute_fold_metrics(unpivoted_df, ["score_name"], "_score", label_col)


def loss_and_auc(
    scores_df: DataFrame,
    by: Sequence[str],
    margin_col: str = "margin",
    label_col: str = "target",
) -> DataFrame:
    """Compute ``partial_auc`` and ``loss``, the mean unclipped cross-entropy, from a logit difference."""
    loss = (softplus(-col(margin_col)), softplus(col(margin_col)))
    return partial_auc(scores_df, by, margin_col, label_col, row_means={"loss": loss})


def select_best_and_last_epoch(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each model's best and last epoch with their pAUC, given one ``pauc`` per model and ``epoch``.

    Ties go to the earliest epoch. The best epoch is null if every ``pauc`` is null.
    """
    is_best = col("pauc") >= F.max("pauc").over(Window.partitionBy(*by)) - TIE_TOLERANCE
    return (
        metrics_df.withColumn("_best", when(is_best, col("epoch")))
        .groupBy(*by)
        .agg(
            count("*").cast("int").alias("n_epochs"),
            F.min("_best").alias("best_epoch"),
            min_by("pauc", "_best").alias("best_pauc"),
            F.max("epoch").alias("last_epoch"),
            max_by("pauc", "epoch").alias("last_pauc"),
        )
    )


def _drop_missing_scores(scores_df: DataFrame, score_col: str) -> DataFrame:
    return scores_df.where(col(score_col).isNotNull() & ~isnan(score_col))


def _count_classes(df: DataFrame, by: Sequence[str], label_col: str) -> DataFrame:
    is_positive = col(label_col) == 1
    return df.groupBy(*by).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )


def _n_rows() -> Column:
    return expr("sum(positives + negatives)")


def _integrate_roc(
    segments_df: DataFrame,
    by: Sequence[str],
    min_sensitivity: float,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Apply the trapezoidal rule from the lowest score up to the maximum allowed false-negative rate."""
    max_fnr = sql.double(round(1 - min_sensitivity, 12))
    width = f"least(positives, {max_fnr} * positives_total - positives_before)"
    trapezoid = f"IF({width} > 0, {width} * (negatives_before + negatives * {width} / (2 * positives)), 0)"
    n_pairs = "CAST(sum(positives) AS DOUBLE) * sum(negatives)"
    return segments_df.groupBy(*by).agg(
        _n_rows().alias("n_rows"),
        F.sum("positives").alias("n_positives"),
        *extra_aggs,
        expr(
            f"IF({n_pairs} > 0, least(sum({trapezoid}) / ({n_pairs}), {max_fnr}), NULL) AS pauc"
        ),
    )


def _with_score_bucket(df: DataFrame, score_sql: str, n_cuts: int) -> DataFrame:
    """Add the bucket index ``_strip`` by binary search in the sorted ``_cuts``: odd if equal to a cut, else even."""
    df = sql.with_expressions(df, {"_below": "0"})
    for bit in reversed(range(n_cuts.bit_length())):
        search_step = f"IF(get(_cuts, _below + {2**bit - 1}) < {score_sql}, _below + {2**bit}, _below)"
        df = sql.with_expressions(df, {"_below": search_step})
    return sql.with_expressions(
        df, {"_strip": f"2 * _below + IF(get(_cuts, _below) = {score_sql}, 1, 0)"}
    )
