"""Stratified group k-fold assignment: each group stays in one fold and the rare class is balanced across folds."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
)

from lentigo.functions.draws import random_bits
from lentigo.operators.ordering import with_position
from lentigo.operators.skew import HotGroups
from lentigo.schema import LESION_KEYS, N_FOLDS, KeyColumns
from lentigo.workspace import materialize, ship_package

HANDS_PER_TASK = 20_000


def count_classes(df: DataFrame, keys: KeyColumns = LESION_KEYS) -> DataFrame:
    """Return one row per group with ``n_rows``, ``n_positives`` and ``n_negatives``."""
    return df.groupBy(keys.group).agg(
        count("*").alias("n_rows"),
        count_if(col(keys.label) == 1).alias("n_positives"),
        count_if(col(keys.label) == 0).alias("n_negatives"),
    )


def assign_round_robin_folds(
    groups_df: DataFrame, n_folds: int = N_FOLDS, keys: KeyColumns = LESION_KEYS
) -> DataFrame:
    """Add a deterministic ``fold`` column to the output of ``count_classes``.

    Groups are sorted by positive count, then row count, both descending, and assigned in serpentine order:
    0, 1, ..., 4, 4, ..., 1, 0.
    """
    ranked_df = with_position(
        groups_df, [], [desc("n_positives"), desc("n_rows"), keys.group]
    )
    cycle_index = col("position") % (2 * n_folds)
    return ranked_df.select(
        *groups_df.columns,
        least(cycle_index, 2 * n_folds - 1 - cycle_index).cast("int").alias("fold"),
    )


def assign_stratified_folds(
    groups_df: DataFrame,
    seeds: Sequence[int],
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Replicate the output of ``count_classes`` for each ``split_seed`` and add a seed-dependent ``fold``.

    Groups are sorted by positive count, with ties broken randomly, and split into blocks of ``n_folds``. Each
    fold gets one group per block, so positive counts across folds differ by at most the largest count in any
    group. Within a block the largest group goes to the smallest fold, so row counts across folds also differ
    by at most the size of the largest group.
    """
    splits_df = groups_df.withColumn(
        "split_seed", explode(lit(list(seeds)).cast("array<long>"))
    )
    tiebreaker = random_bits("fold", col("split_seed"), keys.group)
    ranked_df = with_position(
        splits_df, ["split_seed"], [desc("n_positives"), tiebreaker, keys.group]
    )
    ship_package(groups_df.sparkSession)
    assigned_df = _assign_balanced_folds(
        ranked_df.drop("group_size"), ranked_df.count() // len(seeds), n_folds
    )
    return assigned_df.drop("position")


def join_group_columns(
    df: DataFrame, groups_df: DataFrame, keys: KeyColumns = LESION_KEYS
) -> DataFrame:
    """Join group-level columns, such as the ``count_classes`` counts and the fold, onto each row."""
    return HotGroups.of_sizes(groups_df, "n_rows", keys).join(df, groups_df)


def with_round_robin_folds(
    df: DataFrame, n_folds: int = N_FOLDS, keys: KeyColumns = LESION_KEYS
) -> DataFrame:
    """Add each row's group-level class counts and its fold from ``assign_round_robin_folds``."""
    return join_group_columns(
        df, assign_round_robin_folds(count_classes(df, keys), n_folds, keys), keys
    )


def fold_sizes(groups_df: DataFrame) -> DataFrame:
    """Count the groups, rows, positives and negatives in each fold."""
    totals = (
        F.sum(name).alias(name) for name in ("n_rows", "n_positives", "n_negatives")
    )
    return groups_df.groupBy("fold").agg(count("*").alias("n_groups"), *totals)


def training_folds(n_folds: int = N_FOLDS) -> Column:
    """Return an array of the folds whose models train on a row: all except the row's own ``fold``."""
    return array(*(expr(f"IF(fold > {i}, {i}, {i + 1})") for i in range(n_folds - 1)))


def _assign_balanced_folds(
    items_df: DataFrame, n_items: int, n_folds: int
) -> DataFrame:
    """Assign items to folds, balancing ``n_rows``. Every ``n_folds`` consecutive ``position`` values form a block.

    Each task packs up to ``HANDS_PER_TASK`` blocks into ``n_folds`` bins. A task's bins then form one block
    at the next level of recursion, until a single task remains.
    """
    items_per_task = HANDS_PER_TASK * n_folds
    n_tasks = math.ceil(n_items / items_per_task)
    chunked_df = items_df.withColumns(
        {"_task": expr(f"position DIV {items_per_task}"), "_pile": lit(0)}
    )
    binned_df = chunked_df.groupBy("split_seed", "_task").applyInPandas(
        lambda pdf: _pack_bins(pdf, n_folds), chunked_df.schema
    )
    if n_tasks <= 1:
        return binned_df.drop("_task").withColumnRenamed("_pile", "fold")
    binned_df = materialize(
        binned_df.withColumn("_pile", col("_task") * n_folds + col("_pile")).drop(
            "_task"
        )
    )
    bins_df = binned_df.groupBy("split_seed", col("_pile").alias("position")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    folds_df = _assign_balanced_folds(bins_df, n_tasks * n_folds, n_folds).select(
        "split_seed", col("position").alias("_pile"), "fold"
    )
    return binned_df.join(folds_df, ["split_seed", "_pile"]).drop("_pile")


def _pack_bins(pdf: pd.DataFrame, n_bins: int) -> pd.DataFrame:
    """Greedily assign each block's items, largest first, to the least-loaded bins, most uneven blocks first."""
    pdf = pdf.sort_values("position")
    blocks = np.pad(pdf["n_rows"].to_numpy(), (0, -len(pdf) % n_bins)).reshape(
        -1, n_bins
    )
    largest_first = np.argsort(-blocks, kind="stable")
    bin_ids = np.empty(blocks.shape, np.int32)
    loads = np.zeros(n_bins, np.int64)
    for block_idx in np.argsort(-np.ptp(blocks, axis=1), kind="stable"):
        bin_ids[block_idx, largest_first[block_idx]] = np.argsort(loads, kind="stable")
        loads[bin_ids[block_idx]] += blocks[block_idx]
    bin_permutation = np.random.default_rng(
        abs(int(pdf["split_seed"].iloc[0]))
    ).permutation(n_bins)
    return pdf.assign(_pile=bin_permutation[bin_ids].ravel()[: len(pdf)])
