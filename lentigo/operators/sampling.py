"""Reproducible downsampling of the majority class.

Input rows must include their group's ``n_negatives`` and, for fold-aware operators, its ``fold``;
see ``lentigo.operators.folds``. In the output of those operators, ``fold`` identifies the model that
trains on the row, which is never the row's own fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    flatten,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from lentigo.functions.draws import random_fraction, random_index
from lentigo.operators.folds import training_folds
from lentigo.operators.frames import ensure_parallelism
from lentigo.operators.ordering import with_position, with_random_position
from lentigo.schema import (
    LESION_KEYS,
    N_EPOCHS,
    N_FOLDS,
    N_SETS,
    NEGATIVE_CAP,
    SEED,
    KeyColumns,
)
from lentigo.workspace import materialize


def shuffle(
    df: DataFrame, seed: int = SEED, keys: KeyColumns = LESION_KEYS
) -> DataFrame:
    """Add ``position``, a random permutation of 0 to n - 1."""
    return with_random_position(
        df, [], random_fraction("shuffle", seed, keys.row), keys.row
    ).drop("group_size")


def downsample_negatives(
    df: DataFrame,
    seed: int | Column = SEED,
    cap: int = NEGATIVE_CAP,
    per: Sequence[str] = (),
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Sample ``cap`` negatives per group, or all if there are fewer, numbered from 1 in ``slot``.

    Each combination of the ``per`` columns is sampled separately.
    """
    candidates_df = df.withColumn("_lot", _lot(seed, keys)).where(
        _is_sample_candidate(cap, keys)
    )
    slot = row_number().over(
        Window.partitionBy(*per, keys.group).orderBy("_lot", keys.row)
    )
    return candidates_df.withColumn("slot", slot).where(col("slot") <= cap).drop("_lot")


def with_sample_flag(
    df: DataFrame,
    seed: int = SEED,
    cap: int = NEGATIVE_CAP,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Keep all rows and add ``in_sample``: true for positives and for rows that ``downsample_negatives`` selects."""
    is_candidate = _is_sample_candidate(cap, keys)
    # Each non-candidate row gets its own window partition, which spreads a hot group across all tasks.
    sample_window = Window.partitionBy(
        keys.group, when(~is_candidate, col(keys.row))
    ).orderBy("_lot", keys.row)
    in_sample = (col(keys.label) == 1) | (
        is_candidate & (row_number().over(sample_window) <= cap)
    )
    return (
        df.withColumn("_lot", _lot(seed, keys))
        .withColumn("in_sample", in_sample)
        .drop("_lot")
    )


def sample_size(cap: int = NEGATIVE_CAP) -> Column:
    """Return a group's row count after downsampling, computed from its class counts."""
    return col("n_positives") + least("n_negatives", lit(cap))


def sample_epochs(
    df: DataFrame,
    n_epochs: int = N_EPOCHS,
    cap: int = NEGATIVE_CAP,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Return the training rows per ``fold`` and ``epoch``: all positives and a fresh capped sample of negatives."""
    always_sampled = _is_always_sampled(cap, keys)
    resampled_df = _sample_negatives_per_epoch(
        df.where(~always_sampled), n_epochs, cap, n_folds, keys
    ).drop("slot")
    return _explode_folds_and_epochs(
        df.where(always_sampled), n_epochs, n_folds
    ).unionByName(resampled_df)


def plan_epochs(
    df: DataFrame,
    n_epochs: int = N_EPOCHS,
    cap: int = NEGATIVE_CAP,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Return the rows of ``sample_epochs`` with their shuffled ``position`` in the epoch and the ``epoch_size``.

    ``slot`` numbers the sampled rows of each group and class from 1, ordered by ID. Rows that are always
    sampled are numbered once, before they are replicated for each fold and epoch.
    """
    always_sampled = _is_always_sampled(cap, keys)
    ranked_df = with_position(
        df.where(always_sampled), [keys.group, keys.label], [keys.row]
    )
    always_sampled_df = ranked_df.select(
        *df.columns, (col("position") + 1).alias("slot")
    )
    slot_window = Window.partitionBy("fold", "epoch", keys.group).orderBy(keys.row)
    resampled_df = _sample_negatives_per_epoch(
        df.where(~always_sampled), n_epochs, cap, n_folds, keys
    ).withColumn("slot", row_number().over(slot_window))
    sampled_df = _explode_folds_and_epochs(
        ensure_parallelism(materialize(always_sampled_df)), n_epochs, n_folds
    ).unionByName(materialize(resampled_df))
    sort_key = random_fraction("epoch order", _epoch_seed(), keys.row)
    shuffled_df = with_random_position(
        sampled_df, ["fold", "epoch"], sort_key, keys.row
    )
    return shuffled_df.withColumnRenamed("group_size", "epoch_size")


def shard_negatives(
    df: DataFrame,
    n_sets: int = N_SETS,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Randomly assign each of a fold's training negatives to exactly one shard, ``set_no``."""
    negatives_df = df.where(col(keys.label) == 0).withColumn(
        "fold", explode(training_folds(n_folds))
    )
    return negatives_df.withColumn("set_no", _shard(col("fold"), n_sets, seed, keys))


def balanced_set_memberships(
    n_sets: int = N_SETS,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> Column:
    """Return the (fold, set_no) pairs that train on a row: all sets for a positive, its shard for a negative."""

    def get_fold_memberships(fold: Column) -> Column:
        all_sets = sequence(lit(0), lit(n_sets - 1))
        set_numbers = when(col(keys.label) == 1, all_sets).otherwise(
            array(_shard(fold, n_sets, seed, keys))
        )
        return transform(
            set_numbers,
            lambda set_no: struct(fold.alias("fold"), set_no.alias("set_no")),
        )

    return flatten(transform(training_folds(n_folds), get_fold_memberships))


def balance_sets(
    df: DataFrame,
    n_sets: int = N_SETS,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Return one row per ``balanced_set_memberships`` entry. ``copy_no`` distinguishes the copies of a positive."""
    memberships_df = df.withColumn(
        "_set", explode(balanced_set_memberships(n_sets, seed, n_folds, keys))
    )
    copy_no = when(col(keys.label) == 1, col("_set.set_no")).otherwise(0)
    columns = {
        "fold": col("_set.fold"),
        "set_no": col("_set.set_no"),
        "copy_no": copy_no,
    }
    return memberships_df.withColumns(columns).drop("_set")


def shard_epochs(
    df: DataFrame,
    n_epochs: int = N_EPOCHS,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
    keys: KeyColumns = LESION_KEYS,
) -> DataFrame:
    """Assign positives to every epoch and each negative to exactly one; an uncapped alternative to ``sample_epochs``."""
    return (
        balance_sets(df, n_epochs, seed, n_folds, keys)
        .drop("copy_no")
        .withColumnRenamed("set_no", "epoch")
    )


def _lot(seed: int | Column, keys: KeyColumns) -> Column:
    """Return a row's random sampling key. Each group keeps the negatives with the lowest keys."""
    return random_fraction("cap", seed, keys.row)


def _is_sample_candidate(cap: int, keys: KeyColumns) -> Column:
    """Return a pre-filter for the negatives whose sampling key is low enough to be worth ranking.

    About ``2 * cap + 200`` negatives per group pass, however large the group is. By the Chernoff bound,
    the probability that fewer than ``cap`` pass is below 1e-40, so ranking the candidates selects the
    same rows as ranking all negatives.
    """
    return (col(keys.label) == 0) & (col("_lot") * col("n_negatives") < 2 * cap + 200)


def _is_always_sampled(cap: int, keys: KeyColumns) -> Column:
    return (col(keys.label) == 1) | (col("n_negatives") <= cap)


def _epoch_seed() -> Column:
    return 10 * col("epoch") + col("fold")


def _explode_folds_and_epochs(df: DataFrame, n_epochs: int, n_folds: int) -> DataFrame:
    per_fold_df = df.withColumn("fold", explode(training_folds(n_folds)))
    return per_fold_df.withColumn("epoch", explode(sequence(lit(0), lit(n_epochs - 1))))


def _sample_negatives_per_epoch(
    df: DataFrame, n_epochs: int, cap: int, n_folds: int, keys: KeyColumns
) -> DataFrame:
    return downsample_negatives(
        _explode_folds_and_epochs(df, n_epochs, n_folds),
        _epoch_seed(),
        cap,
        ["fold", "epoch"],
        keys,
    )


def _shard(fold: Column, n_sets: int, seed: int, keys: KeyColumns) -> Column:
    return random_index(n_sets, "shard", seed, fold, keys.row)
