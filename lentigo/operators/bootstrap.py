"""Cluster bootstrap of the partial ROC AUC (pAUC), using a single sort for all resamples.

Each group is weighted by the number of times each resample drew it. Rows are sorted once into range partitions
("pages"). The first pass sums the weights in each page. The second integrates each page with the trapezoidal
rule, starting from the cumulative weights of the preceding pages. Both passes are vectorized over resamples.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from lentigo.functions.draws import random_bits
from lentigo.operators.arrow import append_columns, pack_rows, to_numpy, unpack_rows
from lentigo.operators.folds import join_group_columns, count_classes
from lentigo.operators.metrics import MIN_SENSITIVITY
from lentigo.operators.ordering import with_position
from lentigo.schema import LESION_KEYS, SEED, KeyColumns
from lentigo.session import get_shuffle_partitions
from lentigo.workspace import materialize

# Page totals are collected to the driver, at 16 bytes per page and resample. Rows per page are not limited.
MAX_PAGE_TOTALS = 4_000_000
_CELLS_PER_CHUNK = 250_000
_PAGE_SUMS_SCHEMA = "page int, statistic int, sums binary"

PageKey = tuple[int, int]


def bootstrap_partial_auc(
    df: DataFrame,
    score_cols: Sequence[str],
    n_resamples: int = 1_000,
    seed: int = SEED,
    keys: KeyColumns = LESION_KEYS,
    min_sensitivity: float = MIN_SENSITIVITY,
) -> np.ndarray:
    """Return the pooled pAUC per score column and resample, or NaN where a class is missing.

    Resample 0 is the original sample. Every other resample draws the original number of groups, uniformly with
    replacement, and is shared by all ``score_cols``. Scores must not be null. ``df`` is read several times.
    """
    width = 1 + n_resamples
    stacked_df = join_group_columns(
        df, _with_resample_counts(count_classes(df, keys), width, seed, keys), keys
    ).select(
        posexplode(array(*score_cols)).alias("statistic", "score"),
        (col(keys.label) == 1).alias("positive"),
        "draws",
    )
    n_pages = max(
        1, min(get_shuffle_partitions(df.sparkSession), MAX_PAGE_TOTALS // width)
    )
    sorted_df = stacked_df.repartitionByRange(
        n_pages, "statistic", "score"
    ).sortWithinPartitions("statistic", "score")
    pages_df = materialize(sorted_df.withColumn("page", spark_partition_id()))

    totals = np.zeros((len(score_cols), 2, width))
    prefix_sums = {}
    for page, statistic, sums in sorted(
        pages_df.mapInArrow(
            partial(_compute_page_totals, width), _PAGE_SUMS_SCHEMA
        ).collect()
    ):
        prefix_sums[page, statistic] = totals[statistic].copy()
        totals[statistic] += np.frombuffer(sums).reshape(2, width)
    prefix_sums_bc = df.sparkSession.sparkContext.broadcast(prefix_sums)
    compute_areas = partial(
        _compute_page_areas,
        prefix_sums_bc,
        round(1 - min_sensitivity, 12) * totals[:, 0],
    )
    areas = np.zeros((len(score_cols), width))
    n_pairs = totals.prod(axis=1)
    for _, statistic, sums in sorted(
        pages_df.mapInArrow(compute_areas, _PAGE_SUMS_SCHEMA).collect()
    ):
        areas[statistic] += np.frombuffer(sums)
    return areas / np.where(n_pairs > 0, n_pairs, np.nan)


def _with_resample_counts(
    groups_df: DataFrame, width: int, seed: int, keys: KeyColumns
) -> DataFrame:
    """Add ``draws``, which stores the number of times the group was drawn as one byte per resample."""
    indexed_df = materialize(with_position(groups_df, [], [keys.group]))
    exploded_df = indexed_df.repartition(
        get_shuffle_partitions(groups_df.sparkSession), "position"
    ).withColumn("resample", explode(sequence(lit(0), lit(width - 1))))
    sampled_position = pmod(
        random_bits("resample", seed, "resample", "position"), "group_size"
    )
    grouped_draws = exploded_df.groupBy(
        when(col("resample") > 0, sampled_position)
        .otherwise(col("position"))
        .alias("position")
    )

    def count_draws(batch: pa.RecordBatch) -> list[pa.Array]:
        flat_indices = to_numpy(
            batch["resamples"].value_parent_indices()
        ) * width + to_numpy(batch["resamples"].flatten())
        return [
            pack_rows(
                np.bincount(flat_indices, minlength=len(batch) * width)
                .astype(np.uint8)
                .reshape(-1, width)
            )
        ]

    resamples_df = indexed_df.join(
        grouped_draws.agg(collect_list("resample").alias("resamples")).hint("merge"),
        "position",
    )
    counts_df = append_columns(
        resamples_df, count_draws, "draws binary", drop=["resamples"], max_rows=1_000
    )
    return materialize(counts_df.select(keys.group, "n_rows", "draws")).hint("merge")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[PageKey, np.ndarray, np.ndarray]]:
    """Yield the key, scores and positive/negative weights for each chunk of rows sharing a page and statistic."""
    chunk_size = max(1, _CELLS_PER_CHUNK // width)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        statistics = to_numpy(chunk["statistic"])
        is_positive = to_numpy(chunk["positive"])
        weights = (
            unpack_rows(chunk["draws"], np.uint8)[:, None]
            * np.column_stack([is_positive, ~is_positive])[..., None]
        )
        for statistic in np.unique(statistics).tolist():
            mask = statistics == statistic
            yield (chunk["page"][0].as_py(), statistic), to_numpy(chunk["score"])[
                mask
            ], weights[mask]


def _compute_page_totals(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for key, _, weights in _iter_chunks(batches, width):
        totals[key] = totals.get(key, 0) + weights.sum(axis=0, dtype=np.float64)
    yield _to_page_batch(totals)


def _compute_page_areas(
    balances: Broadcast, missable: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each page's contribution to the unnormalized pAUC, starting from its prefix sums in ``balances``.

    The ROC curve has a vertex wherever the score changes. The last vertex and running totals carry across chunks.
    """
    areas, state = {}, {}
    for key, scores, weights in _iter_chunks(batches, missable.shape[1]):
        last_score, last_vertex, running_totals = state.get(
            key, (np.nan, balances.value[key], balances.value[key])
        )
        cumulative = running_totals + np.cumsum(weights, axis=0, dtype=np.float64)
        vertices = np.concatenate(
            [
                [last_vertex],
                (cumulative - weights)[scores != np.append(last_score, scores[:-1])],
            ]
        )
        areas[key] = areas.get(key, 0) + _trapezoid_area(vertices, missable[key[1]])
        state[key] = scores[-1], vertices[-1], cumulative[-1]
    for key, (_, last_vertex, running_totals) in state.items():
        areas[key] += _trapezoid_area(
            np.array([last_vertex, running_totals]), missable[key[1]]
        )
    yield _to_page_batch(areas)


def _trapezoid_area(vertices: np.ndarray, missable: np.ndarray) -> np.ndarray:
    """Integrate over cumulative (positives, negatives) vertices up to ``missable``, the false negative limit."""
    positives_before, negatives_before = vertices[:-1].swapaxes(0, 1)
    positives, negatives = np.diff(vertices, axis=0).swapaxes(0, 1)
    clipped_positives = np.clip(missable - positives_before, 0, positives)
    return (
        clipped_positives
        * (
            negatives_before
            + negatives * clipped_positives / np.maximum(2 * positives, 1)
        )
    ).sum(axis=0)


def _to_page_batch(sums: dict[PageKey, np.ndarray]) -> pa.RecordBatch:
    key_arrays = (pa.array([key[i] for key in sums], pa.int32()) for i in (0, 1))
    return pa.record_batch(
        [*key_arrays, pa.array(map(bytes, sums.values()), pa.binary())],
        ["page", "statistic", "sums"],
    )
