"""Medians and quantiles of many columns at once, without collecting any column into a single task.

Spark's built-in ``median`` holds every distinct value of a column in one task. This module builds a
histogram with a bounded number of bins and refines only the bin containing the median. Each pass is a
map-side aggregation; two or three are enough for millions of rows, and no column needs many more.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr, get, lit, sort_array

from lentigo.functions import sql
from lentigo.functions.ieee import is_finite
from lentigo.operators.arrow import to_numpy
from lentigo.operators.frames import create_local_df
from lentigo.workers import releasing, settle_worker
from lentigo.workspace import materialize, ship_package

# The first pass uses 32 bins per power of two that a column spans, which bounds the data collected to the driver.
_SIGNIFICANT_BITS = 6
_BINS_PER_REFINEMENT = 65_536
_SIGNIFICANT_BITS_OF_CUTS = 7
# Spark keeps about this many sketches per task in a hash table before falling back to sort-based aggregation.
_SKETCH_GROUPS = 100


@dataclass(frozen=True)
class ColumnProfile:
    """Value, null, NaN and infinity counts for a column. Both ``n_values`` and the median include infinities."""

    n_values: int
    n_null: int
    n_nan: int
    n_infinite: int
    median: float | None = None

    @property
    def middle_ranks(self) -> tuple[int, int]:
        """The zero-based ranks of the two values whose mean is the median."""
        return (self.n_values - 1) // 2, self.n_values // 2


class _Bin(NamedTuple):
    """A histogram bin of ``n`` values from ``low`` to ``high``. ``below`` counts the column's smaller values."""

    n: int
    low: float | None
    high: float | None
    below: int = 0

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bin, or None if the bin's bounds do not determine it."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.n - 1 else None


# Maps each column to a rank whose value is still unknown and the bin that contains it.
_UnresolvedBins = dict[str, tuple[int, _Bin]]


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    needs_median: Callable[[ColumnProfile], bool] = lambda profile: True,
) -> dict[str, ColumnProfile]:
    """Profile each column and compute the exact median of those that satisfy ``needs_median``.

    The median is None if there are no values or the middle two are -inf and +inf. ``df`` is scanned
    several times and must be deterministic.
    """
    cells = _cells(df, sql.double_array(columns))
    bins = _collect_bins(
        _build_histogram(cells, _coarse_bin("value", _SIGNIFICANT_BITS)), columns
    )
    return _refine_profiles(
        bins, lambda open_bins: _cells(df, sql.double_array(open_bins)), needs_median
    )


def compute_training_medians(
    df: DataFrame, vector_col: str, size: int, n_folds: int
) -> list[list[float | None]]:
    """For each fold and array element, compute the exact median of the finite values outside that ``fold``.

    Uses the same algorithm as ``profile_columns``, with all folds sharing each pass. A median is None
    if there are no values.
    """
    keys = {
        f"{fold}/{entry}": (fold, entry)
        for fold in range(n_folds)
        for entry in range(size)
    }
    cells = df.selectExpr(
        "fold", f"posexplode({sql.quoted(vector_col)}) AS (entry, value)"
    ).where(is_finite("value"))
    coarse_bin = expr(_coarse_bin("value", _SIGNIFICANT_BITS)).alias("bin")
    training_bins_df = (
        cells.groupBy("fold", "entry", coarse_bin)
        .agg(*map(expr, ["count(*) AS n", "min(value) AS low", "max(value) AS high"]))
        .selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS held_out")
        .where("fold != held_out")
        .groupBy(expr(f"held_out * {size} + entry").alias("position"), "bin")
        .agg(*map(expr, ["sum(n) AS n", "min(low) AS low", "max(high) AS high"]))
    )

    def select_cells(open_bins: _UnresolvedBins) -> DataFrame:
        lookup_rows = [
            (position, *keys[name]) for position, name in enumerate(open_bins)
        ]
        lows = [math.inf] * size
        highs = [-math.inf] * size
        for (*_, entry), (_, open_bin) in zip(
            lookup_rows, open_bins.values(), strict=True
        ):
            lows[entry], highs[entry] = min(lows[entry], open_bin.low), max(
                highs[entry], open_bin.high
            )
        low, high = (
            f"{sql.array(map(sql.double, bounds))}[entry]" for bounds in (lows, highs)
        )
        lookup_df = broadcast(
            create_local_df(
                df.sparkSession, lookup_rows, "position int, held_out int, entry int"
            )
        )
        return (
            cells.where(f"value >= {low} AND value <= {high}")
            .join(lookup_df, "entry")
            .where("fold != held_out")
        )

    profiles = _refine_profiles(
        _collect_bins(training_bins_df.drop("bin"), list(keys)),
        select_cells,
        lambda profile: True,
    )
    return [
        [profiles[f"{fold}/{entry}"].median for entry in range(size)]
        for fold in range(n_folds)
    ]


def _refine_profiles(
    bins: dict[str, list[_Bin]],
    select_cells: Callable[[_UnresolvedBins], DataFrame],
    needs_median: Callable[[ColumnProfile], bool],
) -> dict[str, ColumnProfile]:
    """Refine each column's bins until its median is known.

    ``select_cells`` returns the values of the unresolved columns, with ``position`` indexing those columns.
    """
    profiles = {
        name: _profile_from_bins(column_bins) for name, column_bins in bins.items()
    }
    pending = {
        name: _with_cumulative_counts(bins[name])
        for name, p in profiles.items()
        if p.n_values and needs_median(p)
    }
    while pending:
        # Adjacent ranks in different bins both lie on a bin boundary, so a column has at most one unresolved bin.
        open_bins = {}
        for name, candidates in pending.items():
            rank_bins = [
                (r, b)
                for r in profiles[name].middle_ranks
                for b in candidates
                if 0 <= r - b.below < b.n
            ]
            middle_values = [rank_bin.value_at(rank) for rank, rank_bin in rank_bins]
            if None in middle_values:
                open_bins[name] = rank_bins[0]
            else:
                profiles[name] = replace(
                    profiles[name], median=_midpoint(*middle_values)
                )
        pending = _refine(select_cells(open_bins), open_bins) if open_bins else {}
    return profiles


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate every column's median in one pass, returning ``column_name``, ``n_values`` and ``median``.

    Columns are unpivoted into several value columns (lanes), so the aggregation has few groups with a few sketches each.
    """
    n_lanes = math.ceil(len(columns) / _SKETCH_GROUPS)
    lanes = [f"lane_{lane}" for lane in range(n_lanes)]
    accuracy = math.ceil(2 / rank_error)
    exploded_df = df.selectExpr(f"{sql.double_array(columns)} AS cells").selectExpr(
        "cells", f"explode(sequence(0, {len(columns) - 1}, {n_lanes})) AS start"
    )
    sketches = (
        f"struct(count({lane}) AS n_values, percentile_approx({lane}, 0.5, {accuracy}) AS median)"
        for lane in lanes
    )
    return (
        exploded_df.selectExpr(
            "start",
            *(f"get(cells, start + {i}) AS {lane}" for i, lane in enumerate(lanes)),
        )
        .groupBy("start")
        .agg(expr(sql.array(sketches)).alias("sketches"))
        .selectExpr("start", "posexplode(sketches) AS (lane, sketch)")
        .select(
            get(lit(list(columns)), expr("start + lane")).alias("column_name"),
            "sketch.*",
        )
        .where("column_name IS NOT NULL")
    )


def compute_quantile_cuts(
    df: DataFrame, vector_col: str, size: int, n_cuts: int
) -> list[list[float]]:
    """For each element of an array column, select up to ``n_cuts`` of its values as equal-frequency cut points.

    All rows are used, and the result is independent of row order and partitioning. Any bin that holds
    differing values and more than one quantile's share of them is subdivided until none remains, so
    tightly clustered values and values far from zero are handled equally well.
    """
    coarse_bin = _coarse_bin("value", _SIGNIFICANT_BITS_OF_CUTS)

    def with_coarse_bin(cells: DataFrame) -> DataFrame:
        return cells.where(is_finite("value")).withColumn("coarse", expr(coarse_bin))

    total = "sum(n) OVER (PARTITION BY position)"
    bins_df = _coarse_histogram(df, vector_col)
    while True:
        bins_df = materialize(
            bins_df.selectExpr(
                "*", f"low < high AND n * {n_cuts} > {total} AS is_crowded"
            )
        )
        oversized_df = bins_df.where("is_crowded")
        positions = sorted(
            {row.position for row in oversized_df.select("position").collect()}
        )
        if not positions:
            break
        cells = with_coarse_bin(_cells_at(df, sql.quoted(vector_col), positions))
        # Each element has fewer than n_cuts oversized bins, which bounds the broadcast size.
        ranges_df = oversized_df.withColumn(
            "coarse", expr(_coarse_bin("low", _SIGNIFICANT_BITS_OF_CUTS))
        )
        in_range_df = cells.join(broadcast(ranges_df), ["position", "coarse"]).where(
            "value BETWEEN low AND high"
        )
        refined_df = _build_histogram(
            in_range_df,
            f"struct(low, floor((value - low) / (high - low) * {2 * n_cuts}))",
        )
        bins_df = (
            bins_df.where("NOT is_crowded").drop("is_crowded").unionByName(refined_df)
        )
    n_below = "sum(n) OVER (PARTITION BY position ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    quantiles_df = bins_df.selectExpr(
        "*", f"ceil({n_below} * {n_cuts} / {total}) AS part"
    )
    cuts_df = (
        quantiles_df.where("part > 0")
        .groupBy("position", "part")
        .agg(F.min("low").alias("cut"))
    )
    cuts_by_position = dict(
        cuts_df.groupBy("position").agg(sort_array(collect_list("cut"))).collect()
    )
    return [cuts_by_position.get(position, []) for position in range(size)]


def _coarse_histogram(df: DataFrame, vector_col: str) -> DataFrame:
    """Like ``_build_histogram`` on the finite values, but pre-aggregated per batch so Spark groups bins, not values."""
    ship_package(df.sparkSession)
    vectors_df = df.selectExpr(
        f"CAST({sql.quoted(vector_col)} AS ARRAY<DOUBLE>) AS values"
    )
    partial_counts_df = vectors_df.mapInArrow(
        releasing(_count_coarse_bins), "position int, n long, low double, high double"
    )
    grouped = partial_counts_df.groupBy(
        "position", expr(_coarse_bin("low", _SIGNIFICANT_BITS_OF_CUTS)).alias("bin")
    )
    return grouped.agg(
        *map(expr, ["sum(n) AS n", "min(low) AS low", "max(high) AS high"])
    ).drop("bin")


def _count_coarse_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count, min and max of the finite values in each ``_coarse_bin``, per batch and position."""
    settle_worker()
    for batch in batches:
        lengths = to_numpy(batch["values"].value_lengths().fill_null(0))
        matrix = np.full((len(batch), lengths.max(initial=0)), np.nan)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = to_numpy(
            batch["values"].flatten()
        )
        histograms = []
        for position, column in enumerate(map(np.sort, matrix.T)):
            if len(values := column[np.isfinite(column)]):
                clamped = values.clip(-1e290, 1e290)
                scaled = clamped * (2 ** (53 - _SIGNIFICANT_BITS_OF_CUTS) + 1)
                starts = np.flatnonzero(
                    np.diff((scaled - (scaled - clamped)) / np.pi, prepend=-np.inf)
                )
                n = np.diff(starts, append=len(values))
                histograms.append(
                    (
                        np.full(len(n), position, np.int32),
                        n,
                        values[starts],
                        values[starts + n - 1],
                    )
                )
        if histograms:
            columns = [
                np.concatenate(chunks) for chunks in zip(*histograms, strict=True)
            ]
            yield pa.record_batch(columns, names=["position", "n", "low", "high"])


def _cells(df: DataFrame, array_sql: str) -> DataFrame:
    return df.selectExpr(f"posexplode({array_sql}) AS (position, value)")


def _cells_at(df: DataFrame, array_sql: str, positions: Sequence[int]) -> DataFrame:
    exploded_df = df.selectExpr(
        f"{array_sql} AS cells",
        f"explode({sql.array(map(str, positions))}) AS position",
    )
    return exploded_df.selectExpr("position", "get(cells, position) AS value")


def _coarse_bin(value: str, bits: int) -> str:
    """Return SQL for a bin key: ``value`` rounded to ``bits`` significant bits by order-preserving Veltkamp splitting.

    Dividing by pi repopulates the low-order bits, the only ones that Spark's fast hash map uses.
    """
    clamped = f"least(greatest({value}, -1e290D), 1e290D)"
    scaled = f"{clamped} * {sql.double(2 ** (53 - bits) + 1)}"
    return (
        f"IF({is_finite(value)}, ({scaled} - ({scaled} - {clamped})) / pi(), {value})"
    )


def _build_histogram(cells: DataFrame, bin_sql: str) -> DataFrame:
    """Compute the count ``n`` and the bounds ``low`` and ``high`` per position and bin. Null and NaN get their own bins."""
    grouped = cells.groupBy("position", expr(bin_sql).alias("bin"))
    return grouped.agg(
        *map(expr, ["count(*) AS n", "min(value) AS low", "max(value) AS high"])
    ).drop("bin")


def _collect_bins(
    histogram_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[_Bin]]:
    bins = {name: [] for name in columns}
    for position, *fields in zip(
        *histogram_df.toArrow().to_pydict().values(), strict=True
    ):
        bins[columns[position]].append(_Bin(*fields))
    return bins


def _profile_from_bins(bins: list[_Bin]) -> ColumnProfile:
    non_null_bins = [b for b in bins if b.low is not None]
    return ColumnProfile(
        n_values=sum(b.n for b in non_null_bins if not math.isnan(b.low)),
        n_null=sum(b.n for b in bins if b.low is None),
        n_nan=sum(b.n for b in non_null_bins if math.isnan(b.low)),
        n_infinite=sum(b.n for b in non_null_bins if math.isinf(b.low)),
    )


def _with_cumulative_counts(bins: list[_Bin]) -> list[_Bin]:
    sorted_bins = sorted(
        (b for b in bins if b.low is not None and not math.isnan(b.low)),
        key=lambda b: b.low,
    )
    return [
        b._replace(below=end - b.n)
        for b, end in zip(
            sorted_bins, accumulate(b.n for b in sorted_bins), strict=True
        )
    ]


def _refine(cells: DataFrame, open_bins: _UnresolvedBins) -> dict[str, list[_Bin]]:
    """Split each unresolved bin into equal-width sub-bins and collect those containing the target rank or the next."""
    literals = [
        (f"{rank}L", f"{b.below}L", sql.double(b.low), sql.double(b.high))
        for rank, b in open_bins.values()
    ]
    rank, offset, low, high = (
        f"{sql.array(per_column)}[position]"
        for per_column in zip(*literals, strict=True)
    )
    in_range_df = cells.where(f"value >= {low} AND value <= {high}")
    sub_bins_df = _build_histogram(
        in_range_df,
        f"floor((value - {low}) / ({high} - {low}) * {_BINS_PER_REFINEMENT})",
    )
    ranked_df = sub_bins_df.selectExpr(
        "*", f"{offset} + sum(n) OVER (PARTITION BY position ORDER BY low) - n AS below"
    )
    return _collect_bins(
        ranked_df.where(f"below <= {rank} + 1 AND below + n > {rank}"), list(open_bins)
    )


def _midpoint(lower: float, upper: float) -> float | None:
    midpoint = lower if lower == upper else lower / 2 + upper / 2
    return None if math.isnan(midpoint) else midpoint
