"""Tests that medians and quantile cuts avoid redundant passes over wide vectors."""

import math
from statistics import median

import numpy as np

from lentigo.functions.ieee import is_finite
from lentigo.operators import quantiles
from lentigo.operators.frames import create_local_df


def test_training_medians_are_exact_and_share_passes_across_folds(spark, monkeypatch):
    rng = np.random.default_rng(0)
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [
        (
            i % 3,
            [
                1e6 + rng.random(),
                rng.normal() if i % 5 else invalid_values[i % 4],
                None if i % 3 else 1.0 * i,
            ],
        )
        for i in range(1_001)
    ]
    refine_calls = []
    original_refine = quantiles._refine
    monkeypatch.setattr(
        quantiles,
        "_refine",
        lambda *args: refine_calls.append(1) or original_refine(*args),
    )
    actual = quantiles.compute_training_medians(
        create_local_df(spark, rows, "fold int, values array<double>"), "values", 3, 3
    )
    for held_out, idx in np.ndindex(3, 3):
        train_values = [
            values[idx]
            for fold, values in rows
            if fold != held_out and values[idx] not in invalid_values
        ]
        assert actual[held_out][idx] == (median(train_values) if train_values else None)
    assert len(refine_calls) <= 2


def test_cut_refinement_rescans_only_features_with_clustered_values(spark, monkeypatch):
    rescanned = []
    original_cells_at = quantiles._cells_at
    monkeypatch.setattr(
        quantiles,
        "_cells_at",
        lambda *args: rescanned.append(args[2]) or original_cells_at(*args),
    )
    df = spark.range(1_000).selectExpr("array(double(id % 2), 1e9D + id, 5D) AS values")
    binary_cuts, clustered_cuts, constant_cuts = quantiles.compute_quantile_cuts(
        df, "values", 3, 10
    )
    assert rescanned == [[1]] and (binary_cuts, constant_cuts) == ([1.0], [])
    assert np.diff([1e9, *clustered_cuts, 1e9 + 1_000]).max() <= 150


def test_preaggregated_histogram_matches_exploded_histogram(spark):
    rng = np.random.default_rng(0)
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, 1e308, -1e295]
    rows = [
        (
            [rng.normal(), edge_cases[i % 9], rng.lognormal(0, 30), i / 256, None][
                : i % 7
            ],
        )
        for i in range(3_000)
    ]
    vectors_df = create_local_df(spark, [*rows, (None,)], "values array<double>")
    cells_df = quantiles._cells(vectors_df, "values").where(is_finite("value"))
    expected = quantiles._build_histogram(
        cells_df, quantiles._coarse_bin("value", quantiles._SIGNIFICANT_BITS_OF_CUTS)
    )
    assert sorted(
        quantiles._coarse_histogram(vectors_df, "values").collect()
    ) == sorted(expected.collect())
    assert quantiles.compute_quantile_cuts(
        vectors_df.where("values IS NULL"), "values", 2, 10
    ) == [[], []]
