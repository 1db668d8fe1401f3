"""Tests for exact medians over merged index pages and for page pruning during lookups."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lentigo.features import Repairs
from lentigo.operators.frames import create_local_df
from lentigo.operators.order_statistics import (
    build_pages,
    compute_page_medians,
    value_counts,
)
from lentigo.sources.order_index import OrderIndex
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table
from lentigo.sources.tiered_runs import _get_active_runs
from lentigo.streaming.medians import IncrementalImputer
from lentigo.workspace import materialize
from tests.support import get_physical_plan


def plain_median(values: list) -> tuple[int, float | None]:
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    median = (
        sorted_values[(len(sorted_values) - 1) // 2] / 2
        + sorted_values[len(sorted_values) // 2] / 2
    )
    return len(sorted_values), None if math.isnan(median) else median


def test_page_medians_are_exact_across_batches(spark, as_if_large):
    rng, n = random.Random(0), 4000
    columns = {
        "smooth": [rng.gauss() for _ in range(n)],
        "drifting": [1e9 + i / 1e3 for i in range(n)],
        "one_value_dominates": [
            rng.choice([0.0, -0.0, rng.random(), rng.random()]) for _ in range(n)
        ],
        "two_halves": [float(i % 2) * 1e308 + 1e307 for i in range(n)],
        "opposite_infinities": [math.inf, -math.inf] * (n // 2),
        "gappy": [
            rng.choice([None, math.nan, math.inf, rng.random()]) for _ in range(n)
        ],
        "single": [None] * (n - 1) + [4.0],
    }
    schema = ", ".join(
        ["batch int", *(f"{name} double" for name in [*columns, "empty"])]
    )
    df = create_local_df(
        spark,
        zip([i * i * 20 // n**2 for i in range(n)], *columns.values(), [None] * n),
        schema,
    )
    pages_df = materialize(
        build_pages(value_counts(df, [*columns, "empty"], ["batch"]), ["batch"])
    )
    actual = {
        position: (n_values, median)
        for position, n_values, median in compute_page_medians(pages_df).collect()
    }
    assert actual == dict(enumerate(map(plain_median, columns.values())))


def test_run_count_and_write_amplification_are_logarithmic():
    assert _get_active_runs(19) == {7, 15, 16, 17, 18, 19}
    run_sizes = {}
    for batch in range(4096):
        run_sizes[batch] = 1 + sum(
            run_sizes[run]
            for run in _get_active_runs(batch - 1) - _get_active_runs(batch)
        )
        assert sum(run_sizes[run] for run in _get_active_runs(batch)) == batch + 1
        assert len(_get_active_runs(batch)) <= 28
    assert sum(run_sizes.values()) < 5 * 4096


def test_index_is_compacted_and_median_lookup_prunes_pages(
    spark, tmp_path, monkeypatch, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr("lentigo.sources.tiered_runs.RUNS_PER_MERGE", 2)
    batches = np.random.default_rng(0).random((3, 10_001))
    index = OrderIndex(OutputFolder(spark, str(tmp_path)), ["x"])
    for batch_id in (0, 1, 1, 2):
        index.add(spark.createDataFrame(pa.table({"x": batches[batch_id]})), batch_id)
    assert {Path(path).parent.name for path in index.pages(2).inputFiles()} == {
        "run-1",
        "run-2",
    }

    pages = index.pages(2).toArrow().to_pylist()
    assert len(pages) < 250
    pruned_pages = [
        page if page["low"] < 0.53 and page["high"] > 0.47 else page | {"entries": []}
        for page in pages
    ]
    pq.write_table(pa.Table.from_pylist(pruned_pages), tmp_path / "emptied.parquet")
    medians_df = compute_page_medians(spark.read.parquet(f"{tmp_path}/emptied.parquet"))
    assert "GreaterThanOrEqual(high,0.4" in get_physical_plan(medians_df)
    assert medians_df.collect() == [(0, batches.size, np.median(batches))]


def test_incremental_imputation_matches_full_table_without_rereading_batches(
    spark, odd_dir, tmp_path
):
    lesions = pq.read_table(Path(odd_dir, "test_metadata.parquet"))
    for batch_id in range(2):
        imputer = IncrementalImputer(OutputFolder(spark, str(tmp_path)))
        fill_values = imputer.update(
            spark.createDataFrame(lesions[batch_id::2]), batch_id
        )
    assert fill_values == Repairs.for_scoring(
        read_table(spark, odd_dir, "test_metadata")
    )
    assert fill_values.nan and fill_values.infinity
    assert imputer.irregular(1).count() < len(lesions)
