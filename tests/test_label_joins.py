"""Tests that label tables with many rows are shuffle-joined to scores, regardless of file size."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lentigo.plans import evaluation
from lentigo.schema import CLINIC, FAMILIES, PATTERNS
from lentigo.workspace import materialize
from tests.support import assert_same_rows, to_rows


@pytest.fixture
def scored_lesions(tmp_path):
    """Write 100 synthetic lesions, each with a synthetic score per pattern and family, and return the directory."""
    keys = product(range(100), PATTERNS, FAMILIES)
    rows = [
        (n, str(lesion), *model, 0, 0, n * 37 % 101 / 100, n)
        for n, (lesion, *model) in enumerate(keys)
    ]
    columns = [
        "record_id",
        "image_id",
        "pattern",
        "family",
        "set_no",
        "fold",
        "score",
        "logged_at",
    ]
    pq.write_table(
        pa.table([*map(list, zip(*rows, strict=True))], columns),
        tmp_path / "model_scores.parquet",
    )
    categories = dict.fromkeys(
        [CLINIC, "tbp_tile_type", "tbp_lv_location_simple"], "any"
    )
    lesions = [
        {"image_id": str(n), "patient_id": str(n // 5), "target": n % 2} | categories
        for n in range(100)
    ]
    pq.write_table(pa.Table.from_pylist(lesions), tmp_path / "train_metadata.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", [evaluation.blend_comparison, evaluation.pauc_by_category]
)
def test_large_label_table_is_not_broadcast(
    spark, scored_lesions, monkeypatch, capsys, job
):
    expected = to_rows(job(spark, scored_lesions))
    monkeypatch.setattr("lentigo.session.ROWS_PER_TASK", 99)
    for module in ("plans.evaluation", "operators.ordering"):
        monkeypatch.setattr(
            f"lentigo.{module}.materialize", lambda df: df.explain() or materialize(df)
        )
    assert_same_rows(job(spark, scored_lesions), expected)
    plans = capsys.readouterr().out
    assert "SortMergeJoin [image_id" in plans and "Broadcast" not in plans
