"""Tests for the patient-level bootstrap of partial AUC."""

import numpy as np
import pytest

from lentigo.operators.bootstrap import bootstrap_partial_auc
from lentigo.operators.frames import create_local_df
from lentigo.plans.blending_sql import PATTERN_BLEND
from lentigo.plans.evaluation import pauc_confidence
from tests.brute_force import compute_partial_auc
from tests.support import index_by_key, copy_tables, group_rows, to_rows, run_sql


def test_resamples_at_patient_level(spark, as_if_large):
    rng = np.random.default_rng(1)
    rows = [
        {
            "image_id": i,
            "patient_id": i % 3,
            "target": int(i % 3 and i % 5 == 0),
            "score": float(rng.integers(9)),
        }
        for i in range(2400)
    ]
    df = create_local_df(
        spark,
        map(dict.values, rows),
        "image_id long, patient_id long, target int, score double",
    )
    ((estimate, *bootstrap_aucs),) = bootstrap_partial_auc(
        df, ["score"], n_resamples=2700
    )
    assert estimate == pytest.approx(compute_partial_auc(rows))
    patients = group_rows(rows, "patient_id")
    possible_aucs = [
        compute_partial_auc([row for patient in draw for row in patients[patient]])
        for draw in np.ndindex(3, 3, 3)
    ]
    possible_aucs = np.array(possible_aucs, float)
    for auc in possible_aucs:
        n_observed, n_matching_draws = (
            np.isclose(aucs, auc, rtol=1e-9, equal_nan=True).sum()
            for aucs in (bootstrap_aucs, possible_aucs)
        )
        assert n_observed == pytest.approx(
            100 * n_matching_draws, abs=50 * n_matching_draws**0.5
        )


def test_confidence_intervals_match_reference_bootstrap(spark, data_dir):
    query = f"""
        SELECT patient_id, lesion.target, pattern_1, pattern_2, final.target AS blend
        FROM train_metadata lesion JOIN ({PATTERN_BLEND}) final USING (image_id) WHERE complete ORDER BY image_id
    """
    lesions = to_rows(run_sql(data_dir, query))
    patients = list(group_rows(lesions, "patient_id").values())

    def compute_statistics(rows: list[dict]) -> dict[str, float]:
        aucs = {
            name: compute_partial_auc(rows, name)
            for name in ("pattern_1", "pattern_2", "blend")
        }
        return aucs | {
            f"gain_{n}": aucs["blend"] - aucs[f"pattern_{n}"] for n in (1, 2)
        }

    draws = np.random.default_rng(2).integers(len(patients), size=(400, len(patients)))
    bootstrap_stats = [
        compute_statistics([row for patient in draw for row in patients[patient]])
        for draw in draws
    ]
    actual = index_by_key(pauc_confidence(spark, data_dir), "statistic")
    assert {name: row["estimate"] for name, row in actual.items()} == pytest.approx(
        compute_statistics(lesions)
    )
    for name, row in actual.items():
        assert (row["n_lesions"], row["n_patients"]) == (len(lesions), len(patients))
        assert (
            0.002
            < np.mean([stats[name] < row["low"] for stats in bootstrap_stats])
            < 0.06
        )
        assert (
            0.002
            < np.mean([stats[name] > row["high"] for stats in bootstrap_stats])
            < 0.06
        )


def test_confidence_interval_is_null_for_single_class(spark, tiny_dir, tmp_path):
    single_class_dir = copy_tables(
        tiny_dir,
        tmp_path,
        train_metadata=lambda rows: [row | {"target": 0} for row in rows],
    )
    assert {
        tuple(row[3:])
        for row in pauc_confidence(spark, single_class_dir, n_resamples=5).collect()
    } == {(None, None, None)}
