"""Tests for scoring with the stored models, checked against a per-image, per-tree reference implementation."""

import csv
import re

import numpy as np
import pytest

from lentigo.models.catalog import catalog_files
from lentigo.models.image_scoring import OnnxNetwork, TensorEnsemble
from lentigo.operators.frames import create_local_df
from lentigo.plans import scoring
from lentigo.plans.categories_sql import CATEGORY_VOCABULARY
from lentigo.plans.features_sql import FEATURE_GENERATION
from lentigo.plans.registry_sql import MODEL_CATALOG
from lentigo.plans.sampling_sql import FOLD_ASSIGNMENTS
from lentigo.streaming.live_scoring import stream_image_scoring
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    copy_tables,
    group_rows,
    read_rows,
    to_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def cells(odd_dir):
    return brute_force.cell_means_by_id(read_rows(odd_dir, "test_images"))


@pytest.fixture(scope="module")
def heads(odd_dir):
    return group_rows(
        run_sql(odd_dir, f"FROM ({MODEL_CATALOG}) JOIN image_models USING (file_id)"),
        "pattern",
    )


def test_catalog_lists_only_exact_deployed_model_paths(spark):
    expected = {
        "model_exp102_5/pt/img_model_007.pt": (2, "pt", 5, 7, None, None),
        "model_exp201/catb/fold_3/model_seed_999999999/catb_12.cbm": (
            1,
            "catb",
            1,
            3,
            999_999_999,
            12,
        ),
    }
    excluded_paths = [
        "model_exp101/pt/best_img_model_0.pt",
        "model_exp101/pt/img_model_0.pt\n",
        "model_exp101_1/pt/img_model_0.pt",
        "model_exp101/pt/img_model_0123456789.pt",
        "old/model_exp101/pt/img_model_0.pt",
        "model_exp201/pt/img_model_0.pt",
        "model_exp201/lgb/fold_0/model_seed_42/xgb_0.json",
        "model_exp201/lgb/fold_0/model_seed_42/lgb_0.TXT",
    ]
    files_df = create_local_df(
        spark, enumerate([*expected, *excluded_paths]), "file_id long, path string"
    )
    assert {row.path: row[2:] for row in catalog_files(files_df).collect()} == expected


def test_image_ensembles_average_probabilities(spark, odd_dir, cells, heads):
    expected = [
        {
            "image_id": lesion["image_id"],
            "pattern": pattern,
            "n_models": len(models),
            "y_pred_img": brute_force.mean_image_probability(
                models, cells.get(lesion["image_id"])
            ),
        }
        for lesion in read_rows(odd_dir, "test_metadata")
        for pattern, models in heads.items()
    ]
    assert_same_rows(scoring.stage1_ensemble_score(spark, odd_dir), expected)


def test_streaming_image_scores_match_reference(spark, odd_dir, cells, heads):
    expected = [
        {"image_id": key, "readable": key in cells}
        | {
            f"pattern_{p}": brute_force.mean_image_probability(models, cells.get(key))
            for p, models in heads.items()
        }
        for key in index_by_key(read_rows(odd_dir, "test_images"), "image_id")
    ]
    assert_same_rows(stream_image_scoring(spark, odd_dir), expected)


def test_custom_models_receive_full_image_tensors(spark, odd_dir, heads):
    def build_network(head):
        weights = np.array([head["weights_0"], head["weights_1"]])
        biases = [head["bias_0"], head["bias_1"]]
        return (
            lambda batch: batch.reshape(-1, 24, 16, 8, 16)
            .mean(axis=(2, 4))
            .reshape(-1, 192)
            @ weights.T
            + biases
        )

    custom_models = {2: TensorEnsemble([build_network(head) for head in heads[2]])}
    deployed_df = scoring.stage1_ensemble_score(spark, odd_dir)
    assert_same_rows(
        scoring.stage1_ensemble_score(spark, odd_dir, custom_models),
        deployed_df,
        tolerance=1e-5,
    )


def build_onnx_channel_mixer(weights):
    """Return a manually serialized ONNX model whose logits are the three channel means times ``weights``."""

    def varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + varint(value >> 7)
        )

    def encode_message(*fields):
        return b"".join(
            (
                varint(8 * tag) + varint(body)
                if isinstance(body, int)
                else varint(8 * tag + 2) + varint(len(body)) + body
            )
            for tag, body in fields
        )

    def build_node_field(op_type, output, *inputs):
        return 1, encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    float_tensor_type = encode_message((1, encode_message((1, 1))))
    graph = encode_message(
        build_node_field(b"GlobalAveragePool", b"pooled", b"x"),
        build_node_field(b"Flatten", b"means", b"pooled"),
        build_node_field(b"MatMul", b"logits", b"means", b"w"),
        (2, b"mixer"),
        (5, encode_message((1, 3), (1, 2), (2, 1), (8, b"w"), (9, weights.tobytes()))),
        (11, encode_message((1, b"x"), (2, float_tensor_type))),
        (12, encode_message((1, b"logits"), (2, float_tensor_type))),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_first_stage_accepts_onnx_network(spark, odd_dir):
    pytest.importorskip("onnxruntime")
    weights = np.float32([[1, -2], [0, -1], [-1, 2]])
    models = [
        OnnxNetwork(build_onnx_channel_mixer(weights)),
        lambda tensors: tensors.mean(axis=(2, 3)) @ weights,
    ]
    onnx_df, numpy_df = (
        scoring.two_stage_predict(spark, odd_dir, own_models={1: TensorEnsemble([m])})
        for m in models
    )
    deployed_df = scoring.two_stage_predict(spark, odd_dir)
    assert_same_rows(onnx_df, numpy_df, tolerance=1e-5)
    assert_same_rows(
        onnx_df.select("image_id", "pattern_2"),
        deployed_df.select("image_id", "pattern_2"),
    )
    assert onnx_df.exceptAll(deployed_df).count() > 0


def test_oof_scores_use_only_the_assigned_fold_models(spark, odd_dir, tmp_path):
    missing = "model_exp101/pt/best_img_model_3.pt"
    data_dir = copy_tables(
        odd_dir,
        tmp_path / "data",
        model_files=lambda rows: [r for r in rows if r["path"] != missing],
    )
    models_by_path = group_rows(
        run_sql(data_dir, "FROM model_files JOIN image_models USING (file_id)"), "path"
    )
    cell_means = brute_force.cell_means_by_id(read_rows(data_dir, "train_images"))
    lesions_sql = f"SELECT image_id, patient_id, target, own_fold AS fold FROM train_metadata NATURAL JOIN ({FOLD_ASSIGNMENTS})"
    expected = to_rows(run_sql(data_dir, lesions_sql))
    for row in expected:
        for prefix in ("", "best_"):
            models = models_by_path.get(
                f"model_exp101/pt/{prefix}img_model_{row['fold']}.pt"
            )
            row[f"{prefix}y_pred_img"] = brute_force.mean_image_probability(
                models, cell_means.get(row["image_id"])
            )
    assert_same_rows(scoring.oof_score(spark, data_dir, tmp_path / "out"), expected)
    report = index_by_key(
        spark.read.parquet(str(tmp_path / "out" / "pauc")), "score_name", "fold"
    )
    assert report["y_pred_img", -1]["pauc"] == pytest.approx(
        brute_force.compute_partial_auc(expected, "y_pred_img")
    )


def test_two_stage_predict_writes_sorted_submission(
    spark, odd_dir, cells, heads, tmp_path
):
    trees = group_rows(
        run_sql(odd_dir, f"FROM ({MODEL_CATALOG}) JOIN tree_models USING (file_id)"),
        "pattern",
        "family",
    )
    zero_indicators = dict.fromkeys(
        run_sql(odd_dir, CATEGORY_VOCABULARY)["indicator"].to_pylist(), 0
    )

    def compute_pattern_score(lesion, pattern):
        image_score = brute_force.mean_image_probability(
            heads[pattern], cells.get(lesion["image_id"])
        )
        features = (
            lesion
            | zero_indicators
            | dict.fromkeys(lesion["indicators"], 1)
            | {"y_pred_img": image_score}
        )
        families = [trees[pattern, family] for family in ("lgb", "xgb", "catb")]
        return np.mean(
            [
                np.mean([brute_force.tree_probability(m, features) for m in models])
                for models in families
            ]
        )

    expected = []
    for lesion in to_rows(
        run_sql(
            odd_dir,
            f"FROM ({FEATURE_GENERATION}) WHERE dataset = 'test' ORDER BY image_id",
        )
    ):
        key, score_1, score_2 = (
            lesion["image_id"],
            compute_pattern_score(lesion, 1),
            compute_pattern_score(lesion, 2),
        )
        scores = {
            "pattern_1": score_1,
            "pattern_2": score_2,
            "target": (score_1 + score_2) / 2,
        }
        expected.append({"image_id": key, "has_image": key in cells} | scores)
    assert_same_rows(
        scoring.two_stage_predict(spark, odd_dir, tmp_path, single_file=True), expected
    )

    (csv_path,) = (tmp_path / "submission").glob("*.csv")
    header, *csv_rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["image_id", "target"]
    assert [key for key, _ in csv_rows] == [row["image_id"] for row in expected]
    assert [float(value) for _, value in csv_rows] == pytest.approx(
        [row["target"] for row in expected]
    )
    counts = index_by_key(
        spark.read.parquet(str(tmp_path / "model_counts")), "pattern", "family"
    )
    assert (counts[1, "pt"]["n_models"], counts[2, "xgb"]["n_models"]) == (
        len(heads[1]),
        len(trees[2, "xgb"]),
    )
    assert spark.read.parquet(str(tmp_path / "without_image")).count() == sum(
        not r["has_image"] for r in expected
    )


def test_pattern_score_is_null_when_model_family_is_missing(spark, odd_dir, tmp_path):
    def drop_exp101_and_exp202_xgb(rows):
        return [
            row
            for row in rows
            if not re.match(r"model_exp(101|202.*/xgb/)", row["path"])
        ]

    data_dir = copy_tables(odd_dir, tmp_path, model_files=drop_exp101_and_exp202_xgb)
    for row in scoring.two_stage_predict(spark, data_dir).collect():
        assert (0 < row.pattern_1 < 1, row.pattern_2, row.target) == (True, None, None)
