"""Check Shapley values against their definition and the explanation job against per-tree reference scoring."""

import math
import random
import tracemalloc
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from lentigo.plans import scoring
from lentigo.plans.categories_sql import CATEGORY_VOCABULARY
from lentigo.plans.features_sql import FEATURE_GENERATION
from lentigo.plans.registry_sql import MODEL_CATALOG
from tests.brute_force import cell_means_by_id, mean_image_probability, tree_margin
from tests.support import index_by_key, group_rows, read_rows, run_sql


def random_tree(rng: random.Random, tree_id: int, node_id: int = 1) -> list[dict]:
    if node_id >= 64 or rng.random() < 0.25:
        return [
            {"tree": tree_id, "node": node_id, "feature": None, "leaf": rng.gauss()}
        ]
    split = {
        "feature": rng.choice("abcd"),
        "threshold": rng.randint(-2, 2),
        "missing_left": rng.random() < 0.5,
    }
    children = random_tree(rng, tree_id, 2 * node_id) + random_tree(
        rng, tree_id, 2 * node_id + 1
    )
    return [{"tree": tree_id, "node": node_id} | split, *children]


def reference_shapley_values(models: list[dict], features: dict) -> dict:
    contributions = dict.fromkeys(features, 0.0)
    for order in permutations(features):
        coalitions = [
            {name: features[name] for name in order[:n]} for n in range(len(order) + 1)
        ]
        for name, delta in zip(
            order,
            np.diff([sum(tree_margin(m, c) for m in models) for c in coalitions]),
            strict=True,
        ):
            contributions[name] += delta / math.factorial(len(features))
    return contributions


def test_returns_named_feature_contributions_for_every_lesion_and_family(
    spark, odd_dir, tmp_path
):
    explanations = index_by_key(
        scoring.score_explanations(spark, odd_dir, tmp_path),
        "image_id",
        "pattern",
        "family",
    )
    saved_names = group_rows(
        spark.read.parquet(f"{tmp_path}/feature_names").sort("position"),
        "pattern",
        "family",
    )
    tree_models = group_rows(
        run_sql(odd_dir, f"FROM ({MODEL_CATALOG}) JOIN tree_models USING (file_id)"),
        "pattern",
        "family",
    )
    image_models = group_rows(
        run_sql(odd_dir, f"FROM ({MODEL_CATALOG}) JOIN image_models USING (file_id)"),
        "pattern",
    )
    lesions = index_by_key(
        run_sql(odd_dir, f"FROM ({FEATURE_GENERATION}) WHERE dataset = 'test'"),
        "image_id",
    )
    zero_indicators = dict.fromkeys(
        run_sql(odd_dir, CATEGORY_VOCABULARY)["indicator"].to_pylist(), 0
    )
    cell_means = cell_means_by_id(read_rows(odd_dir, "test_images"))

    assert len(explanations) == len(lesions) * len(tree_models)
    image_contributions = []
    for (image_id, pattern, family), row in explanations.items():
        models, image_score = tree_models[pattern, family], mean_image_probability(
            image_models[pattern], cell_means.get(image_id)
        )
        features = (
            lesions[image_id]
            | zero_indicators
            | dict.fromkeys(lesions[image_id]["indicators"], 1)
            | {"y_pred_img": image_score}
        )
        feature_names = sorted(
            {node["feature"] for model in models for node in model["nodes"]} - {None}
        )
        contributions = dict(zip(feature_names, row["contributions"], strict=True))
        assert (
            [entry["feature"] for entry in saved_names[pattern, family]],
            row["n_models"],
        ) == (feature_names, len(models))
        for name, coalition in {"baseline": {}, "margin": features}.items():
            assert row[name] == pytest.approx(
                np.mean([tree_margin(model, coalition) for model in models])
            )
        assert sum(contributions.values()) == pytest.approx(
            row["margin"] - row["baseline"]
        )
        assert all(
            contribution == 0
            for name, contribution in contributions.items()
            if features.get(name) is None
        )
        image_contributions.append(contributions.get("y_pred_img"))
    assert any(image_contributions)
