"""Tests for the FeaturePreparation MLlib stage and sparse encoding of large vocabularies."""

import math
import re
from dataclasses import replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector

from lentigo.features import LESION_SPEC, add_combined_site
from lentigo.operators.frames import create_local_df
from lentigo.operators.sparse import SparseEncoding
from lentigo.plans import categories_sql, features_sql
from lentigo.plans.own_tables import EVENT_PARAMS
from lentigo.preparation import FeaturePreparation
from lentigo.schema import CATEGORICAL_COLUMNS, SUBGROUP_SCOPES
from lentigo.sources.tables import read_lesions, read_table
from lentigo.workspace import materialize
from tests.support import assert_same_rows, index_by_key, get_physical_plan, run_sql


def test_pipeline_with_user_estimator_gives_same_output_after_reload(
    spark, tiny_dir, tmp_path
):
    events_df = read_table(spark, tiny_dir, "events").selectExpr(
        "*", "int(event_type = 'click') AS label"
    )
    stages = [
        FeaturePreparation(**EVENT_PARAMS, missingValue=0.0),
        LogisticRegression(maxIter=3),
    ]
    fitted = Pipeline(stages=stages).fit(events_df.where("event_id % 2 = 0"))
    fitted.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))

    test_df = events_df.where("event_id % 2 = 1")
    expected, actual = (
        sorted(model.transform(test_df).collect()) for model in (fitted, reloaded)
    )
    assert expected == actual
    assert np.mean([row.prediction == row.label for row in actual]) > 0.95
    (features_path,) = tmp_path.glob("model/stages/0_*/features")
    features = sorted(spark.read.parquet(str(features_path)).collect())
    assert [row.position for row in features] == list(range(actual[0].features.size))
    assert features[5:7] == [
        (5, "count_per_user_type", "bigint"),
        (6, "event_type_click", "int"),
    ]


def test_lesion_feature_preparation_matches_tree_model_inputs(spark, odd_dir):
    preparation = FeaturePreparation(
        idCol="image_id",
        groupCol="patient_id",
        groupName="patient",
        numberCols=LESION_SPEC.measurements,
        formulaCols=LESION_SPEC.further_inputs,
        formulas=LESION_SPEC.formulas,
        subgroupCols={
            scope.removeprefix("patient_"): name
            for scope, name in SUBGROUP_SCOPES.items()
        },
        categoryCols=CATEGORICAL_COLUMNS,
    )
    train_df, test_df = (
        add_combined_site(read_lesions(spark, odd_dir, dataset))
        for dataset in ("train", "test")
    )
    actual = dict(
        preparation.fit(train_df)
        .transform(test_df)
        .select("image_id", "features")
        .collect()
    )
    expected = index_by_key(
        run_sql(odd_dir, f"FROM ({features_sql.SELECT_FEATURES}) WHERE pattern = 1"),
        "image_id",
    )
    assert actual.keys() == expected.keys()
    for key, vector in actual.items():
        np.testing.assert_allclose(
            vector.toArray(), np.array(expected[key]["features"], float), atol=1e-8
        )


def test_sparse_encoding_matches_one_hot_for_small_vocabulary(spark, odd_dir):
    train_df, test_df = (
        add_combined_site(read_table(spark, odd_dir, f"{name}_metadata"))
        for name in ("train", "test")
    )
    encoding = SparseEncoding.fit(train_df, [], CATEGORICAL_COLUMNS)
    vectors = (
        encoding.encode(test_df, "image_id")
        .select("image_id", encoding.vector())
        .collect()
    )
    expected = run_sql(
        odd_dir,
        f"SELECT image_id, bits FROM ({categories_sql.ONE_HOT}) WHERE dataset = 'test'",
    )
    assert_same_rows(
        [
            {"image_id": key, "bits": vector.toArray().tolist()}
            for key, vector in vectors
        ],
        expected,
    )


def test_large_vocabulary_join_salts_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("lentigo.operators.sparse.MAX_BROADCAST_BYTES", 1000)
    category_expr = (
        "CASE id DIV 20000 WHEN 5 THEN 7 WHEN 6 THEN NULL ELSE id END AS `a.b`"
    )
    df = spark.range(160_000).selectExpr("id", category_expr)
    fitted = SparseEncoding.fit(df.where("id < 140000"), [], ["a.b"])
    encoding = replace(fitted, vocabulary=materialize(fitted.vocabulary))
    encoded_df = encoding.encode(df, "id").select("id", "indices")
    assert re.search(r"SortMergeJoin \[_key#\d+, _salt", get_physical_plan(encoded_df))

    category_index = {
        value: index for index, value in enumerate(sorted(range(100_000), key=str))
    }
    expected = (
        [[category_index[i]] for i in range(100_000)]
        + [[category_index[7]]] * 20_000
        + [[]] * 40_000
    )
    assert (
        encoding.n_features,
        encoded_df.toArrow().sort_by("id")["indices"].to_pylist(),
    ) == (100_000, expected)


def test_numeric_only_encoding_preserves_precision_and_fills_missing_values(spark):
    rows = [(0, -0.0, None), (1, math.inf, 1 / 3), (2, math.nan, 5e-324)]
    df = create_local_df(spark, rows, "id int, x double, y double")
    encoding = SparseEncoding.fit(df, ["x", "y"], [])
    vectors = dict(
        encoding.encode(df, "id").select("id", encoding.vector(missing=-9.0)).collect()
    )
    expected = [{1: -9}, {0: math.inf, 1: 1 / 3}, {0: -9, 1: 5e-324}]
    assert vectors == {
        key: SparseVector(2, entries) for key, entries in enumerate(expected)
    }
