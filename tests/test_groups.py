"""Tests for group statistics, encoding and ordering with heavily skewed group sizes."""

import math
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from lentigo.features import NUMERIC_FEATURES, load_vocabulary
from lentigo.operators.encoding import Vocabulary, cross_category
from lentigo.operators.frames import create_local_df
from lentigo.operators.group_stats import with_group_features
from lentigo.operators.ordering import (
    take_first_rows,
    with_position,
    with_running_totals,
)
from lentigo.operators.skew import HotGroups
from lentigo.operators.vectors import Vectors
from lentigo.plans.categories import category_vocabulary, one_hot
from lentigo.plans.features import feature_generation, select_features
from lentigo.schema import CATEGORICAL_COLUMNS, KeyColumns
from lentigo.sources.outputs import OutputFolder
from tests.support import index_by_key

KEYS = KeyColumns(row="id", group="owner", label="label")


def compute_zscores(spark, groups):
    rows = [
        (f"{owner}{i}", owner, value)
        for owner, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = create_local_df(spark, rows, "id string, owner string, x double")
    rows_by_id = index_by_key(
        with_group_features(df, ["x"], {"owner": None}, HotGroups.of_rows(df, KEYS)),
        "id",
    )
    return {
        owner: [
            rows_by_id[f"{owner}{i}"]["x_owner_norm"] for i in range(len(groups[owner]))
        ]
        for owner in groups
    }


def test_zscores_handle_small_constant_null_and_non_finite_groups(spark):
    zscores = compute_zscores(
        spark,
        {
            "a": [1.0, 2.0, 3.0, None, math.nan],
            "b": [5.0],
            "c": [7.0, 7.0],
            "d": [1.0, 2.0, math.inf],
            "e": [None] * 2,
        },
    )
    assert zscores.pop("a") == pytest.approx([-0.99999, 0, 0.99999, None, None])
    assert zscores == {"b": [None], "c": [0, 0], "d": [None] * 3, "e": [None] * 2}


def test_zscores_are_exactly_zero_for_large_constant_group(spark):
    assert set(compute_zscores(spark, {"a": [1234.5678] * 30_000})["a"]) == {0}


def test_hot_group_is_split_across_partitions(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(180_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS owner", "CAST(id AS DOUBLE) AS x"
    )
    hot_groups = HotGroups.of_rows(df, KEYS)
    features_df = with_group_features(df, ["x"], {"owner": None}, hot_groups)
    partition_stats = (
        features_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("count_per_owner"))
        .collect()
    )
    assert list(hot_groups.slices) == [-1]
    assert sum(n for _, n, _ in partition_stats) == 180_000
    assert max(n for _, n, _ in partition_stats) < 0.2 * 180_000
    assert {max_group_size for *_, max_group_size in partition_stats} == {60_000}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_running_totals_and_positions_match_reference(spark, sql_settings, coalesce):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    rows = [
        (None if i % 7 == 0 else "big" if i % 2 else f"g{i % 5}", i * 37 % 1000, i % 4)
        for i in range(1000)
    ]
    df = create_local_df(spark, rows, "owner string, at int, amount long").repartition(
        3
    )
    totals = index_by_key(
        with_running_totals(df, ["owner"], [desc("at")], ["amount"]), "at"
    )
    positions = index_by_key(with_position(df, ["owner"], [desc("at")]), "at")
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        _, sort_keys, amounts = zip(*group, strict=True)
        assert [totals[key]["amount_before"] for key in sort_keys] == list(
            accumulate(amounts[:-1], initial=0)
        )
        assert {totals[key]["amount_total"] for key in sort_keys} == {sum(amounts)}
        assert [positions[key]["position"] for key in sort_keys] == list(
            range(len(sort_keys))
        )
        assert {positions[key]["group_size"] for key in sort_keys} == {len(sort_keys)}


def test_take_first_rows_sorts_by_code_point(spark):
    df = create_local_df(
        spark, [("b",), ("\U0001f600",), ("\uff5e",), ("B",), ("a",)], "id string"
    ).repartition(3)
    assert sorted(map(tuple, take_first_rows(df, "id", 4).collect())) == [
        (0, "B"),
        (1, "a"),
        (2, "b"),
        (3, "\uff5e"),
    ]


def test_cross_category_keeps_empty_strings_and_propagates_nulls(spark):
    df = create_local_df(spark, [("", "unplaced"), (None, "x")], "a string, b string")
    assert [row[0] for row in df.select(cross_category("a", "b")).collect()] == [
        "_unplaced",
        None,
    ]


def test_unseen_and_null_categories_encode_as_all_zeros(spark):
    vocabulary = Vocabulary.fit(
        create_local_df(spark, [("b",), ("a",), ("A",), (None,)], "site string"),
        ["site"],
    )
    encoded_df = vocabulary.encode(
        create_local_df(spark, [("a",), ("c",), (None,)], "site string")
    )
    assert list(vocabulary.inputs) == ["site_A", "site_a", "site_b"]
    assert encoded_df.columns == ["site_A", "site_a__2", "site_b"]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (0, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_masking_zeroes_only_features_matching_prefix(spark):
    df = create_local_df(
        spark,
        [(1, 2, None, 1)],
        "clinic_a int, count_by_clinic int, age int, clinic_b int",
    )
    vectors = Vectors.assemble(df, {name: name for name in df.columns}, keep=[])
    assert vectors.with_masked_copies("clinic_").rows.collect() == [
        ([1, 2, None, 1], False),
        ([0, 2, None, 0], True),
    ]


def test_saved_vocabulary_matches_encoded_train_and_test_columns(
    spark, odd_dir, tmp_path
):
    category_vocabulary(spark, odd_dir, tmp_path)
    one_hot(spark, odd_dir, tmp_path)
    output = OutputFolder(spark, str(tmp_path))
    indicator_cols = list(load_vocabulary(output).inputs.values())
    for dataset in ("train", "test"):
        columns = output.read(dataset).columns
        assert columns[-len(indicator_cols) :] == indicator_cols
        assert not set(columns) & set(CATEGORICAL_COLUMNS)


def test_train_and_test_features_have_same_schema(spark, data_dir, tmp_path):
    feature_generation(spark, data_dir, tmp_path)
    output = OutputFolder(spark, str(tmp_path))
    assert output.read("train").dtypes == output.read("test").dtypes
    assert output.read("train").columns[3:] == [
        *NUMERIC_FEATURES,
        *load_vocabulary(output).inputs.values(),
    ]


def test_select_features_has_expected_counts_and_rejects_unknown_pattern(
    spark, data_dir, tmp_path
):
    select_features(spark, data_dir, tmp_path)
    feature_names_df = spark.read.parquet(str(tmp_path / "feature_names"))
    assert dict(feature_names_df.groupBy("pattern").count().collect()) == {
        1: 300,
        2: 293,
    }
    with pytest.raises(ValueError, match="pattern"):
        select_features(spark, data_dir, patterns=(3,))
