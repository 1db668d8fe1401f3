"""Tests for fold and sampling invariants, including independence from input order and partitioning."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from lentigo.functions.draws import random_fraction
from lentigo.operators.folds import (
    join_group_columns,
    count_classes,
    assign_stratified_folds,
)
from lentigo.operators.frames import create_local_df
from lentigo.operators.sampling import downsample_negatives, with_sample_flag
from lentigo.plans import features_sql, sampling
from lentigo.plans.sampling_sql import FOLD_ASSIGNMENTS
from lentigo.schema import KeyColumns
from tests.support import (
    assert_same_rows,
    index_by_key,
    copy_tables,
    group_rows,
    to_rows,
    run_sql,
)

FOLDS = range(5)


@pytest.fixture(scope="module")
def lesions(data_dir):
    query = f"""
        SELECT image_id, patient_id, target, own_fold, count(*) FILTER (target = 0) OVER (PARTITION BY patient_id) AS n
        FROM train_metadata JOIN ({FOLD_ASSIGNMENTS}) USING (patient_id)
    """
    return index_by_key(run_sql(data_dir, query), "image_id")


def get_training_ids(lesions, fold, target):
    return {
        key
        for key, row in lesions.items()
        if row["own_fold"] != fold and row["target"] == target
    }


def assert_balanced(patients):
    positives = Counter(dict.fromkeys(FOLDS, 0))
    sizes = Counter(dict.fromkeys(FOLDS, 0))
    for patient in patients:
        positives[patient["fold"]] += patient["n_positives"]
        sizes[patient["fold"]] += patient["n_rows"]
    assert set(sizes) == set(FOLDS)
    assert np.ptp(list(positives.values())) <= max(
        patient["n_positives"] for patient in patients
    )
    assert np.ptp(list(sizes.values())) <= max(
        patient["n_rows"] for patient in patients
    )
    assert (
        min(positives.values()) > 0
        or sum(patient["n_positives"] > 0 for patient in patients) < 5
    )


@pytest.mark.parametrize(
    ("n_patients", "hands_per_task"), [(3, 100), (7, 100), (600, 1000), (600, 6)]
)
def test_stratified_folds_are_balanced_and_differ_by_seed(
    spark, monkeypatch, n_patients, hands_per_task
):
    monkeypatch.setattr("lentigo.operators.folds.HANDS_PER_TASK", hands_per_task)
    rng = np.random.default_rng(n_patients)
    sizes = np.ceil(rng.pareto(0.8, n_patients)).astype(int)
    rows = [(f"p{i}", size, rng.binomial(size, 0.05)) for i, size in enumerate(sizes)]
    groups_df = create_local_df(
        spark, rows, "patient_id string, n_rows long, n_positives long"
    )
    splits = group_rows(assign_stratified_folds(groups_df, [1, 2, 3]), "split_seed")
    for patients in splits.values():
        assert len(index_by_key(patients, "patient_id")) == n_patients
        assert_balanced(patients)
    if n_patients >= 200:
        for first, second in combinations(
            [index_by_key(split, "patient_id") for split in splits.values()], 2
        ):
            fold_overlap = Counter(
                (first[key]["fold"], second[key]["fold"]) for key in first
            )
            assert max(fold_overlap.values()) < 0.1 * n_patients


def test_folds_and_downsampling_support_custom_key_columns(spark, as_if_large):
    keys = KeyColumns(row="claim_id", group="customer_id", label="fraud")
    df = spark.range(600).selectExpr(
        "id AS claim_id", "id % 20 AS customer_id", "INT(id < 40) AS fraud"
    )
    folds_df = join_group_columns(
        df,
        assign_stratified_folds(count_classes(df, keys), seeds=[42], keys=keys),
        keys,
    )
    sampled_df = downsample_negatives(folds_df, cap=3, keys=keys)
    assert Counter(row.fold for row in folds_df.collect()) == dict.fromkeys(FOLDS, 120)
    assert Counter(row.customer_id for row in sampled_df.collect()) == dict.fromkeys(
        range(20), 3
    )


def test_first_repeated_split_matches_single_split(spark, data_dir, lesions, tmp_path):
    single_split = index_by_key(
        sampling.stratified_group_folds(spark, data_dir, tmp_path), "image_id"
    )
    splits = group_rows(
        sampling.repeated_folds(spark, data_dir).withColumnRenamed(
            "n_lesions", "n_rows"
        ),
        "split_no",
    )
    assert single_split.keys() == lesions.keys()
    assert sorted(splits) == [1, 2, 3, 4, 5]
    first_split = {(row["patient_id"], row["fold"]) for row in splits[1]}
    assert {
        (row["patient_id"], row["fold"]) for row in single_split.values()
    } == first_split
    for patients in splits.values():
        assert_balanced(patients)
    fold_sizes_df = spark.read.parquet(str(tmp_path / "fold_sizes")).select(
        "fold", "n_rows"
    )
    assert dict(fold_sizes_df.collect()) == Counter(
        row["fold"] for row in single_split.values()
    )


def test_seeded_shuffle_is_permutation_uncorrelated_with_input(
    spark, data_dir, lesions
):
    rows = sorted(
        to_rows(sampling.seeded_shuffle(spark, data_dir)),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in rows] == list(range(len(lesions)))
    for col_name in ("image_id", "patient_id", "target"):
        ranks = np.unique([row[col_name] for row in rows], return_inverse=True)[1]
        assert abs(np.corrcoef(ranks, range(len(rows)))[0, 1]) < 5 / math.sqrt(
            len(rows)
        )
    reshuffled = index_by_key(
        sampling.seeded_shuffle(spark, data_dir, seed=1), "image_id"
    )
    assert sum(reshuffled[row["image_id"]] == row for row in rows) < 10


def test_cap_per_group_keeps_up_to_fifty_negatives(spark, data_dir, lesions):
    sample = index_by_key(sampling.cap_per_group(spark, data_dir), "image_id")
    assert all(
        lesions[key]["target"] == 0 and lesions[key]["n"] == row["n_negatives"]
        for key, row in sample.items()
    )
    expected = {
        (row["patient_id"], slot + 1)
        for row in lesions.values()
        for slot in range(min(row["n"], 50))
    }
    assert index_by_key(list(sample.values()), "patient_id", "slot").keys() == expected


def test_ranking_prefiltered_candidates_matches_ranking_all_rows(spark):
    df = spark.range(50_000).selectExpr(
        "id AS image_id", "'p' AS patient_id", "0 AS target", "50000 AS n_negatives"
    )
    expected_ids = [
        row.image_id
        for row in df.orderBy(random_fraction("cap", 42, "image_id")).take(50)
    ]
    assert [
        row.image_id for row in downsample_negatives(df).orderBy("slot").collect()
    ] == expected_ids
    assert {
        row.image_id for row in with_sample_flag(df).where("in_sample").collect()
    } == set(expected_ids)


def test_negatives_are_sampled_uniformly(spark):
    df = spark.range(400).selectExpr(
        "id AS image_id", "'p' AS patient_id", "0 AS target", "400 AS n_negatives"
    )
    sampled_df = downsample_negatives(
        df.selectExpr("*", "explode(sequence(1, 1000)) AS seed"),
        col("seed"),
        per=["seed"],
    )
    counts = [row["count"] for row in sampled_df.groupBy("image_id").count().collect()]
    assert len(counts) == 400
    assert max(abs(count - 125) for count in counts) < 5 * math.sqrt(125 * 7 / 8)


def test_each_epoch_keeps_all_positives_and_resamples_capped_negatives(
    spark, data_dir, lesions
):
    epochs = group_rows(sampling.epoch_samples(spark, data_dir), "fold", "epoch")
    assert epochs.keys() == {(fold, epoch) for fold in FOLDS for epoch in range(20)}
    for (fold, _), rows in epochs.items():
        ids = index_by_key(rows, "image_id").keys()
        assert sorted(row["position"] for row in rows) == list(range(len(rows)))
        assert {row["epoch_size"] for row in rows} == {len(rows)}
        assert ids - get_training_ids(lesions, fold, 0) == get_training_ids(
            lesions, fold, 1
        )
        caps = {
            lesions[key]["patient_id"]: min(50, lesions[key]["n"])
            for key in get_training_ids(lesions, fold, 0)
        }
        assert Counter(row["patient_id"] for row in rows if row["target"] == 0) == caps
        for group in group_rows(
            sorted(rows, key=lambda row: row["image_id"]), "patient_id", "target"
        ).values():
            assert [row["slot"] for row in group] == list(range(1, len(group) + 1))
    assert len(
        {frozenset(row["image_id"] for row in rows) for rows in epochs.values()}
    ) == len(epochs)


def test_validation_sample_is_union_of_positives_and_capped_negatives(
    spark, data_dir, lesions
):
    rows = index_by_key(sampling.validation_sample(spark, data_dir), "image_id")
    sample = [row for row in rows.values() if row["in_sample"]]
    positive_ids = {key for key, row in lesions.items() if row["target"]}
    assert {key: row["fold"] for key, row in rows.items()} == {
        key: row["own_fold"] for key, row in lesions.items()
    }
    capped_negatives = index_by_key(sampling.cap_per_group(spark, data_dir), "image_id")
    assert (
        index_by_key(sample, "image_id").keys()
        == positive_ids | capped_negatives.keys()
    )
    for group, size in (
        ("patient_id", "patient_sample_size"),
        ("fold", "fold_sample_size"),
    ):
        assert {(row[group], row[size]) for row in rows.values()} == Counter(
            row[group] for row in sample
        ).items()


@pytest.mark.parametrize(
    ("job", "n_sets"),
    [(sampling.negative_shards, 10), (sampling.epoch_negative_shards, 20)],
)
def test_shards_partition_training_negatives_evenly(
    spark, data_dir, lesions, job, n_sets
):
    folds = group_rows(job(spark, data_dir), "fold")
    for fold in FOLDS:
        assert index_by_key(folds[fold], "image_id").keys() == get_training_ids(
            lesions, fold, 0
        )
        assert {row["n_negatives"] for row in folds[fold]} == {len(folds[fold])}
        shard_sizes, mean_size = (
            Counter(row["set_no"] for row in folds[fold]),
            len(folds[fold]) / n_sets,
        )
        assert shard_sizes.keys() == set(range(n_sets))
        assert all(
            abs(size - mean_size) <= 5 * math.sqrt(mean_size) + 1
            for size in shard_sizes.values()
        )


def test_balanced_sets_combine_negative_shards_with_all_positives(
    spark, data_dir, lesions
):
    expected = {
        (r.fold, r.image_id, 0, r.set_no)
        for r in sampling.negative_shards(spark, data_dir).collect()
    }
    expected |= {
        (fold, key, n, n)
        for fold in FOLDS
        for key in get_training_ids(lesions, fold, 1)
        for n in range(10)
    }
    assert (
        index_by_key(
            sampling.balanced_sets(spark, data_dir),
            "fold",
            "image_id",
            "copy_no",
            "set_no",
        ).keys()
        == expected
    )


def test_masked_copies_clear_only_clinic_indicators(spark, odd_dir):
    features = index_by_key(
        run_sql(
            odd_dir, f"FROM ({features_sql.FEATURE_GENERATION}) WHERE dataset = 'train'"
        ),
        "image_id",
    )
    expected = [
        row
        | {
            "masked": masked,
            "indicators": [
                name
                for name in lesion["indicators"]
                if not (masked and name.startswith("attribution_"))
            ],
            "count_per_patient_attr": lesion["count_per_patient_attr"],
        }
        for row in to_rows(sampling.balanced_sets(spark, odd_dir).drop("patient_id"))
        for lesion in [features[row["image_id"]]]
        for masked in (False, True)
    ]
    assert_same_rows(sampling.masked_copy_union(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        sampling.repeated_folds,
        sampling.seeded_shuffle,
        sampling.cap_per_group,
        sampling.validation_sample,
        sampling.balanced_sets,
        pytest.param(
            lambda spark, input_dir: sampling.epoch_samples(
                spark, input_dir, n_epochs=2
            ),
            id="epoch_samples",
        ),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, data_dir, tmp_path, request, job
):
    expected = to_rows(job(spark, data_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        job(
            spark,
            copy_tables(data_dir, tmp_path, train_metadata=lambda rows: rows[::-1]),
        ),
        expected,
    )
