"""Tests that jobs scale the partition count, rather than partition size, as the score log grows."""

import math
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lentigo.operators import metrics
from lentigo.operators.frames import create_local_df
from lentigo.plans import blending, evaluation
from lentigo.schema import FAMILIES, PATTERNS
from lentigo.sources import tables
from lentigo.sources.tables import read_table
from tests.support import assert_same_rows, to_rows

JOBS = [
    evaluation.partial_auc,
    evaluation.approx_partial_auc,
    evaluation.bagging_curve,
    evaluation.blend_comparison,
    blending.model_mean,
]


@pytest.mark.parametrize("job", JOBS)
def test_large_score_log_uses_more_tasks_with_same_result(
    spark, tiny_dir, monkeypatch, job
):
    expected = to_rows(job(spark, tiny_dir))
    sc = spark.sparkContext
    n_tasks = 3 * sc.defaultParallelism
    n_rows = read_table(spark, tiny_dir, "model_scores").count()
    monkeypatch.setattr("lentigo.session.ROWS_PER_TASK", math.ceil(n_rows / n_tasks))
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        assert_same_rows(job(spark, tiny_dir), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = (
        stage
        for job_id in status.getJobIdsForGroup(job.__name__)
        for stage in status.getJobInfo(job_id).stageIds
    )
    assert n_tasks in {
        info.numTasks for info in map(status.getStageInfo, stages) if info
    }


def test_signed_zero_scores_tie_across_partitions(spark):
    scores_df = create_local_df(
        spark, [(-0.0, 0), (0.0, 1)] * 5, "score double, target int"
    )
    assert metrics.partial_auc(
        scores_df, [], n_partitions=7
    ).first().pauc == pytest.approx(0.02)


@pytest.fixture
def log_of_one_file(tmp_path):
    """Write synthetic scores for 100 lesions and 60 models in row groups of 100 rows, and return the directory."""
    keys = product(range(100), PATTERNS, FAMILIES, range(10))
    rows = [
        (n, str(lesion), *model, 0, n * 37 % 101 / 100, n)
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
    score_log = pa.table([*map(list, zip(*rows, strict=True))], columns)
    pq.write_table(score_log, tmp_path / "model_scores.parquet", row_group_size=100)
    lesions = [
        {"image_id": str(n), "patient_id": str(n // 5), "target": int(n % 4 == 0)}
        for n in range(100)
    ]
    pq.write_table(pa.Table.from_pylist(lesions), tmp_path / "train_metadata.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [evaluation.approx_partial_auc, evaluation.blend_comparison, blending.model_mean],
)
def test_rows_per_scan_partition_are_bounded_even_for_small_files(
    spark, log_of_one_file, monkeypatch, job
):
    expected = to_rows(job(spark, log_of_one_file))
    original_conf = spark.conf.getAll
    scans = []
    original_current_scores = tables.current_scores
    monkeypatch.setattr(
        tables,
        "current_scores",
        lambda df, n: scans.append(df) or original_current_scores(df, n),
    )
    monkeypatch.setattr(tables, "partitions_for", lambda *_: 12)
    result_df = job(spark, log_of_one_file)
    assert_same_rows(result_df, expected)
    row_counts = [
        n
        for _, n in scans[0]
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(row_counts) == 6_000 and max(row_counts) <= 1_000
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize(("group_rows", "n_partitions"), [(6_000, 200), (25, 240)])
def test_large_row_groups_cap_partitions_to_bypass_shuffle_sort(
    spark, log_of_one_file, monkeypatch, group_rows, n_partitions
):
    path = tables.table_path(log_of_one_file, "model_scores")
    pq.write_table(pq.read_table(path), path, row_group_size=group_rows)
    expected = to_rows(blending.model_mean(spark, log_of_one_file))
    monkeypatch.setattr(tables, "partitions_for", lambda *_: 240)
    result_df = blending.model_mean(spark, log_of_one_file)
    assert result_df.rdd.getNumPartitions() == n_partitions
    assert_same_rows(result_df, expected)
