"""Tests for the shared workspace and recovery from lost executor shuffle output."""

from unittest.mock import Mock

import pytest

from lentigo.plans import evaluation, features, sampling
from lentigo.workspace import exists, scratch_folder, get_shared_root
from tests.support import assert_same_rows


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_cluster_session("hdfs:///shared")
    get_shared_root(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_cluster_session(None))


def test_scratch_folders_are_shared_and_removed(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert folder.startswith(get_shared_root(spark))
    assert not exists(spark, folder)


@pytest.mark.parametrize(
    "job", [evaluation.cv_report, features.group_zscore, sampling.seeded_shuffle]
)
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, odd_dir, as_if_large, job
):
    result_df = job(spark, odd_dir)
    expected = [row.asDict() for row in result_df.collect()]
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows([row.asDict() for row in result_df.collect()], expected)
