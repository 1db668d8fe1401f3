"""Tests for feature job reports, including inputs with high-cardinality categorical columns."""

import pytest

from lentigo.features import NUMERIC_FEATURES
from lentigo.plans.cleaning import approx_column_medians
from lentigo.plans.features import feature_generation, feature_health_report
from tests.support import copy_tables


@pytest.mark.parametrize("job", [approx_column_medians, feature_health_report])
def test_numeric_reports_do_not_require_category_vocabulary(
    spark, tiny_dir, tmp_path, job
):
    def make_high_cardinality_rows(rows):
        return [
            rows[i % len(rows)] | {"image_id": str(i), "tbp_lv_location": f"place {i}"}
            for i in range(10_500)
        ]

    report_df = job(
        spark,
        copy_tables(tiny_dir, tmp_path, train_metadata=make_high_cardinality_rows),
    )
    assert {row.feature for row in report_df.collect()} == set(NUMERIC_FEATURES)


def test_reports_added_column_count(spark, tiny_dir, tmp_path):
    feature_generation(spark, tiny_dir, tmp_path)
    n_output_cols = len(spark.read.parquet(f"{tmp_path}/train").columns)
    assert spark.read.parquet(f"{tmp_path}/column_counts").collect() == [
        (44, n_output_cols, n_output_cols - 44)
    ]
