"""Tests for arithmetic, medians, imputation and schema alignment on hand-written rows."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from lentigo.functions import ieee, sql
from lentigo.functions.names import clean_name, deduplicate_names
from lentigo.operators import cleaning
from lentigo.operators.alignment import align_columns, align_types, clean_column_names
from lentigo.operators.frames import collect_bounded, create_local_df
from lentigo.operators.quantiles import (
    ColumnProfile,
    approx_medians,
    profile_columns,
    compute_quantile_cuts,
)
from lentigo.plans import features_sql
from lentigo.plans.cleaning import (
    approx_column_medians,
    fill_inf_median,
    sentinel_to_null,
)
from tests.support import index_by_key, close, run_sql

INF, NAN = math.inf, math.nan


def column(spark, values):
    return create_local_df(spark, enumerate(values), "id int, x double")


def values_of(df, col_name="x"):
    return [row[col_name] for row in df.orderBy("id").collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_arithmetic_follows_ieee_regardless_of_ansi_mode(spark, sql_settings, ansi):
    sql_settings({"spark.sql.ansi.enabled": ansi})
    edge_cases = [-INF, -8.0, -0.0, 0.0, 2.0, INF, NAN]
    pairs = [(a, b) for a in edge_cases for b in edge_cases]
    df = create_local_df(spark, [*pairs, (None, 0.0)], "a double, b double")
    results = df.selectExpr(
        ieee.divide("a", "b"), ieee.ln("a"), ieee.atan2("a", "b"), ieee.cube_root("a")
    ).collect()
    with np.errstate(all="ignore"):
        for (a, b), actual in zip(pairs, results, strict=False):
            expected = [
                np.divide(a, b),
                np.log(a),
                np.arctan2(a, b),
                NAN if a < 0 else np.power(a, 1 / 3),
            ]
            assert close(list(actual), expected), (a, b)
    assert list(results[-1]) == [None] * 4


def test_double_literals_round_trip_through_sql(spark):
    values = [0.1, -1e-5, 5e-324, 1.7976931348623157e308, 1 / 3, INF, -INF, NAN, None]
    actual = spark.range(1).selectExpr(sql.array(map(sql.double, values))).first()[0]
    assert close(actual, values, tolerance=0)


def reference_profile(values):
    numbers = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    median = (
        statistics.median_low(numbers) / 2 + statistics.median_high(numbers) / 2
        if numbers
        else NAN
    )
    n_null = sum(value is None for value in values)
    n_nan = len(values) - len(numbers) - n_null
    return [
        len(numbers),
        n_null,
        n_nan,
        sum(map(math.isinf, numbers)),
        None if math.isnan(median) else median,
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.none() | st.floats(), min_size=25, max_size=25), max_size=9)
)
def test_profiles_match_reference_for_arbitrary_doubles(spark, rows):
    columns = [f"c{i}" for i in range(25)]
    profiles = profile_columns(
        create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns)),
        columns,
    )
    for i, name in enumerate(columns):
        assert close(
            list(vars(profiles[name]).values()),
            reference_profile([row[i] for row in rows]),
            1e-300,
        )


@pytest.mark.parametrize("n", [4000, 4001])
def test_medians_are_exact_for_clustered_and_extreme_values(spark, n):
    rng = np.random.default_rng(n)
    columns = {
        "neighbouring_doubles": np.append(1 + rng.permutation(n - 1) * 2.0**-52, 1.001),
        "one_frequent_value": np.where(
            rng.random(n) < 0.6, 55.0, rng.normal(55, 0.01, n)
        ),
        "every_magnitude": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "near_the_largest_double": rng.uniform(1e300, 1.7e308, n),
    }
    df = create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    for name, profile in profile_columns(df.repartition(5), list(columns)).items():
        assert profile.median == reference_profile(columns[name].tolist())[-1], name


def test_median_between_opposite_infinities_is_undefined(spark):
    assert profile_columns(column(spark, [-INF, INF, NAN, None]), ["x"]) == {
        "x": ColumnProfile(2, 1, 1, 2, None)
    }


def test_only_nan_values_are_replaced(spark):
    df = column(spark, [1.0, 3.0, NAN, None])
    imputed_df = cleaning.fill_cells(
        df, cleaning.is_nan, cleaning.compute_nan_medians(df, ["x"]), count_as="n"
    )
    assert values_of(imputed_df) == [1.0, 3.0, 2.0, None]
    assert values_of(imputed_df, "n") == [0, 0, 1, 0]
    assert values_of(cleaning.nan_to_null(df)) == [1.0, 3.0, None, None]


@pytest.mark.parametrize(
    ("values", "repaired"),
    [
        ([1.0, 2.0, 3.0, INF], [1.0, 2.0, 3.0, 2.5]),
        ([1.0, INF, INF], [1.0, INF, INF]),
        ([1.0, None], [1.0, None]),
    ],
)
def test_infinity_is_imputed_with_median_including_infinite_values(
    spark, values, repaired
):
    df = column(spark, values)
    assert (
        values_of(
            cleaning.fill_cells(
                df, ieee.is_infinite, cleaning.compute_infinity_medians(df, ["x"])
            )
        )
        == repaired
    )


def test_imputed_table_keeps_all_lesions_and_matches_reported_values(
    spark, data_dir, tmp_path
):
    imputed_cells = fill_inf_median(spark, data_dir, tmp_path).collect()
    rows_by_id = index_by_key(
        spark.read.parquet(str(tmp_path / "repaired")), "image_id"
    )
    assert len(rows_by_id) == run_sql(data_dir, "FROM test_metadata").num_rows
    assert imputed_cells
    assert all(
        rows_by_id[cell.image_id][cell.feature] == cell.new_value
        for cell in imputed_cells
    )


def test_strict_mode_raises_only_on_invalid_age(spark, tiny_dir, odd_dir):
    sentinel_to_null(spark, tiny_dir, strict=True)
    with pytest.raises(ValueError, match="neither a number nor NA"):
        sentinel_to_null(spark, odd_dir, strict=True)


def test_approx_medians_are_within_rank_error_bound(spark):
    df = spark.range(0, 100_001, numPartitions=7).selectExpr(
        "CAST(id AS DOUBLE) AS x", "CAST(NULL AS DOUBLE) AS y"
    )
    medians = index_by_key(approx_medians(df, ["x", "y"]), "column_name")
    assert abs(medians["x"]["median"] - 50_000) <= 100
    assert medians["y"] == {"column_name": "y", "n_values": 0, "median": None}


def test_approx_feature_medians_are_within_rank_error_bound(spark, odd_dir):
    estimates = approx_column_medians(spark, odd_dir).toArrow()
    query = f"""
        SELECT count(value) = n_values AND (median IS NULL) = (n_values = 0)
            AND greatest(count(*) FILTER (value < median - 1e-6), count(*) FILTER (value > median + 1e-6))
                <= 0.501 * n_values + 1 AS fine
        FROM {features_sql.FEATURE_CELLS} JOIN estimates USING (feature) WHERE dataset = 'train'
        GROUP BY feature, n_values, median
    """
    assert (
        run_sql(odd_dir, query, estimates=estimates)["fine"].to_pylist() == [True] * 241
    )


def test_quantile_cuts_are_evenly_spaced_finite_and_separate_rare_values(spark):
    rows = [
        ([float(i), float(i == 0), float(i > 0), 7.0, INF if i % 2 else None],)
        for i in range(1000)
    ]
    vectors_df = create_local_df(spark, rows, "v array<double>")
    uniform, rare_one, rare_zero, constant, non_finite = compute_quantile_cuts(
        vectors_df, "v", 5, 10
    )
    assert uniform[1:] == pytest.approx(range(100, 1000, 100), abs=12)
    assert (rare_one, rare_zero, constant, non_finite) == ([1.0], [1.0], [], [])


def test_columns_are_aligned_by_name(spark):
    train_schema = StructType.fromDDL("id string, target int, x double, note string")
    test_df = create_local_df(
        spark, [(3, "a", True)], "x long, id string, extra boolean"
    )
    aligned_df = align_types(align_columns(test_df, train_schema), train_schema)
    assert aligned_df.dtypes == [
        ("id", "string"),
        ("target", "int"),
        ("x", "double"),
        ("note", "string"),
    ]
    assert tuple(aligned_df.first()) == ("a", 0, 3.0, "0")


@pytest.mark.parametrize(
    ("value", "kind"),
    [("seven", "string"), (2**40, "long"), (1.5, "double"), (NAN, "double")],
)
def test_invalid_or_lossy_cast_raises_even_without_ansi_mode(
    spark, sql_settings, value, kind
):
    sql_settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(PySparkException, match="which is no int"):
        align_types(
            create_local_df(spark, [(value,), (None,)], f"x {kind}"),
            StructType.fromDDL("x int"),
        ).collect()


def test_names_are_cleaned_without_collapsing_underscores(spark):
    assert [*map(clean_name, ["3D: white", "Arm & Leg", "Clínic, x"])] == [
        "col_3D__white",
        "Arm___Leg",
        "Clínic__x",
    ]
    assert clean_column_names(spark.range(1).toDF("1 a.b")).columns == ["col_1_a_b"]
    with pytest.raises(ValueError, match="collide"):
        clean_column_names(spark.range(1).selectExpr("id AS `a b`", "id AS `A-b`"))


def test_deduplicate_names_avoids_collisions_with_later_names():
    assert deduplicate_names(["a", "A", "a", "a__2"], key=str.lower) == [
        "a",
        "A__3",
        "a__4",
        "a__2",
    ]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")
