"""Per-group z-scores and row counts, over a whole group or a category within it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lentigo.functions import ieee, sql
from lentigo.functions.formulas import EPSILON
from lentigo.operators.skew import HotGroups

# A standard deviation this small relative to the mean is rounding noise from a constant group.
_ROUNDING_TOLERANCE = 1e-14

Scopes = Mapping[str, str | None]


def zscore_names(columns: Sequence[str], scopes: Scopes) -> list[str]:
    """Return the z-score column names added by ``with_group_features``, ordered by scope and then by column."""
    return [f"{name}_{scope}_norm" for scope in scopes for name in columns]


def count_names(scopes: Scopes) -> list[str]:
    """Return the count column names added by ``with_group_features``."""
    return [f"count_per_{scope}" for scope in scopes]


def with_group_features(
    df: DataFrame,
    columns: Sequence[str],
    scopes: Scopes,
    hot_groups: HotGroups,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add the z-scores of ``columns`` and the row count for every scope.

    ``scopes`` maps a name to the category column that subdivides the group, or to None for the whole
    group; null is treated as its own category. A z-score is (value - mean) / (sample standard deviation
    + epsilon), with NaN treated as null. It is null if the scope has fewer than two values or contains
    an infinity, and 0 if the scope is constant.

    Statistics for all scopes are packed into one row per group, with an entry per category rather than
    per row, so only one join is needed and no task processes an entire hot group. If ``measured_on`` is
    given, statistics are computed from it instead, e.g. from the same rows before an expensive join.
    """
    scope_keys = [
        f"struct({index} AS scope, CAST({sql.quoted(category) if category else 'NULL'} AS STRING) AS category)"
        for index, category in enumerate(scopes.values())
    ]
    source_df = df if measured_on is None else measured_on
    stats_df = hot_groups.summarize(
        source_df,
        lambda rows: _statistics(rows, hot_groups.keys.group, columns, scope_keys),
    )
    scope_stats = {
        f"_{scope}": f"_statistics[{key}]"
        for scope, key in zip(scopes, scope_keys, strict=True)
    }
    joined_df = sql.with_expressions(
        hot_groups.join(df, stats_df, may_broadcast=False),
        scope_stats,
        drop=["_statistics"],
    )
    zscores = [
        ieee.nan_as_null(
            f"({sql.quoted(name)} - {scope}.mean[{i}]) / {scope}.scale[{i}]"
        )
        for scope in map(sql.quoted, scope_stats)
        for i, name in enumerate(columns)
    ]
    counts = [f"{sql.quoted(scope)}.n" for scope in scope_stats]
    names = zscore_names(columns, scopes) + count_names(scopes)
    return sql.with_expressions(
        joined_df, dict(zip(names, zscores + counts, strict=True)), drop=scope_stats
    )


def _statistics(
    df: DataFrame, group_col: str, columns: Sequence[str], scope_keys: Sequence[str]
) -> DataFrame:
    """Return one row per group, mapping each (scope, category) to its row count and per-column mean and scale."""
    value_cols = [f"_value_{i}" for i in range(len(columns))]
    exploded_df = df.selectExpr(
        sql.quoted(group_col),
        f"inline({sql.array(scope_keys)})",
        *(
            f"{ieee.nan_as_null(sql.quoted(name))} AS {value_col}"
            for name, value_col in zip(columns, value_cols, strict=True)
        ),
    )
    means = sql.array(f"avg({value_col})" for value_col in value_cols)
    stddevs = sql.array(f"stddev_samp({value_col})" for value_col in value_cols)
    moments_df = exploded_df.groupBy(group_col, "scope", "category").agg(
        expr("count(*) AS n"),
        expr(f"CAST({means} AS ARRAY<DOUBLE>) AS mean"),
        expr(f"CAST({stddevs} AS ARRAY<DOUBLE>) AS deviation"),
    )
    divisor = f"IF(s <= abs(m) * {sql.double(_ROUNDING_TOLERANCE)}, {ieee.INFINITY}, s + {sql.double(EPSILON)})"
    entry = f"struct(struct(scope, category), struct(n, mean, zip_with(mean, deviation, (m, s) -> {divisor}) AS scale))"
    return moments_df.groupBy(group_col).agg(
        expr(f"map_from_entries(collect_list({entry})) AS _statistics")
    )
