"""Exact medians from pages of sorted values, using min/max pruning to read only a few pages.

The n values of a column are split into about sqrt(n) pages of about sqrt(n) consecutive values. A page is a row with
its ``low`` and ``high`` bounds, its value count ``n`` and its ``entries``. Pages from different batches are merged by
a plain union, without reading their entries. The bounds and counts alone restrict a rank to a narrow value range, and
only the few pages per batch that overlap that range are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lentigo.functions import ieee, sql
from lentigo.operators.frames import broadcast_if_small
from lentigo.operators.ordering import with_running_totals

PAGE_FIELDS = "position int, low double, high double, n long, entries array<struct<value: double, n: long>>"

_MAX_BROADCAST_RANGES = 1_000_000


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN ``value``, with its column's ``position`` and a count ``n`` of 1."""
    values_df = df.selectExpr(
        *by, f"posexplode({sql.double_array(columns)}) AS (position, value)", "1L AS n"
    )
    return values_df.where("value IS NOT NULL AND NOT isnan(value)")


def pages_to_value_counts(pages_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode page entries into rows with the ``value_counts`` schema."""
    return pages_df.selectExpr(*by, "position", "inline(entries)").select(
        *by, "position", "value", "n"
    )


def build_pages(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split ``value_counts`` into pages per column and ``by`` group. A value that fills a page gets its own page."""
    key_cols = [*by, "position"]
    cumulative_df = with_running_totals(
        counts_df.groupBy(*key_cols, "value").agg(F.sum("n").alias("n")),
        key_cols,
        ["value"],
        ["n"],
    )
    page_size = "ceil(sqrt(n_total))"
    grouped = cumulative_df.groupBy(
        *key_cols,
        expr(f"2 * (n_before DIV {page_size}) + int(n >= {page_size}) AS page"),
    )
    page_aggs = [
        "min(value) AS low",
        "max(value) AS high",
        "sum(n) AS n",
        "collect_list(struct(value, n)) AS entries",
    ]
    return grouped.agg(*map(expr, page_aggs)).drop("page")


def compute_page_medians(pages_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` per ``position`` and ``by``; null between -inf and +inf."""
    key_cols = [*by, "position"]
    bounds_df = broadcast_if_small(
        _compute_median_bounds(pages_df, key_cols), _MAX_BROADCAST_RANGES
    )
    # Inline the bounds as literals so that predicate pushdown skips the row groups of all other pages.
    column_bounds = (
        bounds_df.groupBy("position").agg(F.min("lowest"), F.max("highest")).collect()
    )
    predicates = (
        f"position = {i} AND high >= {sql.double(low)} AND low <= {sql.double(high)}"
        for i, low, high in column_bounds
    )
    overlapping_df = (
        pages_df.where(" OR ".join(predicates) or "false")
        .join(bounds_df, key_cols)
        .where("high >= lowest AND low <= highest")
    )
    below_range_df = (
        pages_df.join(bounds_df, key_cols)
        .where("high < lowest")
        .selectExpr(*by, "n_values", "position", "high", "n")
    )
    counts_df = pages_to_value_counts(overlapping_df, [*by, "n_values"]).union(
        below_range_df
    )
    ranked_df = counts_df.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY value) AS reached",
    )
    middle_values_df = ranked_df.groupBy(*key_cols, "n_values").agg(
        expr("min(value) FILTER (WHERE reached > (n_values - 1) DIV 2) AS lower"),
        expr("min(value) FILTER (WHERE reached > n_values DIV 2) AS upper"),
    )
    median = ieee.nan_as_null("IF(lower = upper, lower, lower / 2 + upper / 2)")
    return middle_values_df.selectExpr(*key_cols, "n_values", f"{median} AS median")


def _compute_median_bounds(pages_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and the ``lowest`` and ``highest`` possible middle values from page metadata alone.

    The bounds assume that all of a page's values equal its minimum, or that all equal its maximum, respectively.
    """
    partition_by = f"PARTITION BY {', '.join(key_cols)}, side"
    endpoints_df = pages_df.selectExpr(
        *key_cols, "n", "posexplode(array(low, high)) AS (side, value)"
    ).repartition(*key_cols)
    count_exprs = (
        f"sum(n) OVER ({partition_by}) AS n_values",
        f"sum(n) OVER ({partition_by} ORDER BY value) AS reached",
    )
    ranked_df = endpoints_df.selectExpr("*", *count_exprs)
    return ranked_df.groupBy(*key_cols, "n_values").agg(
        expr(
            "min(value) FILTER (WHERE side = 0 AND reached > (n_values - 1) DIV 2) AS lowest"
        ),
        expr(
            "min(value) FILTER (WHERE side = 1 AND reached > n_values DIV 2) AS highest"
        ),
    )
