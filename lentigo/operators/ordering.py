"""Ranks and running totals over groups of any size.

A plain window function sends an entire group to one task. These operators use a distributed prefix sum
instead: each group is split into pages of consecutive rows, and each page is summed independently,
offset by the total of the preceding pages. Only the page totals are ordered across a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    floor,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from lentigo.session import get_shuffle_partitions
from lentigo.workspace import materialize

_PAGES_PER_PARTITION = 4

SortOrder = Sequence[str | Column]


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
    n_pages: int | None = None,
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total`` for each value column.

    ``order_by`` must be unique within a group. Pages are range partitions, so they are balanced for any
    value distribution. Spark samples the range boundaries, so the pages are checkpointed to ensure that a
    retried task sees the same pages the totals were computed from. Spark chooses ``n_pages`` if it is omitted.
    """
    partitioned_df = (
        df.repartitionByRange(n_pages, *by, *order_by)
        if n_pages
        else df.repartitionByRange(*by, *order_by)
    )
    paged_df = materialize(partitioned_df.withColumn("_page", spark_partition_id()))
    if paged_df.rdd.getNumPartitions() > 1:
        return _cumsum_by_page(paged_df, by, order_by, value_cols, n_pages)
    page_window = Window.partitionBy(*by, "_page")
    preceding_rows = page_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = {
        f"{name}_before": coalesce(F.sum(name).over(preceding_rows), lit(0))
        for name in value_cols
    }
    totals = {f"{name}_total": F.sum(name).over(page_window) for name in value_cols}
    return paged_df.coalesce(1).withColumns(prefix_sums | totals).drop("_page")


def with_position(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add ``position``, the zero-based row number within the group, and ``group_size``."""
    return _rename_position_columns(
        with_running_totals(df.withColumn("_row", lit(1)), by, order_by, ["_row"])
    )


def with_random_position(
    df: DataFrame, by: Sequence[str], fraction: Column, id_col: str
) -> DataFrame:
    """Like ``with_position``, but ordered by ``fraction``, a uniform random value in [0, 1).

    Equal-width buckets of that interval are already balanced, so no range sampling or checkpoint is needed.
    """
    n_pages = _PAGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumns({"_draw": fraction, "_row": lit(1)})
    paged_df = keyed_df.withColumn("_page", floor(col("_draw") * n_pages))
    return _rename_position_columns(
        _cumsum_by_page(paged_df, by, ["_draw", id_col], ["_row"])
    ).drop("_draw")


def take_first_rows(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``id_col``, which must be unique, with a zero-based ``position``.

    The top-N runs on IDs only, keeping ``n`` per core. The largest selected ID is then pushed down as a scan filter.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    (last_id,) = (
        df.select(id_col)
        .coalesce(n_cores)
        .orderBy(id_col)
        .limit(n)
        .agg(F.max(id_col))
        .first()
    )
    position = row_number().over(Window.orderBy(id_col)) - 1
    return df.where(col(id_col) <= last_id).select(position.alias("position"), "*")


def _rename_position_columns(df: DataFrame) -> DataFrame:
    return df.drop("_row").withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_size"}
    )


def _cumsum_by_page(
    paged_df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Prepend an offset row with the total of the preceding pages to each page, then cumulatively sum the page."""
    group_window = Window.partitionBy(*by)
    preceding_pages = group_window.orderBy("_page").rowsBetween(
        Window.unboundedPreceding, -1
    )
    page_totals_df = paged_df.groupBy(*by, "_page").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = page_totals_df.select(
        *by,
        "_page",
        lit(True).alias("_opening"),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
        *(
            coalesce(F.sum(name).over(preceding_pages), lit(0)).alias(name)
            for name in value_cols
        ),
    )
    page_window = Window.partitionBy(*by, "_page").orderBy(
        desc_nulls_last("_opening"), *order_by
    )
    preceding_rows = page_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        f"{name}_before": F.sum(name).over(preceding_rows) for name in value_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(preceding_rows)
        for name in value_cols
    }
    combined_df = paged_df.unionByName(offsets_df, allowMissingColumns=True)
    if n_tasks:
        combined_df = combined_df.repartitionById(n_tasks, "_page")
    return (
        combined_df.withColumns(prefix_sums | totals)
        .where(isnull("_opening"))
        .drop("_opening", "_page")
    )
