"""Exact medians of a growing lesion table, maintained incrementally with an index to avoid rescanning rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    posexplode,
    unix_date,
)
from pyspark.sql.types import StructType

from lentigo.features import ROW_FEATURES, Repairs, add_derived_features
from lentigo.functions import sql
from lentigo.functions.formulas import FORMULAS
from lentigo.functions.ieee import is_infinite
from lentigo.operators.cleaning import FillValues, fill_cells, is_nan
from lentigo.operators.frames import collect_bounded
from lentigo.operators.order_statistics import (
    build_pages,
    compute_page_medians,
    value_counts,
)
from lentigo.schema import FORMULA_INPUTS, NUMERIC_COLUMNS
from lentigo.session import run_concurrently
from lentigo.sources.batch_table import UpsertTable
from lentigo.sources.order_index import OrderIndex
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tiered_runs import GroupLog
from lentigo.streaming.runner import run_foreach_batch, read_stream

MAX_DAYS = 100_000

_MEDIAN_SCHEMA = "column_name string, n_lesions long, n_values long, median double"
_IMPUTED_COLUMNS = (*FORMULA_INPUTS, *FORMULAS)


def stream_running_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``latest_medians`` for the test lesions' numeric columns and return their history by UTC day.

    Each micro-batch adds its values to ``index``, so lesions are never reread. Daily rows are cumulative:
    a late-arriving lesion counts toward its own day and every later day.
    """
    out = OutputFolder.for_job(spark, output_dir, "stream_running_medians")
    # The extra is_lesion column is never null, so its value count equals the lesion count.
    index = OrderIndex(
        out.subfolder("index"), [*NUMERIC_COLUMNS, "is_lesion"], by="day date"
    )
    latest_medians = UpsertTable(
        out.subfolder("latest_medians"),
        StructType.fromDDL(_MEDIAN_SCHEMA),
        ["column_name"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day_sql = (
            "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400))) AS day"
        )
        index.add(
            batch_df.selectExpr(*NUMERIC_COLUMNS, "1 AS is_lesion", day_sql), batch_id
        )
        latest_medians.upsert(
            _fill_missing_column_medians(compute_page_medians(index.pages(batch_id))),
            batch_id,
        )

    run_foreach_batch(
        read_stream(spark, data_dir, "test_metadata", files_per_batch),
        process_batch,
        out,
    )
    pages = index.pages(latest_medians.next_batch() - 1)
    days = [
        day
        for (day,) in collect_bounded(
            pages.select(unix_date("day")).distinct(), MAX_DAYS, "days"
        )
    ]
    days_on_or_after_sql = f"filter(CAST({sql.array(map(str, days))} AS ARRAY<INT>), other -> other >= unix_date(day))"
    cumulative_pages = pages.withColumn("until", explode(expr(days_on_or_after_sql)))
    return _fill_missing_column_medians(
        compute_page_medians(
            cumulative_pages.withColumn("day", date_from_unix_date("until")), ["day"]
        ),
        "day",
    )


class IncrementalImputer:
    """Computes ``Repairs.for_scoring`` over all lesions received so far without a full scan.

    The features of lesions without NaNs never change, so they are indexed once. The features of lesions with
    NaNs depend on the medians; only these are recomputed, and their pages are merged with the index at lookup.
    """

    def __init__(self, folder: OutputFolder):
        schema_ddl = ", ".join(
            [
                "image_id string, patient_id string",
                *(f"{name} double" for name in FORMULA_INPUTS),
            ]
        )
        self._index = OrderIndex(folder.subfolder("index"), _IMPUTED_COLUMNS)
        self._irregular = GroupLog(
            folder.subfolder("irregular"), StructType.fromDDL(schema_ddl)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> Repairs:
        """Add a micro-batch of lesions and return the fill values for all lesions up to and including it."""
        derived_df = add_derived_features(batch_df)
        has_nan = _any_column_matches_sql(is_nan, FORMULA_INPUTS)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._index.add(derived_df.where(f"NOT {has_nan}"), batch_id),
            lambda: self._irregular.add(
                derived_df.where(
                    f"{has_nan} OR {_any_column_matches_sql(is_infinite, ROW_FEATURES)}"
                ),
                batch_id,
            ),
        )
        non_finite_df = self.irregular(batch_id).withColumn(
            "is_provisional", expr(has_nan)
        )
        nan_fill_values = self._medians(non_finite_df, is_nan, FORMULA_INPUTS, batch_id)
        features = add_derived_features(
            fill_cells(non_finite_df, is_nan, nan_fill_values)
        )
        return Repairs(
            nan_fill_values,
            self._medians(features, is_infinite, ROW_FEATURES, batch_id),
        )

    def irregular(self, batch_id: int) -> DataFrame:
        """Return the IDs and formula inputs of the lesions with a NaN or infinity to impute, as of ``batch_id``."""
        return self._irregular.read(batch_id)

    def _medians(
        self,
        non_finite_df: DataFrame,
        predicate: Callable[[str], str],
        names: Sequence[str],
        batch_id: int,
    ) -> FillValues:
        """Return the median of each column in ``names`` that has a value matching ``predicate``."""
        matching_cells = non_finite_df.selectExpr(
            f"posexplode({sql.double_array(names)}) AS (place, value)"
        ).where(predicate("value"))
        columns_to_impute = [
            names[i]
            for (i,) in sorted(matching_cells.select("place").distinct().collect())
        ]
        if not columns_to_impute:
            return {}
        positions = list(map(_IMPUTED_COLUMNS.index, columns_to_impute))
        counts = value_counts(non_finite_df.where("is_provisional"), columns_to_impute)
        provisional_pages = build_pages(
            counts.withColumn("position", lit(positions)[col("position")])
        )
        pages = (
            self._index.pages(batch_id)
            .where(col("position").isin(positions))
            .unionByName(provisional_pages)
        )
        median_by_position = dict(
            compute_page_medians(pages).select("position", "median").collect()
        )
        return {
            name: median_by_position.get(position)
            for name, position in zip(columns_to_impute, positions, strict=True)
        }


def _any_column_matches_sql(
    predicate: Callable[[str], str], columns: Sequence[str]
) -> str:
    return f"(exists({sql.double_array(columns)}, cell -> {predicate('cell')}) IS TRUE)"


def _fill_missing_column_medians(medians: DataFrame, *by: str) -> DataFrame:
    """Return a ``_MEDIAN_SCHEMA`` row per group and numeric column, including columns with no values."""
    median_maps = medians.groupBy(*by).agg(
        expr("map_from_entries(collect_list((position, (n_values, median)))) AS found")
    )
    per_column_df = median_maps.select(
        "*", posexplode(lit(list(NUMERIC_COLUMNS))).alias("position", "column_name")
    )
    return per_column_df.selectExpr(
        *by,
        "column_name",
        f"coalesce(found[{len(NUMERIC_COLUMNS)}].n_values, 0) AS n_lesions",
        "coalesce(found[position].n_values, 0) AS n_values",
        "found[position].median AS median",
    )
