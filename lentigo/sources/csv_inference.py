"""CSV schema inference that scans every value and merges files by column name.

Spark's built-in inference applies the first file's header to all files, and fails or loses data when headers differ.
This module reads each file's own header and widens types by aggregation, first per file and then across files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    count,
    expr,
    get,
    lit,
    min_by,
    row_number,
    when,
)

from lentigo.functions import ieee, sql
from lentigo.functions.names import deduplicate_names
from lentigo.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from lentigo.operators.skew import HotGroups
from lentigo.schema import KeyColumns
from lentigo.sources.csv_files import (
    INFERRED_TYPES,
    split_fields,
    type_rank_sql,
    cast_field_sql,
)
from lentigo.workspace import materialize

MAX_COLUMNS = 10_000

_MAX_BROADCAST_SPLITS = 500_000
_LINE_KEYS = KeyColumns(row="line_id", group="file_name")


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Multiline records are not supported.

    Large files are read in splits, so line numbers are derived from the row counts of the preceding splits.
    """
    metadata_cols = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS start",
    ]
    lines_df = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id", *metadata_cols, "value AS line_text"
    )
    lines_df = materialize(lines_df)
    splits_df = lines_df.groupBy("file_name", "start").agg(
        count("*").alias("n"), F.max("line_id").alias("last_id")
    )
    offset_expr = (
        "sum(n) OVER (PARTITION BY file_name ORDER BY start) - last_id AS offset"
    )
    offsets_df = broadcast_if_small(
        splits_df.selectExpr("file_name", "start", offset_expr), _MAX_BROADCAST_SPLITS
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "start"])
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + offset AS line_no", "line_text"
    )


@dataclass(frozen=True)
class InferredCsv:
    """Data ``lines`` with their parsed fields or rejection reason, and a profile of each file's ``columns``.

    A line is malformed if it is empty, has invalid quoting or has a different field count than its header
    (``bad_shape``), or if its file has no well-formed header (``no_header``).
    """

    lines: DataFrame
    columns: DataFrame
    large_files: HotGroups

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> "InferredCsv":
        """Parse and profile distinct lines that have the schema returned by ``read_csv_lines``."""
        first_lines_df = (
            lines_df.where("line_no = 1")
            .groupBy("file_name")
            .agg(min_by("line_text", "line_id").alias("text"))
        )
        headers_df = materialize(
            first_lines_df.select("file_name", split_fields("text").alias("names"))
        )
        large_files = HotGroups.of_rows(lines_df, _LINE_KEYS)
        field_counts_df = headers_df.select(
            "file_name", array_size("names").alias("width")
        )
        data_df = large_files.join(
            lines_df.where("line_no != 1"), field_counts_df, how="left"
        )
        reason = "CASE WHEN width IS NULL THEN 'no_header' WHEN NOT array_size(fields) <=> width THEN 'bad_shape' END"
        parsed_df = materialize(
            data_df.withColumn("fields", split_fields("line_text")).withColumn(
                "reason", expr(reason)
            )
        )
        return cls(
            parsed_df,
            materialize(
                _profile_columns(parsed_df.where("reason IS NULL"), headers_df)
            ),
            large_files,
        )

    def malformed_lines(self) -> DataFrame:
        """Return the rejected lines with their raw text and ``reason``."""
        return self.lines.where("reason IS NOT NULL").select(
            "line_id", "file_name", "line_no", "line_text", "reason"
        )

    def typed_rows(self) -> DataFrame:
        """Return the valid lines in the merged schema, with nulls where a file lacks a column.

        The last two columns are ``file_name`` and ``line_id``. Duplicate column names (case-insensitive) get a suffix.
        """
        name_window = Window.partitionBy("file_name", "column_name").orderBy("position")
        columns_df = self.columns.withColumn("repeat", row_number().over(name_window))
        join_keys = ["column_name", "repeat"]
        distinct_df = columns_df.groupBy(*join_keys, "merged_type").agg(
            F.min("position").alias("position")
        )
        merged_cols = sorted(
            collect_bounded(distinct_df, MAX_COLUMNS, "columns"),
            key=lambda col: (col.position, *col),
        )
        ordinals = [
            (col.column_name, col.repeat, ordinal)
            for ordinal, col in enumerate(merged_cols)
        ]
        ordinals_df = create_local_df(
            columns_df.sparkSession,
            ordinals,
            "column_name string, repeat int, number int",
        )
        positions_df = columns_df.join(broadcast(ordinals_df), join_keys).groupBy(
            "file_name"
        )
        positions_df = positions_df.agg(
            expr("map_from_entries(collect_list((number, position))) AS places")
        )

        cast_exprs = [
            cast_field_sql(f"get(fields, places[{i}])", col.merged_type)
            for i, col in enumerate(merged_cols)
        ]
        names = deduplicate_names(
            [
                *(col.column_name or "unnamed" for col in merged_cols),
                "file_name",
                "line_id",
            ],
            key=str.lower,
        )
        valid_df = self.large_files.join(
            self.lines.where("reason IS NULL"), positions_df
        )
        return valid_df.selectExpr(*cast_exprs, "file_name", "line_id").toDF(*names)


def _profile_columns(valid_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Profile each column of each file: row and value counts, per-file and merged types, and finite min and max."""
    cells_df = valid_df.selectExpr(
        "file_name", "posexplode(fields) AS (position, text)"
    )
    ranked_df = cells_df.withColumn("rank", expr(type_rank_sql("text")))
    string_rank = len(INFERRED_TYPES) - 1
    type_names = lit(list(INFERRED_TYPES))
    numeric_df = ranked_df.withColumn(
        "number", when(F.col("rank") < string_rank, F.col("text").cast("double"))
    )
    stats_df = numeric_df.groupBy("file_name", "position").agg(
        count("*").alias("n_rows"),
        count("rank").alias("n_values"),
        F.max("rank").alias("rank"),
        *(
            expr(f"{agg_fn}({ieee.finite_or_null('number')}) AS {agg_fn}_value")
            for agg_fn in ("min", "max")
        ),
    )
    names_df = headers_df.selectExpr(
        "file_name", "posexplode(names) AS (position, column_name)"
    ).fillna("", ["column_name"])
    columns_df = names_df.join(stats_df, ["file_name", "position"], "left").fillna(
        0, ["n_rows", "n_values"]
    )
    merged_ranks_df = columns_df.groupBy("column_name").agg(
        coalesce(F.max("rank"), lit(string_rank)).alias("merged_rank")
    )
    return columns_df.join(merged_ranks_df, "column_name").select(
        "file_name",
        "position",
        "column_name",
        "n_rows",
        "n_values",
        get(type_names, F.col("rank")).alias("file_type"),
        get(type_names, F.col("merged_rank")).alias("merged_type"),
        *(
            when(F.col("rank") < string_rank, F.col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )
