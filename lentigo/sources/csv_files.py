"""CSV parsing in the project's dialect: RFC 4180 quoting, no whitespace trimming, and "" distinct from null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lentigo.functions.sql import quoted, with_expressions
from lentigo.operators.alignment import align_types
from lentigo.operators.frames import assert_no_violations
from lentigo.schema import AGE, LESION_SCHEMA, MISSING_TEXT, NUMERIC_COLUMNS

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty field as null unless nullValue is set to some other, unused string.
READ_OPTIONS = WRITE_OPTIONS | {"nullValue": "\uffff"}

STATUSES = ("ok", "bad_shape", "missing_key", "bad_target", "bad_number")
# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no int, line_text string, sent_at timestamp"
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?inf)?\z"
)
_BYTE_ORDER_MARK = "\ufeff"


def read_metadata_csv(
    spark: SparkSession, path: str, id_column: str = "image_id"
) -> DataFrame:
    """Read metadata CSV files whose header may contain any columns, in any order and case.

    Known columns are cast to their lesion schema types, and an invalid value fails the read; age remains a string.
    Unknown columns are inferred as the narrowest type that fits their values across all files, which costs an
    extra pass. Column names are lowercased, and ``id_column`` is renamed to ``image_id``.
    """
    raw_df = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", **READ_OPTIONS
    ).csv(path)
    renamed_df = raw_df.toDF(
        *("image_id" if name == id_column else name.lower() for name in raw_df.columns)
    )
    numeric_cols = [
        name
        for name in renamed_df.columns
        if name in (*NUMERIC_COLUMNS, "target") and name != AGE
    ]
    cleaned_df = with_expressions(
        renamed_df, {name: f"nullif({name}, '')" for name in numeric_cols}
    )
    inferred_df = infer_types(
        cleaned_df,
        [name for name in renamed_df.columns if name not in LESION_SCHEMA.names],
    )
    return align_types(
        inferred_df, StructType([LESION_SCHEMA[name] for name in numeric_cols])
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to the narrowest type that fits all its values. Empty columns remain strings."""
    if not columns:
        return df
    ranks = df.selectExpr(
        *(f"coalesce(max({type_rank_sql(quoted(name))}), -1)" for name in columns)
    ).first()
    casts = {
        name: cast_field_sql(quoted(name), INFERRED_TYPES[rank])
        for name, rank in zip(columns, ranks, strict=True)
    }
    return with_expressions(df, casts)


def type_rank_sql(field_expr: str) -> str:
    """Return SQL for the ``INFERRED_TYPES`` index of the narrowest type that fits a field; null for an empty field."""
    return rf"""CASE
        WHEN coalesce({field_expr}, '') = '' THEN NULL
        WHEN {field_expr} NOT RLIKE r'{_NUMBER_PATTERN}' THEN 2
        WHEN {field_expr} RLIKE r'\A[+-]?[0-9]++\z' AND try_cast({field_expr} AS BIGINT) IS NOT NULL THEN 0
        ELSE 1 END"""


def cast_field_sql(field_expr: str, data_type: str) -> str:
    """Return SQL that casts a field to one of ``INFERRED_TYPES``. Empty strings become null for numeric types."""
    return (
        field_expr
        if data_type == "string"
        else f"CAST(nullif({field_expr}, '') AS {data_type})"
    )


def split_fields(line_col: str) -> Column:
    """Split a column of CSV lines into arrays of any number of fields; null for an empty line or invalid quoting."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    is_well_formed = col(line_col).rlike(
        rf"\A(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )
    fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_well_formed, transform(fields, unquote))


def validate_headers(lines_df: DataFrame) -> None:
    """Raise an error unless every file's header lists the lesion columns in schema order."""
    header = translate(lower("line_text"), '"' + _BYTE_ORDER_MARK, "")
    invalid_df = lines_df.where(
        (col("line_no") == 1) & (header != ",".join(LESION_SCHEMA.names))
    )
    assert_no_violations(
        invalid_df.select("file_name"),
        "a delivery's header does not match the lesion schema",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each data line, plus typed lesion columns for the valid lines.

    The status is the first match among ``bad_shape`` (wrong field count or invalid quoting),
    ``missing_key``, ``bad_target``, ``bad_number`` and ``ok``. Materialize the result before filtering
    on status; otherwise Spark re-parses the line for every field that the status expression references.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in LESION_SCHEMA.names]
    )
    is_well_formed = col("line_text").rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{len(string_schema) - 1}}}{_FIELD_PATTERN}\z"
    )
    fields = when(
        is_well_formed, from_csv("line_text", string_schema.toDDL(), READ_OPTIONS)
    )

    raw_exprs = {name: f"_fields.{name}" for name in string_schema.names}
    raw_exprs[AGE] = f"nullif({raw_exprs[AGE]}, '{MISSING_TEXT}')"
    has_invalid_number = " OR ".join(
        f"{raw_exprs[name]} NOT RLIKE r'{_NUMBER_PATTERN}'" for name in NUMERIC_COLUMNS
    )
    status_expr = f"""CASE
        WHEN _fields IS NULL THEN 'bad_shape'
        WHEN coalesce(_fields.image_id, '') = '' OR coalesce(_fields.patient_id, '') = '' THEN 'missing_key'
        WHEN coalesce(_fields.target, '') NOT IN ('0', '1') THEN 'bad_target'
        WHEN {has_invalid_number} THEN 'bad_number'
        ELSE 'ok' END"""
    cast_exprs = {
        field.name: f"IF(status = 'ok', try_cast({raw_exprs[field.name]} AS {field.dataType.simpleString()}), NULL)"
        for field in LESION_SCHEMA
    }
    validated_df = (
        lines_df.where("line_no != 1")
        .withColumn("_fields", fields)
        .withColumn("status", expr(status_expr))
    )
    return with_expressions(validated_df, cast_exprs, drop=["_fields"])


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lesion rows from ``parse_lines``, with their source file, line ID and timestamp."""
    return parsed.where("status = 'ok'").selectExpr(
        *LESION_SCHEMA.names, "file_name", "line_id", "sent_at"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_lines``, with their raw text and rejection ``reason``."""
    columns = ("line_id", "file_name", "line_no", "line_text", "status AS reason")
    return parsed.where("status != 'ok'").selectExpr(*columns)
