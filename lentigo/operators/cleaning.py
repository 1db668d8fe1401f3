"""Parse and impute numeric columns. Null, NaN and infinity are distinct cases that can be handled separately."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import DoubleType, FloatType, StringType

from lentigo.functions import ieee
from lentigo.functions.sql import double, quoted, with_expressions
from lentigo.operators.quantiles import profile_columns
from lentigo.schema import MISSING_TEXT

_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

FillValues = Mapping[str, float | None]


def parse_number(df: DataFrame, column: str) -> Column:
    """Cast a string or numeric column to double. Strings other than plain unsigned decimals become null."""
    value = col(column)
    if isinstance(df.schema[column].dataType, StringType):
        value = when(value.rlike(_DECIMAL_PATTERN), value)
    return value.cast("double")


def parse_status(df: DataFrame, column: str, sentinel: str = MISSING_TEXT) -> Column:
    """Classify the result of ``parse_number`` as ``ok``, ``missing`` (null or sentinel) or ``invalid``."""
    is_missing = isnull(column) | (col(column).cast("string") == sentinel)
    return (
        when(is_missing, "missing")
        .when(parse_number(df, column).isNull(), "invalid")
        .otherwise("ok")
    )


def compute_nan_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median of each column that contains NaN."""
    profiles = profile_columns(df, columns, lambda profile: profile.n_nan > 0)
    return {name: profile.median for name, profile in profiles.items() if profile.n_nan}


def compute_infinity_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median, infinities included, of each column that contains an infinite value."""
    profiles = profile_columns(df, columns, lambda profile: profile.n_infinite > 0)
    return {
        name: profile.median for name, profile in profiles.items() if profile.n_infinite
    }


def compute_finite_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median of each column's finite values, defaulting to 0 if there are none."""
    finite_df = with_expressions(
        df, {name: ieee.finite_or_null(quoted(name)) for name in columns}
    )
    return {
        name: profile.median or 0.0
        for name, profile in profile_columns(finite_df, columns).items()
    }


def is_nan(value: str) -> str:
    """Return a SQL predicate that matches NaN values."""
    return f"isnan({value})"


def is_unusable(value: str) -> str:
    """Return a SQL predicate that matches null, NaN and infinite values."""
    return f"({ieee.is_finite(value)} IS NOT TRUE)"


def fill_cells(
    df: DataFrame,
    predicate: Callable[[str], str],
    fill_values: FillValues,
    count_as: str | None = None,
) -> DataFrame:
    """Replace values matching ``predicate`` with their column's fill value.

    ``predicate`` maps a column to a SQL condition, as ``is_nan`` does. If ``count_as`` is set, a column with
    that name holds the number of values replaced in each row.
    """
    conditions = {name: predicate(quoted(name)) for name in fill_values}
    exprs = {
        name: f"IF({conditions[name]}, {double(fill)}, {quoted(name)})"
        for name, fill in fill_values.items()
    }
    if count_as:
        exprs[count_as] = (
            " + ".join(f"IF({condition}, 1, 0)" for condition in conditions.values())
            or "0"
        )
    return with_expressions(df, exprs)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns, defaulting to all floating-point columns."""
    if columns is None:
        columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, DoubleType | FloatType)
        ]
    return with_expressions(
        df, {name: ieee.nan_as_null(quoted(name)) for name in columns}
    )
