"""Helpers for building wide projections from SQL strings.

A feature table has hundreds of columns. Building them as ``Column`` objects takes seconds of Py4J
calls, whereas SQL strings need a single call. Data values other than numbers are never interpolated
into the SQL.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines the given numeric columns into an array of doubles."""
    return array(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their exact names."""
    return df.selectExpr(*map(quoted, columns))


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add, replace and drop columns in a single projection."""
    drop_cols = set(drop)
    if not expressions and not drop_cols:
        return df
    projection = {name: quoted(name) for name in df.columns if name not in drop_cols}
    projection.update(
        {name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()}
    )
    return df.selectExpr(*projection.values())
