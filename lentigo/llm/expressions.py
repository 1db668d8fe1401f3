"""Column expressions for text processing, using only built-in Spark functions."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. All-ASCII text uses ``lower``, which is equivalent for it and faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds. An empty string yields one empty line."""
    return split(text, "\n")


def indices(n: Column) -> Column:
    """Return the array 0 to ``n`` - 1, or an empty array if ``n`` is not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array().cast("array<int>"))


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash per shingle of ``width`` words. Bind ``words`` with ``let`` to avoid re-evaluating it."""
    starts = indices(size(words) - width + 1)
    return transform(
        starts, lambda start: xxhash64(*(get(words, start + i) for i in range(width)))
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key from the document id and text hash. Duplicate rows have the same key."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def add_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace the columns that ``derive_columns`` builds from the expensive expression ``expr``.

    The expression is wrapped in a single-row generator, which blocks predicate and projection pushdown.
    It is therefore evaluated once per row, regardless of downstream transformations.
    """
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, explode(array(expr)))
        .withColumns(dict(derive_columns(col(temp_col))))
        .drop(temp_col)
    )
