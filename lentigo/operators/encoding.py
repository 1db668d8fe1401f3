"""Categorical encoding with vocabularies that are fitted on one DataFrame and applied to others.

Matching is exact: case, whitespace and Unicode form are significant, and the empty string is a valid category.
Null and unseen values are treated as missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    count,
    lit,
    lower,
)

from lentigo.functions.names import indicator_name, deduplicate_names
from lentigo.functions.sql import quoted, with_expressions
from lentigo.operators.frames import collect_bounded
from lentigo.operators.ordering import with_position

# Maximum vocabulary size for one-hot encoding, which creates one column per category.
# ``with_ordinal_codes`` and ``lentigo.operators.sparse`` have no such limit.
MAX_INDICATORS = 10_000
_MAX_BROADCAST_CODES = 500_000


def cross_category(left_col: str, right_col: str) -> Column:
    """Concatenate two categorical columns with an underscore. The result is null if either is null."""
    return concat(left_col, lit("_"), right_col)


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and ``category`` rows, dropping nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "category").where(
        "category IS NOT NULL"
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column with their ``n_rows`` count and ``indicator`` name."""
    counts_df = (
        unpivot_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.withColumn(
        "indicator", indicator_name(col("column_name"), col("category"))
    )


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a vocabulary of any size by indexing the output of ``count_categories`` in code-point order.

    ``ordinal`` is the index within a column and ``position`` the index across all columns. ``collides`` flags
    indicator names that are not unique when case is ignored.
    """
    column_order = array_position(lit(list(columns)), col("column_name"))
    indexed_df = with_position(
        count_categories(df, columns), [], [column_order, "category"]
    )
    offsets_df = indexed_df.groupBy("column_name").agg(F.min("position").alias("start"))
    name_count = count("*").over(Window.partitionBy(lower("indicator")))
    return indexed_df.join(broadcast(offsets_df), "column_name").select(
        "column_name",
        "category",
        (col("position") - col("start")).cast("int").alias("ordinal"),
        col("position").cast("int"),
        "n_rows",
        "indicator",
        (name_count > 1).alias("collides"),
    )


def with_ordinal_codes(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code``, the value's ordinal in a stored table produced by ``build_vocabulary``.

    Each column's cardinality is counted first. Small lookups are broadcast; larger ones use a sort-merge join
    and rely on adaptive query execution to split partitions skewed by frequent categories.
    """
    cardinalities = dict(vocabulary_df.groupBy("column_name").count().collect())
    for name in columns:
        codes_df = vocabulary_df.where(col("column_name") == name)
        lookup_df = codes_df.select(
            col("category").alias(name), col("ordinal").alias(f"{name}_code")
        )
        df = df.join(
            lookup_df.hint(
                "broadcast"
                if cardinalities.get(name, 0) <= _MAX_BROADCAST_CODES
                else "merge"
            ),
            name,
            "left",
        )
    return df


class Category(NamedTuple):
    """A value of a categorical column and the name of its 0/1 indicator."""

    column_name: str
    category: str
    indicator: str


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary small enough for one-hot encoding, sorted by column and then by code point."""

    columns: tuple[str, ...]
    categories: tuple[Category, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Fit a vocabulary on the distinct values of ``columns``."""
        return cls.of_table(count_categories(df, columns), columns)

    @classmethod
    def of_table(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Load a vocabulary from a DataFrame that has the fields of ``Category``."""
        rows = collect_bounded(
            df.select(*Category._fields), MAX_INDICATORS, "categories to encode"
        )
        rows.sort(key=lambda row: (columns.index(row.column_name), row.category))
        return cls(tuple(columns), tuple(Category(*row) for row in rows))

    @cached_property
    def inputs(self) -> dict[str, str]:
        """Map each indicator's feature name to its column name. They differ only on case-insensitive collisions."""
        names = deduplicate_names(entry.indicator for entry in self.categories)
        return dict(zip(names, deduplicate_names(names, key=str.lower), strict=True))

    def values_of(self, column_name: str) -> list[str]:
        """Return a column's categories in vocabulary order."""
        return [
            entry.category
            for entry in self.categories
            if entry.column_name == column_name
        ]

    def place_of(self, column_name: str) -> Column:
        """Return the value's 1-based index in the column's categories: 0 if unseen, null if the value is null."""
        return array_position(
            lit(self.values_of(column_name)).cast("array<string>"), col(column_name)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot encode the categorical columns, replacing them with one 0/1 column per known category."""
        indicator_exprs = (
            f"CAST({quoted(name)} <=> {index}L AS INT)"
            for name in self.columns
            for index in range(1, len(self.values_of(name)) + 1)
        )
        indexed_df = df.withColumns(
            {name: self.place_of(name) for name in self.columns}
        )
        return with_expressions(
            indexed_df,
            dict(zip(self.inputs.values(), indicator_exprs, strict=True)),
            drop=self.columns,
        )
