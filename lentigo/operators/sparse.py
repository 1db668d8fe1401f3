"""Sparse one-hot encoding for high-cardinality categorical columns.

The vocabulary stays in a DataFrame: it is indexed using range partitioning and applied with joins, and only its size
is collected to the driver. Values are compared as exact strings, as in ``lentigo.operators.encoding``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from lentigo.functions import ieee, sql
from lentigo.functions.names import indicator_name
from lentigo.operators.ordering import with_position
from lentigo.operators.skew import HotGroups, null_safe_group_key
from lentigo.schema import KeyColumns

# A column's vocabulary is broadcast up to this size; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class SparseEncoding:
    """Sparse encoder whose vectors hold the numeric columns ``numbers``, then one indicator per ``vocabulary`` row.

    The vocabulary has the columns ``column_name``, ``category``, ``position`` and ``indicator`` (the sanitized feature
    name). It is read several times, so persist it between ``fit`` and ``encode``.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "SparseEncoding":
        """Index the distinct non-null values of ``categorical_cols``, ordered by column and then by code point."""
        categories_expr = sql.array(
            f"string({sql.quoted(name)})" for name in categorical_cols
        )
        exploded_df = df.selectExpr(
            f"posexplode(CAST({categories_expr} AS ARRAY<STRING>)) AS (column_no, category)"
        )
        indexed_df = with_position(
            exploded_df.where("category IS NOT NULL").distinct(),
            [],
            ["column_no", "category"],
        )
        column_name = lit(list(categorical_cols)).cast("array<string>")[
            col("column_no")
        ]
        vocabulary = indexed_df.select(
            column_name.alias("column_name"),
            "category",
            (col("position") + len(numeric_cols)).cast("int").alias("position"),
            indicator_name(column_name, col("category")).alias("indicator"),
        )
        return cls(tuple(numeric_cols), tuple(categorical_cols), vocabulary)

    @property
    def n_indicators(self) -> int:
        """The size of the vocabulary."""
        return sum(n_entries for n_entries, _ in self._sizes.values())

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return len(self.numbers) + self.n_indicators

    def encode(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add the sorted ``indices`` of non-zero features, their values (``entries``) and the active ``indicators``.

        Null and NaN numeric values are stored as null entries. Null and unseen categories activate no indicator.
        """
        lookup_cols = [f"_found_{i}" for i in range(len(self.categories))]
        encoded_df = df
        for name, output_col in zip(self.categories, lookup_cols, strict=True):
            encoded_df = self._look_up(encoded_df, df, name, output_col, id_column)
        values = [f"double({sql.quoted(name)})" for name in self.numbers]
        structs = [
            f"struct({i} AS place, {ieee.nan_as_null(value)} AS entry)"
            for i, value in enumerate(values)
        ]
        structs += [
            f"struct({name}.position AS place, 1D AS entry)" for name in lookup_cols
        ]
        nonzero_expr = f"filter({sql.array(structs)}, cell -> cell.place IS NOT NULL AND NOT cell.entry <=> 0)"
        names_expr = f"array_compact(CAST({sql.array(f'{name}.indicator' for name in lookup_cols)} AS ARRAY<STRING>))"
        columns = {
            "indices": "_cells.place",
            "entries": "_cells.entry",
            "indicators": names_expr,
        }
        return sql.with_expressions(
            encoded_df.withColumn("_cells", expr(nonzero_expr)),
            columns,
            drop=["_cells", *lookup_cols],
        )

    def vector(self, missing: float = float("nan")) -> Column:
        """Build an MLlib sparse vector from ``indices`` and ``entries``, replacing nulls with ``missing``.

        Parsing JSON is the only way to build such a vector without leaving the JVM.
        """
        values = f"transform(entries, entry -> coalesce(entry, {sql.double(missing)}))"
        struct_col = expr(
            f"struct(struct(0 AS type, {self.n_features} AS size, indices, {values} AS values) AS vector)"
        )
        return from_json(to_json(struct_col), StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """The vocabulary entry count and estimated size in bytes for each categorical column."""
        n_bytes = F.sum(
            octet_length("category") + octet_length("indicator") + _BYTES_PER_ENTRY
        )
        return {
            row[0]: row[1:]
            for row in self.vocabulary.groupBy("column_name")
            .agg(count("*"), n_bytes)
            .collect()
        }

    def _look_up(
        self,
        df: DataFrame,
        source_df: DataFrame,
        input_col: str,
        output_col: str,
        id_column: str,
    ) -> DataFrame:
        vocab_df = self.vocabulary.where(col("column_name") == input_col)
        lookup_df = vocab_df.select(
            null_safe_group_key("category").alias("_key"),
            struct("position", "indicator").alias(output_col),
        )
        keyed_df, (_, n_bytes) = df.withColumn(
            "_key", null_safe_group_key(input_col)
        ), self._sizes.get(input_col, (0, 0))
        if n_bytes <= MAX_BROADCAST_BYTES:
            return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")
        hot_groups = HotGroups.of_rows(
            source_df.select(null_safe_group_key(input_col).alias("_key")),
            KeyColumns(sql.quoted(id_column), "_key"),
        )
        return hot_groups.join(
            keyed_df, lookup_df, may_broadcast=False, how="left"
        ).drop("_key")
