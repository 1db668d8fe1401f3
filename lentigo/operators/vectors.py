"""Dense feature vectors stored in a single array column.

Assembling the features reduces hundreds of columns to a few, so each pass during model fitting copies
them as one block and the query plans stay small.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame

from lentigo.functions import sql
from lentigo.operators.frames import ensure_parallelism
from lentigo.workspace import materialize

_VALUES_PER_BATCH = 500_000
# Minimum vector width used for batch sizing, since a task's per-row intermediate results also use memory.
_MIN_WIDTH = 50


@dataclass(frozen=True)
class Vectors:
    """A DataFrame whose ``values`` column holds the features in ``names`` order; nulls are missing values."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def assemble(
        cls, df: DataFrame, feature_cols: Mapping[str, str], keep: Sequence[str]
    ) -> "Vectors":
        """Assemble ``feature_cols`` (feature name to column name) into a vector, retaining the ``keep`` columns."""
        values_expr = f"CAST({sql.double_array(feature_cols.values())} AS ARRAY<DOUBLE>) AS values"
        return cls(
            df.selectExpr(*map(sql.quoted, keep), values_expr), tuple(feature_cols)
        )

    @property
    def rows_at_once(self) -> int:
        """The batch size in rows that yields a matrix of a few MB, so a task can hold several copies in memory."""
        return math.ceil(_VALUES_PER_BATCH / max(len(self.names), _MIN_WIDTH))

    def materialized(self) -> "Vectors":
        """Checkpoint the rows and ensure there are enough partitions for the available cores."""
        return replace(self, rows=ensure_parallelism(materialize(self.rows)))

    def where(self, condition: str | Column) -> "Vectors":
        """Filter the rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def stack(self, other: DataFrame, join_key: str, feature_col: str) -> "Vectors":
        """Left join ``other`` on ``join_key`` and append its ``feature_col`` to the vector."""
        exprs = {"values": f"array_append(values, {sql.quoted(feature_col)})"}
        return Vectors(
            sql.with_expressions(self.rows.join(other, join_key, "left"), exprs),
            (*self.names, feature_col),
        )

    def masked(self, prefix: str, where: str = "true") -> "Vectors":
        """Zero out every feature whose name starts with ``prefix``, simulating an unseen category."""
        slices, start = ["slice(values, 1, 0)"], 1
        for is_masked, group in groupby(
            self.names, lambda name: name.startswith(prefix)
        ):
            length = len(list(group))
            slices.append(
                f"array_repeat(0D, {length})"
                if is_masked
                else f"slice(values, {start}, {length})"
            )
            start += length
        values_expr = f"IF({where}, concat({', '.join(slices)}), values)"
        return replace(
            self, rows=sql.with_expressions(self.rows, {"values": values_expr})
        )

    def with_masked_copies(self, prefix: str) -> "Vectors":
        """Return each row and a masked copy of it in a single scan; the ``masked`` column flags the copy."""
        duplicated = replace(
            self,
            rows=self.rows.selectExpr("*", "explode(array(false, true)) AS masked"),
        )
        return duplicated.masked(prefix, where="masked")
