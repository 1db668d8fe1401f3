"""Skew-aware joins and aggregations for group keys where one group may hold a large share of all rows."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from lentigo.functions.sql import quoted
from lentigo.operators.frames import create_local_df
from lentigo.schema import LESION_KEYS, KeyColumns
from lentigo.session import get_shuffle_partitions

HOT_GROUP_ROWS = 10_000
ROWS_PER_SLICE = 1_000
# Limits the size of the broadcast hot-key table. Any group outside the top MAX_HOT_GROUPS holds
# under 0.01% of the rows and is shuffled without salting.
MAX_HOT_GROUPS = 10_000
_SALTS_PER_PARTITION = 8


def null_safe_group_key(column: str) -> Column:
    """Encode a column as a non-null string key, so that nulls can be joined and salted like any other group."""
    return expr(f"coalesce('=' || string({quoted(column)}), '')")


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for one task. ``slices`` maps each group key to its number of salt buckets."""

    slices: dict
    keys: KeyColumns = LESION_KEYS

    @classmethod
    def of_rows(cls, df: DataFrame, keys: KeyColumns = LESION_KEYS) -> "HotGroups":
        """Detect hot groups by counting the rows per group."""
        return cls.of_sizes(df.groupBy(keys.group).count(), "count", keys)

    @classmethod
    def of_sizes(
        cls, groups_df: DataFrame, size_col: str, keys: KeyColumns = LESION_KEYS
    ) -> "HotGroups":
        """Detect hot groups from a table with one row per group and its row count in ``size_col``."""
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(
            groups_df.sparkSession
        )
        large_groups_df = groups_df.select(keys.group, size_col).where(
            col(size_col) > HOT_GROUP_ROWS
        )
        largest_groups = large_groups_df.orderBy(desc(size_col)).take(MAX_HOT_GROUPS)
        return cls(
            {
                group: min(math.ceil(n / ROWS_PER_SLICE), max_salts)
                for group, n in largest_groups
            },
            keys,
        )

    def join(
        self,
        df: DataFrame,
        groups_df: DataFrame,
        may_broadcast: bool = True,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``groups_df``, which has one row per group, salting the hot keys.

        A hot group's rows are spread across its salt buckets, and its ``groups_df`` row is replicated for
        each bucket. Spark estimates any array or map at only a few bytes, so pass ``may_broadcast=False``
        if ``groups_df`` contains large ones.
        """
        join_keys = [self.keys.group]
        if self.slices:
            hot_keys_df = self._table(df)
            n_salts = coalesce("_slices", lit(1))
            df = df.join(hot_keys_df, join_keys, "left").withColumn(
                "_salt", pmod(F.hash(self.keys.row), n_salts)
            )
            groups_df = groups_df.join(hot_keys_df, join_keys, "left").withColumn(
                "_salt", explode(sequence(lit(0), n_salts - 1))
            )
            join_keys = [*join_keys, "_salt"]
        return df.join(
            groups_df if may_broadcast else groups_df.hint("merge"), join_keys, how
        ).drop("_slices", "_salt")

    def summarize(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-group aggregation whose partial results are much wider than the input rows.

        A small group has about one row per input partition, so map-side aggregation would only increase
        the shuffle size; its rows are shuffled unaggregated. Hot groups are aggregated map-side, and
        only their partial results are shuffled.
        """
        group_col = self.keys.group
        if not self.slices:
            return agg_fn(df.repartition(group_col))
        hot_keys_df = self._table(df)
        small_groups_df = agg_fn(
            df.join(hot_keys_df, group_col, "left_anti").repartition(group_col)
        )
        return small_groups_df.unionByName(
            agg_fn(df.join(hot_keys_df, group_col, "left_semi"))
        )

    def _table(self, df: DataFrame) -> DataFrame:
        schema = df.select(self.keys.group, lit(0).alias("_slices")).schema
        return broadcast(create_local_df(df.sparkSession, self.slices.items(), schema))
