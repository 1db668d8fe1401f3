"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lentigo.llm.expressions import unique_column_name
from lentigo.session import get_shuffle_partitions

ROWS_PER_SLICE = 100
# Caps the size of the broadcast. Any key outside this many most frequent keys holds under 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000
_SLICES_PER_PARTITION = 4


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    sizes: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``key``, salting the most frequent keys with a hash of ``spread_by``.

    ``sizes`` has two columns: the join key and its approximate count in ``rows``. It affects only the
    salting, never the result.
    """
    n_salts_col = unique_column_name(rows, "_slices")
    salt_col = unique_column_name(rows, "_salt")
    frequent_keys = (
        sizes.toDF(key, "_size")
        .where(col("_size") > ROWS_PER_SLICE)
        .orderBy(desc("_size"), key)
    )
    max_salts = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salts_per_key = least(ceil(col("_size") / ROWS_PER_SLICE), lit(max_salts))
    skewed_keys = broadcast(
        frequent_keys.limit(MAX_SKEWED_KEYS).select(
            key, salts_per_key.alias(n_salts_col)
        )
    )
    n_salts = coalesce(n_salts_col, lit(1))
    salted = rows.join(skewed_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), n_salts)
    )
    replicated = table.join(skewed_keys, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def left_join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``df`` to ``lookup``, a two-column table of unique keys and their values.

    Returns the joined DataFrame and the name of the value column, chosen not to collide with any in ``df``.
    """
    key_col = unique_column_name(df, "_key")
    value_col = unique_column_name(df, "_found")
    joined = df.join(lookup.toDF(key_col, value_col), key == col(key_col), "left")
    return joined.drop(key_col), value_col
