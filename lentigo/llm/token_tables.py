"""Corpus token counts and per-text sums of token values, for vocabularies of any size.

A tokenizer converts texts to 64-bit tokens. Values are stored in a lookup table with one row per token. The
table's *head* holds the tokens that each account for more than ``1 / MAX_HEAD`` of all occurrences, so it has
at most ``MAX_HEAD`` rows. It is broadcast and covers most of every text. The *tail* is looked up with a join,
and by construction has no hot keys.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode

from lentigo.llm.batches import (
    list_array,
    iter_text_chunks,
    runs,
    unique_counts,
    text_udf,
)

# Maps texts to a flat array of signed 64-bit tokens and the token count of each text, which must be at least one.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_HEAD = 1 << 22
_MAX_PENDING = 1 << 20


def count_tokens(texts: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Count each ``token`` in the ``text`` column: ``n_all`` over all rows, and ``n`` over training (``learn``) rows."""
    partial_counts = texts.select("text", "learn").mapInArrow(
        partial(_count_partition_tokens, tokenize), "token long, n long, n_all long"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
    )


def compute_head_sums(text: Column, tokenize: Tokenizer, table: DataFrame) -> Column:
    """Look up a text's tokens in the broadcast head of ``table`` (token, n, n_all, value).

    Returns a struct of ``n_tokens``, the text's token count; ``n_known``, the number of head tokens with a
    positive ``n``; ``value``, the sum over its head tokens; and ``tail``, the tokens not found in the head.
    """
    spark = table.sparkSession
    (total_count,) = table.agg(F.sum("n_all")).first()
    head = (
        table.where(col("n_all") > (total_count or 0) / MAX_HEAD)
        .select("token", "value", col("n") > 0)
        .toArrow()
    )
    tokens, values, is_known = (column.to_numpy() for column in head.columns)
    # Append a sentinel entry for lookup misses, which have index -1.
    head_broadcast = spark.sparkContext.broadcast(
        (pd.Index(tokens), np.append(values, 0.0), np.append(is_known, False))
    )
    result_schema = "n_tokens long, n_known long, value double, tail array<long>"
    return text_udf(spark, partial(_look_up, tokenize, head_broadcast), result_schema)(
        text
    )


def compute_tail_sums(tails: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``tail`` tokens to ``table`` and return ``n_known`` and the summed ``value`` per ``row``.

    ``row`` must be unique in ``tails``. Rows with an empty tail are omitted.
    """
    matched = tails.select("row", explode("tail").alias("token")).join(table, "token")
    return matched.groupBy("row").agg(
        count_if(col("n") > 0).alias("n_known"), F.sum("value").alias("value")
    )


def _count_partition_tokens(
    tokenize: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial token counts, merging the buffer when full and flushing it if that frees too little."""
    pending = []
    for batch in batches:
        for is_training in (True, False):
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["learn"], is_training))
            ):
                tokens, counts = unique_counts(tokenize(chunk)[0])
                pending.append((tokens, counts * is_training, counts))
                if sum(len(part[0]) for part in pending) > _MAX_PENDING:
                    pending = [_sum_by_token(pending)]
                    if 4 * len(pending[0][0]) > 3 * _MAX_PENDING:
                        yield pa.record_batch(
                            list(pending.pop()), ["token", "n", "n_all"]
                        )
    if pending:
        yield pa.record_batch(list(_sum_by_token(pending)), ["token", "n", "n_all"])


def _sum_by_token(
    partial_counts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    tokens, *counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(tokens, kind="stable")
    starts, _ = runs(tokens[order])
    return tokens[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in counts
    )


def _look_up(tokenize: Tokenizer, head: Broadcast, texts: pa.Array) -> pa.StructArray:
    index, values, is_known = head.value
    tokens, counts = tokenize(texts)
    head_idx = index.get_indexer(tokens)
    starts = np.cumsum(counts) - counts
    miss_idx = np.flatnonzero(head_idx < 0)
    columns = {
        "n_tokens": counts.astype(np.int64),
        "n_known": np.add.reduceat(is_known[head_idx], starts, dtype=np.int64),
        "value": np.add.reduceat(values[head_idx], starts),
        "tail": list_array(
            tokens[miss_idx],
            np.diff(np.searchsorted(miss_idx, starts), append=len(miss_idx)),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
