"""A pretrained byte-level prediction by partial matching (PPM) model, with escape method C and exclusion.

A context observed ``T`` times with ``D`` distinct next bytes assigns a byte seen ``n`` times the
probability ``n / (T + D)``, and escapes to the next shorter context with probability ``D / (T + D)``.
After an escape, the counts of the bytes that the longer context could have encoded are excluded from
``T``. Below the empty context, the model falls back to a uniform distribution over unseen bytes.

The context trie is stored as one table per depth. Each row is an edge: an n-gram of context and next
byte, packed into an integer with the oldest byte least significant. Its node is the n-gram without the
last byte, and its suffix link is the n-gram without the first. At most 256 rows share either key, so no
step has a hot key.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log10, shiftright, struct, when

from lentigo.llm.batches import (
    eight_byte_windows,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from lentigo.workspace import Materializer

MAX_ORDER = 6
ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the context before a text and is encoded once as the end-of-text marker.
BOUNDARY = b"\xff"


def byte_grams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end-of-text marker, after ASCII lowercasing, and the n-gram count per text."""
    counts = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    padded = b"".join(
        BOUNDARY * order + text + BOUNDARY for text in utf8_bytes(pc.ascii_lower(texts))
    )
    within_text = np.ones(len(padded), bool)
    within_text[
        concat_ranges(
            lengths_to_offsets(counts + order)[1:] - order, np.full(len(counts), order)
        )
    ] = False
    ngrams = eight_byte_windows(padded) & np.uint64(ALPHABET_SIZE ** (order + 1) - 1)
    return ngrams.view(np.int64)[within_text], counts


def add_ngram_log_probabilities(
    counts: DataFrame, order: int, materialize: Materializer
) -> DataFrame:
    """Add ``value``, the log10 probability of each n-gram's last byte, to the full ``counts`` table (token, n, n_all)."""
    counts_by_depth = [counts]
    for _ in range(order):
        counts_by_depth.append(
            materialize(
                counts_by_depth[-1]
                .groupBy(_suffix().alias("token"))
                .agg(F.sum("n").alias("n"))
            )
        )
    edges = _add_context_totals(counts_by_depth.pop(), 0).withColumn(
        "after_escape", -log10(ALPHABET_SIZE - col("distinct"))
    )
    for depth in range(1, order + 1):
        edges = _add_backoff_costs(counts_by_depth.pop(), edges, depth)
    log_prob = _code(col("n"), col("total"), col("distinct"), col("after_escape"))
    return edges.select("token", "n", "n_all", log_prob.alias("value"))


def _suffix() -> Column:
    return shiftright("token", 8)


def _add_context_totals(edges: DataFrame, depth: int) -> DataFrame:
    context_window = Window.partitionBy("context")
    totals = {
        "total": F.sum("n").over(context_window),
        "distinct": count_if(col("n") > 0).over(context_window),
    }
    return edges.withColumn(
        "context", col("token") % ALPHABET_SIZE**depth
    ).withColumns(totals)


def _add_backoff_costs(
    edges: DataFrame, lower_order_edges: DataFrame, depth: int
) -> DataFrame:
    """Add context totals and ``after_escape``, the byte's log10 probability in shorter contexts, to one depth's edges."""
    stats = struct("n", "total", "distinct", "after_escape")
    suffix_links = lower_order_edges.select(
        col("token").alias("suffix"), stats.alias("shorter")
    )
    joined = _add_context_totals(
        edges.withColumn("suffix", _suffix()).join(suffix_links, "suffix"), depth
    )
    suffix_stats = col("shorter")
    excluded_count = F.sum(when(col("n") > 0, suffix_stats["n"]).otherwise(0)).over(
        Window.partitionBy("context")
    )
    backoff_log_prob = _code(
        suffix_stats["n"],
        suffix_stats["total"] - col("excluded"),
        suffix_stats["distinct"],
        suffix_stats["after_escape"],
    )
    return joined.withColumn("excluded", excluded_count).withColumn(
        "after_escape", backoff_log_prob
    )


def _code(n: Column, total: Column, distinct: Column, after_escape: Column) -> Column:
    """Return a byte's log10 probability in a context, with backoff. An unseen context escapes with probability 1."""
    escape_log_prob = when(
        distinct > 0, log10(distinct / (total + distinct))
    ).otherwise(0.0)
    return when(n > 0, log10(n / (total + distinct))).otherwise(
        escape_log_prob + after_escape
    )
