"""Detect periodic runs (word-level tandem repeats) in text with a seed-and-extend search along diagonals.

A run of period q is a range of the diagonal on which word i equals word i + q. It overlaps its shifted copy by at
least half the minimum length and by at least q words, so two equal k-grams in that overlap can seed it. Occurrences
of a k-gram within a document are paired and each pair is extended in both directions. Tracking the furthest word
covered at each lag avoids extending the same range twice.

Longer periods guarantee longer overlaps, so their seeds are longer and further apart. A text therefore has
O(n log n) seeds even if it is a single repeated word. Texts are processed row by row, without a shuffle.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    sha2,
    size,
    transform,
)

from lentigo.llm.batches import list_array, lengths_to_offsets, text_udf
from lentigo.llm.expressions import unique_column_name, text_or_empty

MIN_LENGTH = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

Seed = tuple[int, int, np.ndarray]


def find_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start, then period) and the ``collapsed`` text to each row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal periodic span that
    is at least ``min_length`` words long and at least twice its smallest period. ``collapsed`` drops the words after
    the first period of each run and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Rows are processed independently, so null ids
    and duplicate rows are preserved. Each text is held in memory in full, at about 150 bytes per word. Existing
    columns with the three output names are replaced and others are kept. Empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError(f"a run has two words at least, not {min_length}")
    runs_udf = text_udf(
        docs.sparkSession, partial(_find_runs_in_batch, min_length), _RESULT_SCHEMA
    )
    temp_col = unique_column_name(docs, "_found")
    output_cols = {
        field: col(temp_col)[field] for field in ("n_words", "runs", "collapsed")
    }
    return (
        docs.withColumn(temp_col, runs_udf(text_or_empty(text_col)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def summarize_runs(runs_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summarize each ``find_periodic_runs`` row: run count, longest run, and hashes of the runs and collapsed text.

    Ties for the longest run go to the first one, and its four columns are null if there are no runs.
    ``exponent_milli`` is the number of times its period repeats, in thousandths.
    """

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", *(run[field] for field in _RUN_FIELDS)), lit("\n"))

    longest_run = get(
        "runs",
        (array_position("runs.length", array_max("runs.length")) - 1).cast("int"),
    )
    return runs_df.select(
        id_col,
        size("runs").cast("long").alias("n_runs"),
        *(longest_run[field].alias(field) for field in _RUN_FIELDS),
        floor(1000 * longest_run["length"] / longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs_in_sequence(
    words: np.ndarray, min_length: int = MIN_LENGTH
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run in an integer sequence, sorted by start, then period.

    Seeds are processed by position, then lag, so each run is first found at its smallest period. The diagonals for
    multiples of that period are then marked as covered, since they would only rediscover the same run.
    """
    seed_width = (min_length + 1) // 2
    grams = _assign_kgram_ids(words, seed_width)
    widest_first = [
        (width, memoryview(kgram_ids)) for width, kgram_ids in reversed(grams.items())
    ]
    covered_until = np.zeros(len(words), np.int64)
    runs = []
    for anchor, _, lags in heapq.merge(*_seeds_by_scale(grams, seed_width)):
        for lag in lags[covered_until[lags] <= anchor].tolist():
            if covered_until[lag] > anchor:
                continue
            start, end = _extend(widest_first, anchor, lag)
            covered_until[lag], length = end, end - start + lag
            if length >= max(min_length, 2 * lag):
                runs.append((start, length, lag))
                multiples = np.arange(2 * lag, length, lag)
                covered_until[multiples] = np.maximum(
                    covered_until[multiples], start + length - multiples
                )
    return sorted(runs)


def _find_runs_in_batch(min_length: int, texts: pa.Array) -> pa.Array:
    """Find runs in a batch as one sequence. Word ids are unique to each text, so no seed or run spans two texts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_indices = (
        tokens.value_parent_indices().filter(is_word).to_numpy().astype(np.int64)
    )
    n_words = np.bincount(text_indices, minlength=len(texts))
    batch_runs = find_runs_in_sequence(
        text_indices << 32 | words.dictionary_encode().indices.to_numpy(), min_length
    )
    starts, lengths, periods = np.array(batch_runs, np.int64).reshape(-1, 3).T.copy()

    repeat_start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    keep_mask = (
        np.cumsum(
            repeat_start_counts
            - np.bincount(starts + lengths, minlength=len(words) + 1)
        )[:-1]
        == 0
    )
    retained_words = list_array(
        words.filter(keep_mask),
        np.bincount(text_indices[keep_mask], minlength=len(texts)),
    )
    runs = pa.StructArray.from_arrays(
        [starts - lengths_to_offsets(n_words)[text_indices[starts]], lengths, periods],
        _RUN_FIELDS,
    )
    runs_by_text = list_array(
        runs, np.bincount(text_indices[starts], minlength=len(texts))
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [pa.array(n_words), runs_by_text, collapsed], ["n_words", "runs", "collapsed"]
    )


def _assign_kgram_ids(words: np.ndarray, seed_width: int) -> dict[int, np.ndarray]:
    """Map each width to the k-gram id at every position. Equal k-grams share an id; unique ones get a negative id.

    Uses prefix doubling, with ``seed_width`` as one of the widths, until nothing repeats. Each id is derived from the
    ids of the k-gram's two halves, so there are no hash collisions. Only positions where both halves repeat are checked.
    """
    grams = {}
    width = 1
    positions = np.arange(len(words))
    keys = words
    while len(positions):
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        grams[width] = kgram_ids = ~np.arange(len(words), dtype=np.int32)
        kgram_ids[positions[is_repeated]] = codes[is_repeated]
        shift = min(width, seed_width - width) if width < seed_width else width
        positions = np.flatnonzero((kgram_ids[:-shift] >= 0) & (kgram_ids[shift:] >= 0))
        width = width + shift
        keys = (
            kgram_ids[positions].astype(np.int64) << 32 | kgram_ids[positions + shift]
        )
    return grams


def _seeds_by_scale(
    grams: dict[int, np.ndarray], seed_width: int
) -> Iterator[Iterator[Seed]]:
    """Yield a seed iterator per lag range. Striding is safe: a ``2 * width`` overlap contains a width-aligned k-gram."""
    for width, kgram_ids in grams.items():
        if width == seed_width:
            yield _iter_seeds(kgram_ids, 1, range(1, 2 * width))
        if width >= seed_width:
            yield _iter_seeds(kgram_ids, width, range(2 * width, 4 * width))


def _iter_seeds(names: np.ndarray, stride: int, lags: range) -> Iterator[Seed]:
    """Yield (position, ``lags.start``, matching lags) for each ``stride``-th position whose k-gram recurs in ``lags``."""
    positions = np.flatnonzero(names >= 0)
    keys = names[positions].astype(np.int64) << 32 | positions
    sorted_keys = np.sort(keys)
    anchors = keys[positions % stride == 0]
    match_starts = np.searchsorted(sorted_keys, anchors + lags.start)
    match_ends = np.searchsorted(sorted_keys, anchors + lags.stop)
    for key, low, high in zip(
        *(
            column[match_starts < match_ends].tolist()
            for column in (anchors, match_starts, match_ends)
        ),
        strict=True,
    ):
        yield key & 0xFFFFFFFF, lags.start, sorted_keys[low:high] - key


def _extend(
    widest_first: list[tuple[int, memoryview]], anchor: int, lag: int
) -> tuple[int, int]:
    """Return the longest range around ``anchor`` whose words recur ``lag`` positions later, in O(log n) steps."""
    start = end = anchor
    for width, kgram_ids in widest_first:
        while end + lag < len(kgram_ids) and kgram_ids[end] == kgram_ids[end + lag]:
            end += width
        while (
            start >= width
            and kgram_ids[start - width] == kgram_ids[start - width + lag]
        ):
            start -= width
    return start, end
