"""Exact substring deduplication across documents, using a partitioned suffix array.

Texts are packed into blocks, which are written once and never shuffled, and the suffix array is
partitioned into buckets by anchor (see ``segments``). Blocks and buckets are bounded in size and exchange
messages (see ``parcels``), routed through ``relays`` when there are too many for an all-to-all exchange:

1. Blocks send their anchor counts to the buckets, which reply with the anchors that occur more than once.
   A suffix with a unique anchor cannot be a duplicate, so most of the text is never shuffled.
2. Blocks deduplicate the segments of repeated anchors locally and send them to the buckets. The windows
   of a hot anchor are partitioned individually by their full content.
3. Each bucket sorts its suffixes (see ``suffix_sort``). In each run of equal suffixes, those outside the
   document with the smallest id are marked for removal, and the marks are sent back to the blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from lentigo.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    slice_by_budget,
    unique_counts,
    utf8_bytes,
)
from lentigo.llm.expressions import text_or_empty
from lentigo.llm.parcels import MESSAGE_SCHEMA, pack, unpack
from lentigo.llm.relays import FAN_OUT, ShuffleRouter
from lentigo.llm.segments import Segmenter
from lentigo.llm.suffix_sort import equal_suffix_classes
from lentigo.session import get_shuffle_partitions
from lentigo.sources.storage import Storage
from lentigo.workspace import (
    create_application_folder,
    materialize,
    release_shuffles,
    ship_package,
)

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
HOT_ANCHOR_COUNT = 20_000
_BLOCKS_PER_TASK = 4
_BUCKETS_PER_TASK = 4
_SEGMENTS_PER_CHUNK = 1 << 14
_TEXT_OVERHEAD = 16

_COUNT_DTYPE = np.dtype([("hash", "<u4"), ("n", "<u2")])
_REPEATED_DTYPE = np.dtype([("key", "<i8"), ("is_hot", "?")])
# The windows at `start` are removed if `like` is _REMOVED; otherwise they inherit the result of those at offset `like`.
_MARK_DTYPE = np.dtype([("start", "<i4"), ("n_windows", "<i2"), ("like", "<i4")])
_REMOVED = -1

_BLOCK_SCHEMA = "ids array<long>, lengths array<long>, n_bytes long, data binary"
_RESULT_SCHEMA = "id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: its integer id, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as byte ranges [``start``, ``stop``), and ``kept``, the remaining UTF-8 bytes. A span may end
    inside a character, so ``kept`` is binary. Substrings are matched against the original input, never cross
    document boundaries, and are verified byte by byte before anything is removed.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are not
    removed. Rows with a null id are excluded from matching and keep their full text. Each text is loaded fully
    into memory, which limits it to tens of megabytes. Other columns are ignored; empty input gives empty output.
    """
    if not 8 <= min_bytes <= 500:
        raise ValueError("min_bytes must lie between 8 and 500")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    folder = create_application_folder(spark, "text-blocks")
    storage = Storage.of(spark, folder)
    blocks = _write_blocks(texts, folder)
    n_blocks, n_bytes = blocks.agg(
        count("*"), coalesce(F.sum("n_bytes"), lit(0))
    ).first()
    segmenter = Segmenter(
        min_bytes, max(get_shuffle_partitions(spark), n_bytes // BUCKET_BYTES)
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK)
    route = ShuffleRouter(max(n_blocks, segmenter.n_buckets), FAN_OUT)
    process_buckets = partial(_process_buckets, segmenter.n_buckets, route)

    def process_blocks(
        answers: DataFrame, handler: Callable[[_Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        block_index = blocks.selectExpr(
            "block AS address", "_metadata.file_name", "_metadata.row_index"
        )
        inputs = block_index, route.deliver(answers, n_tasks)
        index_groups, message_groups = (
            df.repartition(n_tasks, "address").groupBy("address") for df in inputs
        )
        cogrouped = index_groups.cogroup(message_groups)
        return cogrouped.applyInArrow(
            lambda location, rows: handler(
                _Block.at(storage, location), route.open(rows)
            ),
            schema,
        )

    anchor_counts = blocks.mapInArrow(
        partial(_count_anchors, segmenter, route), MESSAGE_SCHEMA
    )
    repeated_anchors = process_buckets(
        anchor_counts, partial(_find_repeated_anchors, HOT_ANCHOR_COUNT)
    )
    segments = process_blocks(
        repeated_anchors,
        partial(_route_segments, segmenter, route),
        f"{MESSAGE_SCHEMA}, are_marks boolean",
    )
    marks = process_buckets(segments, partial(_mark_repeats, segmenter))
    return process_blocks(
        marks, partial(_remove_marked_spans, min_bytes), _RESULT_SCHEMA
    ).withColumnRenamed("id", id_col)


def _write_blocks(texts: DataFrame, folder: str) -> DataFrame:
    """Write compressed blocks to the shared workspace, one per row group so that tasks can read them individually."""
    spark = texts.sparkSession
    packed = texts.mapInArrow(partial(_pack_blocks, BLOCK_BYTES), _BLOCK_SCHEMA)
    blocks = packed.withColumn("block", monotonically_increasing_id())
    write_options = {
        "parquet.block.row.count.limit": 1,
        "parquet.enable.dictionary": False,
        "compression": "none",
    }
    blocks.write.options(**write_options).parquet(folder, "append")
    return spark.read.schema(blocks.schema).parquet(folder)


def _process_buckets(
    n_buckets: int,
    route: ShuffleRouter,
    parcels: DataFrame,
    answer: Callable[[int, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``answer`` to each bucket's messages, materialize the small responses, and release the shuffle.

    Buckets are assigned to tasks round-robin, because hash partitioning so few keys would cause heavy skew.
    The number of tasks scales with the number of buckets, so the load per task does not grow with the corpus.
    """

    def process_bucket(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return route.send(answer(key[0].as_py(), route.open(rows)))

    n_tasks = max(
        get_shuffle_partitions(parcels.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    messages = route.deliver(parcels, n_tasks).withColumn(
        "address", col("address").cast("int")
    )
    buckets = messages.repartitionById(n_tasks, "address").groupBy("address")
    responses = materialize(buckets.applyInArrow(process_bucket, MESSAGE_SCHEMA))
    release_shuffles(parcels.sparkSession)
    return responses


@dataclass(frozen=True)
class _Block:
    """A batch of complete texts concatenated into one byte buffer."""

    number: int
    ids: pa.Array
    lengths: np.ndarray
    data: bytes

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, i: int) -> "_Block":
        data = zstandard.decompress(rows["data"][i].as_py())
        return cls(
            rows["block"][i].as_py(),
            rows["ids"][i].values,
            rows["lengths"][i].values.to_numpy(),
            data,
        )

    @classmethod
    def at(cls, storage: Storage, location: pa.Table) -> "_Block":
        file_name = location["file_name"][0].as_py()
        row_index = location["row_index"][0].as_py()
        with pq.ParquetFile(
            f"{storage.path}/{file_name}", filesystem=storage.file_system
        ) as file:
            group_offsets = lengths_to_offsets(
                [
                    file.metadata.row_group(i).num_rows
                    for i in range(file.num_row_groups)
                ]
            )
            row_group = np.searchsorted(group_offsets, row_index, "right") - 1
            return cls.of(
                file.read_row_group(row_group, use_threads=False),
                row_index - group_offsets[row_group],
            )

    def places(self, segmenter: Segmenter) -> np.ndarray:
        return segmenter.places(
            self.data, self.lengths, self.ids.is_valid().to_numpy(False)
        )

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(lengths_to_offsets(self.lengths), offsets, "right") - 1


def _build_records(
    dtype: np.dtype, first_field: np.ndarray, *other_fields: np.ndarray | int
) -> np.ndarray:
    records = np.empty(len(first_field), dtype)
    for name, values in zip(dtype.names, (first_field, *other_fields), strict=True):
        records[name] = values
    return records


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for chunk in slice_by_budget(lengths + _TEXT_OVERHEAD, block_bytes):
            data = b"".join(utf8_bytes(batch["text"][chunk]))
            n_texts = [chunk.stop - chunk.start]
            list_columns = {
                "ids": list_array(batch["id"][chunk], n_texts),
                "lengths": list_array(lengths[chunk], n_texts),
            }
            yield pa.record_batch(
                list_columns
                | {"n_bytes": [len(data)], "data": [zstandard.compress(data, 2)]}
            )


def _count_anchors(
    segmenter: Segmenter, route: ShuffleRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = _Block.of(batch, i)
            keys, counts = unique_counts(block.places(segmenter)["key"])
            messages = pack(
                _build_records(_COUNT_DTYPE, keys, np.minimum(counts, 0xFFFF)),
                keys >> 32,
                block.number,
            )
            yield from route.send(messages).to_batches()


def _find_repeated_anchors(hot_count: int, bucket: int, parcels: pa.Table) -> pa.Table:
    """Return a message per block listing its anchors in this bucket that occur more than once, with hot ones flagged."""
    counts, senders = unpack(parcels, _COUNT_DTYPE)
    order = np.argsort(counts["hash"])
    starts, sizes = runs(counts["hash"][order])
    totals = np.repeat(
        np.add.reduceat(counts["n"][order], starts, dtype=np.int64), sizes
    )
    repeated_idx = order[totals > 1]
    keys = bucket << 32 | counts["hash"][repeated_idx].astype(np.int64)
    return pack(
        _build_records(_REPEATED_DTYPE, keys, totals[totals > 1] >= hot_count),
        senders[repeated_idx],
        bucket,
    )


def _route_segments(
    segmenter: Segmenter, route: ShuffleRouter, block: _Block, answers: pa.Table
) -> pa.Table:
    """Deduplicate a block's segments with repeated anchors and route them to their buckets.

    Marks for duplicates within the block are sent too. Any bucket can return those, so they are partitioned by
    offset: partitioning by key would send all marks of a window that occurs millions of times to one bucket.
    """
    repeated_anchors, _ = unpack(answers, _REPEATED_DTYPE)
    locations = block.places(segmenter)

    def filter_by_anchor(anchor_mask: np.ndarray) -> np.ndarray:
        return locations[
            pc.is_in(
                pa.array(locations["key"]),
                pa.array(repeated_anchors["key"][anchor_mask]),
            ).to_numpy(False)
        ]

    hot_windows = segmenter.single_windows(
        block.data, filter_by_anchor(repeated_anchors["is_hot"])
    )
    locations = np.concatenate(
        [filter_by_anchor(~repeated_anchors["is_hot"]), hot_windows]
    )
    locations = locations[np.argsort(locations["key"])]
    doc_ids = block.ids.fill_null(0).to_numpy()[block.text_at(locations["start"])]
    representatives = np.arange(len(locations))
    for start in range(0, len(locations), _SEGMENTS_PER_CHUNK):
        chunk = slice(start, start + _SEGMENTS_PER_CHUNK)
        representatives[chunk] = start + _find_first_equal_segments(
            segmenter.records(block.data, locations[chunk], doc_ids[chunk])
        )
    is_duplicate = representatives != np.arange(len(locations))
    segments = segmenter.records(
        block.data, locations[~is_duplicate], doc_ids[~is_duplicate]
    )
    source_offsets = np.where(
        doc_ids > doc_ids[representatives],
        _REMOVED,
        locations["start"][representatives],
    )
    marks = _build_records(
        _MARK_DTYPE, locations["start"], locations["n_windows"], source_offsets
    )[is_duplicate]

    def build_messages(
        records: np.ndarray, buckets: np.ndarray, are_marks: bool
    ) -> pa.Table:
        packed = pack(records, buckets.astype(np.int64), block.number)
        return packed.append_column("are_marks", pa.repeat(are_marks, len(packed)))

    segment_buckets = locations["key"][~is_duplicate] >> 32
    mark_buckets = marks["start"] % segmenter.n_buckets
    return route.send(
        pa.concat_tables(
            [
                build_messages(segments, segment_buckets, False),
                build_messages(marks, mark_buckets, True),
            ]
        )
    )


def _mark_repeats(segmenter: Segmenter, bucket: int, parcels: pa.Table) -> pa.Table:
    """Sort one bucket's suffixes in chunks of anchors, and mark those that also occur in a document with a smaller id."""
    segments, senders = unpack(parcels.filter(~pc.field("are_marks")), segmenter.record)
    mark_batches = [unpack(parcels.filter(pc.field("are_marks")), _MARK_DTYPE)]
    key_order = np.argsort(segments["key"])
    _, sizes = runs(segments["key"][key_order])
    offsets = lengths_to_offsets(sizes)
    for anchor_slice in slice_by_budget(sizes, _SEGMENTS_PER_CHUNK):
        chunk_idx = key_order[offsets[anchor_slice.start] : offsets[anchor_slice.stop]]
        chunk = segments.take(chunk_idx)
        is_duplicate = (
            chunk["document"] > chunk["document"][_find_first_equal_segments(chunk)]
        )
        duplicates = chunk[is_duplicate]
        remaining = chunk[~is_duplicate]
        mark_batches.append(
            (
                _build_records(
                    _MARK_DTYPE, duplicates["start"], duplicates["n_windows"], _REMOVED
                ),
                senders[chunk_idx[is_duplicate]],
            )
        )
        segment_idx, window_offsets, n_windows = _find_repeated_windows(
            remaining, segmenter
        )
        marks = _build_records(
            _MARK_DTYPE,
            remaining["start"][segment_idx] + window_offsets,
            n_windows,
            _REMOVED,
        )
        mark_batches.append((marks, senders[chunk_idx[~is_duplicate][segment_idx]]))
    marks, block_ids = map(np.concatenate, zip(*mark_batches))
    return pack(marks, block_ids, bucket)


def _class_representatives(
    order: np.ndarray, classes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the index of each suffix's class representative: the first member in the document with the smallest id."""
    starts, _ = runs(classes)
    ordered_doc_ids = doc_ids[order]
    min_doc_idx = np.flatnonzero(
        ordered_doc_ids == np.minimum.reduceat(ordered_doc_ids, starts)[classes]
    )
    representatives = np.empty_like(order)
    representatives[order] = order[min_doc_idx[runs(classes[min_doc_idx])[0]]][classes]
    return representatives


def _find_first_equal_segments(segments: np.ndarray) -> np.ndarray:
    """Return the index of each segment's representative among the segments with identical length and bytes.

    Comparing whole segments resolves all of their windows at once.
    """
    rows = np.hstack(
        [segments["n_windows"].copy()[:, None].view(np.uint8), segments["bytes"]]
    )
    row_idx = np.arange(len(rows))
    order, classes = equal_suffix_classes(
        rows, row_idx, np.zeros_like(row_idx), rows.shape[1], segments["key"]
    )
    return _class_representatives(order, classes, segments["document"])


def _find_repeated_windows(
    segments: np.ndarray, segmenter: Segmenter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs of windows that also occur in a document with a smaller id, as (segment index, offset, length)."""
    _, sizes = runs(segments["key"])
    anchor_idx = np.repeat(np.arange(len(sizes)), sizes)
    candidates = np.flatnonzero(sizes[anchor_idx] > 1)
    if not len(candidates):
        return candidates, candidates, candidates
    n_windows = segments["n_windows"][candidates]
    row_idx = np.repeat(np.arange(len(candidates)), n_windows)
    window_offsets = concat_ranges(np.zeros_like(candidates), n_windows)
    # Equal windows have the same anchor at the same offset.
    groups = (anchor_idx[candidates] * segmenter.reach + segments["lead"][candidates])[
        row_idx
    ] - window_offsets
    group_order = np.argsort(groups, kind="stable")
    doc_ids = segments["document"][candidates][row_idx[group_order]]
    suffixes = (
        segments["bytes"][candidates],
        row_idx[group_order],
        window_offsets[group_order],
    )
    order, classes = equal_suffix_classes(
        *suffixes, segmenter.window, groups[group_order]
    )
    duplicate_idx = np.sort(
        group_order[doc_ids > doc_ids[_class_representatives(order, classes, doc_ids)]]
    )
    starts, lengths = runs(
        duplicate_idx + row_idx[duplicate_idx] - np.arange(len(duplicate_idx))
    )
    return (
        candidates[row_idx[duplicate_idx[starts]]],
        window_offsets[duplicate_idx[starts]],
        lengths,
    )


def _remove_marked_spans(window: int, block: _Block, answers: pa.Table) -> pa.Table:
    """Remove the marked spans from a block and return one row per text."""
    marks, _ = unpack(answers, _MARK_DTYPE)
    removals = marks[marks["like"] == _REMOVED]
    references = marks[marks["like"] != _REMOVED]
    is_duplicate_start = np.zeros(len(block.data), bool)
    is_duplicate_start[concat_ranges(removals["start"], removals["n_windows"])] = True
    inherited_flags = is_duplicate_start[
        concat_ranges(references["like"], references["n_windows"])
    ]
    is_duplicate_start[concat_ranges(references["start"], references["n_windows"])] = (
        inherited_flags
    )

    edges = np.flatnonzero(np.diff(is_duplicate_start, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2] + window - 1
    text_idx = block.text_at(starts)
    merge_idx = np.flatnonzero(
        (starts[1:] <= stops[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    starts, stops, text_idx = (
        np.delete(starts, merge_idx + 1),
        np.delete(stops, merge_idx),
        np.delete(text_idx, merge_idx),
    )

    n_texts = len(block.lengths)
    text_offsets = lengths_to_offsets(block.lengths)[text_idx]
    n_removed = np.bincount(text_idx, stops - starts, n_texts).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, stops - text_offsets], ["start", "stop"]
    )
    kept_bytes = b"".join(
        block.data[a:b]
        for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(block.data)])
    )
    return pa.table(
        {
            "id": block.ids,
            "n_bytes": block.lengths,
            "n_removed": n_removed,
            "spans": list_array(spans, np.bincount(text_idx, minlength=n_texts)),
            "kept": binary_array(kept_bytes, block.lengths - n_removed),
        }
    )
