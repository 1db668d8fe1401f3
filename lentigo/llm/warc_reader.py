"""Read WARC archives in parallel splits, without an index and without relying on magic bytes alone.

A payload can contain bytes that look like a record, or even an entire archive. Real records, however, form a
linked list: the first starts at offset 0, and each ends where the next begins. Reading takes three steps:

1. Each split finds its candidate records and follows their successors to the end of the split.
2. Pointer jumping from the start of each file finds the first real record in each split. The number of
   iterations is logarithmic in the number of splits in the largest file.
3. Each split reads its records starting from that offset.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from lentigo.llm.joins import join_salted
from lentigo.llm.warc_format import open_range, extract_payload
from lentigo.operators.arrow import arrow_schema
from lentigo.session import get_shuffle_partitions
from lentigo.sources.storage import Storage
from lentigo.workspace import (
    Materializer,
    exists,
    materialize,
    scratch_tables,
    ship_package,
)

MIN_SPLIT_BYTES = 16 << 10
MAX_SPLIT_BYTES = 32 << 20
_SPLITS_PER_TASK = 4
_BATCH_BYTES = 8 << 20

_CANDIDATE_SCHEMA = "file string, offset long, jump long"
_RECORD_SCHEMA = "file string, offset long, length long, headers map<string, string>, payload binary, is_break boolean"


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under ``folder``, recursively.

    Each row has the record's ``file``, ``offset`` and on-disk ``length``, its ``headers`` keyed by lowercase
    name, and its ``payload`` (the raw body for an HTTP message). By default, splits are sized so that each
    task gets a few. Returns an empty DataFrame if the folder is missing or contains no archives.

    An invalid record, such as in a truncated or corrupt file, fails the job. With ``strict=False``, reading
    that file stops there instead, with a row flagged ``is_break`` that has no headers or payload and whose
    ``length`` is the number of unread bytes. A gzip member containing multiple records, or headers larger
    than 16 MB, also count as invalid.
    """
    ship_package(spark)
    if not exists(spark, folder):
        return spark.createDataFrame([], _RECORD_SCHEMA)
    storage = Storage.of(spark, folder)
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    with scratch_tables(spark, "warc") as store:
        files = store(
            listing.select(col("path").alias("file"), "length").where(col("length") > 0)
        )
        total_bytes, max_file_bytes = (
            n or 0 for n in files.agg(F.sum("length"), F.max("length")).first()
        )
        target_split_bytes = total_bytes // (
            _SPLITS_PER_TASK * get_shuffle_partitions(spark)
        )
        split_bytes = split_bytes or min(
            max(target_split_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        )
        n_tasks = math.ceil(
            (total_bytes + 1) / (_SPLITS_PER_TASK * max(split_bytes, MIN_SPLIT_BYTES))
        )

        starts = files.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        splits = starts.select(
            "file", "start", least(col("start") + split_bytes, "length").alias("stop")
        )
        find_fn = partial(_find_candidates, storage, arrow_schema(_CANDIDATE_SCHEMA))
        candidates = store(
            splits.repartition(n_tasks, "file", "start").mapInArrow(
                find_fn, _CANDIDATE_SCHEMA
            )
        )
        first_offsets = _find_reachable_offsets(
            files, candidates, math.ceil(max_file_bytes / split_bytes), store
        )
        first_offsets = first_offsets.withColumn(
            "start", col("offset") - col("offset") % split_bytes
        )
        aligned_splits = materialize(
            splits.join(first_offsets.hint("merge"), ["file", "start"])
        )
    read_fn = partial(_read_records, storage, arrow_schema(_RECORD_SCHEMA), strict)
    # Spark would estimate the size of the records from this small table of splits and might broadcast them in
    # a downstream join. Round-tripping through an RDD leaves the size unknown until it is measured.
    splits_without_stats = spark.createDataFrame(
        aligned_splits.coalesce(n_tasks).rdd, aligned_splits.schema
    )
    return splits_without_stats.repartition(n_tasks, "file", "start").mapInArrow(
        read_fn, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, value_col: str) -> DataFrame:
    """Add ``original``, the ``value_col`` of the record whose ``record_id`` matches each row's ``refers_to``.

    It is null if ``refers_to`` is null or unmatched. For duplicate record IDs, the minimum value is used.
    ``records`` is scanned several times, so it should be materialized first.
    """
    is_revisit = col("refers_to").isNotNull()
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        F.min(value_col).alias("original")
    )
    resolved = join_salted(
        revisits,
        originals,
        "refers_to",
        revisits.groupBy("refers_to").count(),
        "record_id",
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _find_candidates(
    storage: Storage, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate record offsets, each with ``jump``: the first offset past the split that its successors reach."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        jumps = {}
        with open_range(
            split["file"], split["start"], split["stop"], storage
        ) as archive:
            for offset in reversed(archive.magic_offsets()):
                if record := archive.record_at(offset, with_block=False):
                    successor = record.successor
                    jumps[offset] = (
                        successor
                        if successor >= split["stop"]
                        else jumps.get(successor)
                    )
        yield pa.record_batch(
            [[split["file"]] * len(jumps), list(jumps), list(jumps.values())], schema
        )


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int, store: Materializer
) -> DataFrame:
    """Return the (file, offset) pairs reachable from offset 0, doubling the jump distance in each iteration.

    Materialized offsets repeat the file name and compress about 100x, which would lead Spark to broadcast
    them. They grow with the input, so every join here is hinted as a sort-merge join.
    """
    roots = files.select("file", lit(0).cast("long").alias("offset"))
    targets = (
        candidates.select("file", col("jump").alias("offset"))
        .dropna()
        .union(roots)
        .distinct()
    )
    nodes = targets.join(candidates.hint("merge"), ["file", "offset"], "left")
    nodes = nodes.withColumn("reached", col("offset") == 0)
    for _ in range((max(max_splits, 1) - 1).bit_length()):
        nodes = store(nodes)
        next_jumps = nodes.select(
            "file", col("offset").alias("jump"), col("jump").alias("further")
        )
        frontier = nodes.where("reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("arrived")
        )
        joined = nodes.join(next_jumps.hint("merge"), ["file", "jump"], "left")
        joined = joined.join(frontier.hint("merge"), ["file", "offset"], "left")
        is_reached = coalesce("arrived", "reached")
        nodes = joined.select(
            "file", "offset", col("further").alias("jump"), is_reached.alias("reached")
        )
    return nodes.where("reached").select("file", "offset")


def _read_records(
    storage: Storage, schema: pa.Schema, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        for row in _read_split(storage, split, strict):
            rows.append(row)
            if (
                n_bytes := n_bytes + len(row.get("payload", b"")) + 1024
            ) > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split(storage: Storage, split: dict, strict: bool) -> Iterator[dict]:
    file, offset = split["file"], split["offset"]
    with open_range(file, split["start"], split["stop"], storage) as archive:
        while offset < split["stop"] and (
            record := archive.record_at(offset, with_block=True)
        ):
            metadata = {
                "file": file,
                "offset": offset,
                "length": record.successor - offset,
                "is_break": False,
            }
            yield metadata | {
                "headers": record.headers,
                "payload": extract_payload(record),
            }
            offset = record.successor
    if offset < split["stop"]:
        if strict:
            raise ValueError(f"{file} has no valid WARC record at offset {offset}")
        yield {
            "file": file,
            "offset": offset,
            "length": archive.size - offset,
            "is_break": True,
        }
