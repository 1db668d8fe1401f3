"""Distributed directory listing, and reading of the listed files with arbitrary partitioning.

Spark's built-in file sources hold every file status in driver memory and assign files to tasks in listing
order. This module produces the listing as a regular DataFrame instead.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lentigo.operators.arrow import append_columns
from lentigo.operators.frames import create_local_df, union_all
from lentigo.session import get_shuffle_partitions
from lentigo.sources.storage import Storage
from lentigo.workspace import Materializer, ship_package

_ENTRY_SCHEMA = "path string, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256


def list_files(
    spark: SparkSession, storage: Storage, materializer: Materializer
) -> DataFrame:
    """Recursively list the ``path`` of every file. As in Spark, names starting with ``.`` or ``_`` are skipped.

    The traversal is breadth-first: each level runs as one job, with its folders distributed across tasks.
    """
    ship_package(spark)
    folders_df = create_local_df(spark, [(storage.path, True)], _ENTRY_SCHEMA)
    level_dfs = []
    while n_folders := folders_df.count():
        partitioned_df = folders_df.repartition(
            min(n_folders, get_shuffle_partitions(spark)), "path"
        )
        level_dfs.append(
            materializer(
                partitioned_df.mapInArrow(
                    partial(_list_folders, storage.file_system), _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].where("is_folder")
    return union_all(level_dfs).where("NOT is_folder").select("path")


def read_files(files_df: DataFrame, storage: Storage) -> DataFrame:
    """Replace each row's ``path`` with the file's ``content``, without a shuffle."""

    def read_bytes(path: str) -> bytes:
        with storage.file_system.open_input_stream(path, compression=None) as file:
            return file.read()

    def read_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(read_bytes, batch["path"].to_pylist()), pa.binary())]

    return append_columns(
        files_df, read_batch, "content binary", ["path"], _FILES_PER_BATCH
    )


def _list_folders(
    file_system: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    entries = (
        entry for folder in folders for entry in _iter_entries(file_system, folder)
    )
    visible_entries = (
        entry
        for entry in entries
        if not entry[0].rpartition("/")[2].startswith((".", "_"))
    )
    for chunk in batched(visible_entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), ["path", "is_folder"])


def _iter_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` pairs. Local folders are streamed by name only; Arrow lists others eagerly."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((f"{folder}/{entry.name}", entry.is_dir()) for entry in entries)
    else:
        yield from (
            (info.path, not info.is_file)
            for info in file_system.get_file_info(fs.FileSelector(folder))
        )
