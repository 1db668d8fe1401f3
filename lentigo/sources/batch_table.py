"""Parquet tables written in numbered batches, so that retrying a batch is idempotent."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lentigo.operators.frames import create_local_df
from lentigo.operators.records import get_latest_rows
from lentigo.sources.outputs import OutputFolder

SNAPSHOT_INTERVAL = 16

_BATCH_NAME_PATTERN = re.compile(r"batch-([0-9]+)")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch. A batch is committed once, when its directory is complete."""

    folder: OutputFolder
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch IDs. Batches are written sequentially, so only the last can be incomplete."""
        batch_ids = sorted(
            int(match[1])
            for match in map(_BATCH_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        )
        return batch_ids if not batch_ids or self.has(batch_ids[-1]) else batch_ids[:-1]

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self.folder.has(f"batch-{batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.folder.write(
                f"batch-{batch_id}",
                df.selectExpr(*self.schema.names, f"{batch_id}L AS batch_no"),
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch_no")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        schema = StructType([*self.schema, StructField("batch_no", LongType())])
        paths = [self.folder.location(f"batch-{batch_id}") for batch_id in batch_ids]
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )


class UpsertTable:
    """A merge-on-read table with one row per key, taken from the latest batch that contains the key.

    Each batch stores only its changed rows. A full snapshot is written every ``SNAPSHOT_INTERVAL`` batches, so
    a read merges only a few directories and batches before the latest snapshot can be archived.
    """

    def __init__(self, folder: OutputFolder, schema: StructType, key: Sequence[str]):
        self._log = AppendTable(folder, schema)
        self._key = list(key)

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self._log.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key. Batch IDs are sequential from 0."""
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            df = self._overlay(self.read(), df.select(self._log.schema.names))
        self._log.append(df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row per key. Only the deltas since the snapshot are deduplicated, never the snapshot."""
        batch_ids = self._log.batches()
        snapshot_id = max(batch_ids, default=0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL
        current = self._log.read_batches(
            [batch_id for batch_id in batch_ids if batch_id == snapshot_id]
        )
        delta_ids = [batch_id for batch_id in batch_ids if batch_id > snapshot_id]
        if delta_ids:
            current = self._overlay(
                current,
                get_latest_rows(
                    self._log.read_batches(delta_ids), self._key, ["batch_no"]
                ),
            )
        return current.select(self._log.schema.names)

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates.select(self._key), self._key, "left_anti"
        ).unionByName(updates)
