"""Parquet tables that are appended to in numbered batches, with tiered compaction to keep reads cheap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from lentigo.functions.sql import quoted, select_columns
from lentigo.operators.frames import create_local_df
from lentigo.schema import LESION_KEYS, KeyColumns
from lentigo.sources.outputs import OutputFolder

RUNS_PER_MERGE = 8
# Bounds the list of shards that a lookup collects to the driver and pushes down to the scan.
N_SHARDS = 1 << 16
# Lookups skip or read data at row group granularity.
ROW_GROUP_BYTES = 1 << 22

_SHARD_COLUMN = "group_shard"


class TieredRuns:
    """A table stored as runs, with one run written per batch.

    Every ``RUNS_PER_MERGE`` runs in the same tier are compacted on write, so write amplification and the number of
    folders per read both grow logarithmically. The active runs are derived from the batch ID alone, so no
    directory listing is needed, replaying a batch is idempotent, and superseded runs can be archived.
    """

    def __init__(self, folder: OutputFolder, schema: StructType | str):
        self._folder, self._schema = folder, schema

    def has(self, batch_id: int) -> bool:
        """Return whether a batch's run has been committed. Batch IDs are sequential from 0."""
        return self._folder.has(f"run-{batch_id}")

    def absorbed_by(self, batch_id: int) -> DataFrame:
        """Return the rows from earlier runs that must be compacted into this batch's run."""
        return self._read(_get_active_runs(batch_id - 1) - _get_active_runs(batch_id))

    def write(
        self, run_df: DataFrame, batch_id: int, options: dict[str, object]
    ) -> None:
        """Write a batch's run with the given Parquet ``options``."""
        self._folder.write(f"run-{batch_id}", run_df, options=options)

    def read(self, batch_id: int) -> DataFrame:
        """Read all rows up to and including ``batch_id``."""
        return self._read(_get_active_runs(batch_id))

    def _read(self, run_ids: set[int]) -> DataFrame:
        spark = self._folder.spark
        paths = [self._folder.location(f"run-{run_id}") for run_id in sorted(run_ids)]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], self._schema)
        )


class GroupLog:
    """An append-only table that supports lookups by group key without a full scan.

    Runs are sorted by a hash of the group key (the *shard*), so Parquet statistics and dictionaries can prune row
    groups that contain none of the requested shards. Large groups are split across tasks and files by row ID.
    """

    def __init__(
        self, folder: OutputFolder, schema: StructType, keys: KeyColumns = LESION_KEYS
    ):
        self._runs = TieredRuns(
            folder, StructType([*schema, StructField(_SHARD_COLUMN, IntegerType())])
        )
        self._schema, self._keys = schema, keys

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is already committed. Batch IDs are sequential from 0."""
        if self._runs.has(batch_id):
            return
        batch_df = select_columns(df, self._schema.names).withColumn(
            _SHARD_COLUMN, self._shard()
        )
        sort_cols = [_SHARD_COLUMN, quoted(self._keys.row)]
        run_df = (
            batch_df.union(self._runs.absorbed_by(batch_id))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(sort_cols)
        )
        self._runs.write(run_df, batch_id, {"parquet.block.size": ROW_GROUP_BYTES})

    def read(self, batch_id: int) -> DataFrame:
        """Read all rows up to and including ``batch_id``."""
        return self._runs.read(batch_id).drop(_SHARD_COLUMN)

    def around(self, groups_df: DataFrame, batch_id: int) -> DataFrame:
        """Like ``read``, but only for the given groups and any that share their shards. Groups are returned in full."""
        shards = [
            str(shard)
            for (shard,) in groups_df.select(self._shard()).distinct().collect()
        ]
        return (
            self._runs.read(batch_id)
            .where(f"{_SHARD_COLUMN} IN ({', '.join(shards) or 'NULL'})")
            .drop(_SHARD_COLUMN)
        )

    def _shard(self) -> Column:
        group_key = col(quoted(self._keys.group)).cast(
            self._schema[self._keys.group].dataType
        )
        return pmod(xxhash64(group_key), lit(N_SHARDS)).cast("int")


def _get_active_runs(batch_id: int) -> set[int]:
    """Return the IDs of the runs that cover all batches through ``batch_id``. A run's ID is its last batch ID."""
    run_ids = set()
    n_remaining = batch_id + 1
    batches_per_run = 1
    while n_remaining:
        while n_remaining % (batches_per_run * RUNS_PER_MERGE) == 0:
            batches_per_run *= RUNS_PER_MERGE
        run_ids.add(n_remaining - 1)
        n_remaining -= batches_per_run
    return run_ids
