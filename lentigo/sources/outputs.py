"""The output folder for a job's tables, CSV files and reports."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lentigo.functions.sql import select_columns
from lentigo.operators.frames import create_local_df
from lentigo.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from lentigo.workspace import exists, list_names, new_workspace_path, touch

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50
# Cluster config can stop Hadoop's committers from writing this marker, so every write here creates it explicitly.
_COMMIT_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a base path.

    Writing to an existing name overwrites that output. Nothing else in the folder is modified.
    """

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Return the folder at ``output_dir``, defaulting to a new folder in the shared workspace."""
        path = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_workspace_path(spark, job_name)
        )
        logger.info("%s writes to %s", job_name, path)
        return cls(spark, path)

    def location(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder."""
        return OutputFolder(self.spark, self.location(name))

    def names(self) -> list[str]:
        """List the folder's entries, including uncommitted outputs."""
        return list_names(self.spark, self.path)

    def has(self, name: str) -> bool:
        """Return whether an output has been committed."""
        return exists(self.spark, self._marker(name))

    def claim(self, settings: Mapping[str, object]) -> None:
        """Record the job's settings and inputs on the first run, and validate that they match when resuming."""
        requested = {name: repr(value) for name, value in settings.items()}
        if not self.has("settings"):
            self.write_rows("settings", requested.items(), "name string, value string")
        elif (stored := dict(self.read("settings").collect())) != requested:
            old_values, new_values = (
                dict(a.items() - b.items())
                for a, b in ((stored, requested), (requested, stored))
            )
            raise ValueError(
                f"{self.path} was started with {old_values}; it cannot be resumed with {new_values}"
            )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        replace: bool = True,
        dictionary: bool = True,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write a Parquet table. If ``replace`` is false, fail when the table already exists.

        For high-cardinality data, disabling ``dictionary`` encoding gives the same file size in half the time.
        """
        writer = df.write.option("parquet.enable.dictionary", dictionary).options(
            **options or {}
        )
        writer.parquet(
            self.location(name), "overwrite" if replace else "error", list(partition_by)
        )
        touch(self.spark, self._marker(name))

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Write a small set of driver-side rows, such as fitted parameters, as a single-file table."""
        self.write(name, create_local_df(self.spark, rows, schema).coalesce(1))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table. Passing ``schema`` enforces its column order and allows reading an empty table."""
        if schema is None:
            return self.spark.read.parquet(self.location(name))
        return select_columns(
            self.spark.read.schema(schema).parquet(self.location(name)), schema.names
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dictionary: bool = True,
    ) -> DataFrame:
        """Write a Parquet table and read it back, truncating the lineage."""
        self.write(name, df, partition_by, dictionary=dictionary)
        return self.read(name, df.schema)

    def write_csv(
        self, name: str, df: DataFrame, one_file_ordered_by: str | None = None
    ) -> None:
        """Write CSV with a header: one file per partition, or a single file sorted by ``one_file_ordered_by``."""
        if one_file_ordered_by:
            df = df.repartition(1).sortWithinPartitions(one_file_ordered_by)
        df.write.options(header=True, **WRITE_OPTIONS).csv(
            self.location(name), mode="overwrite"
        )
        touch(self.spark, self._marker(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the output of ``write_csv``, failing if a header or value does not match ``schema``."""
        strict_options = {
            "header": True,
            "enforceSchema": False,
            "multiLine": True,
            "mode": "FAILFAST",
        }
        return (
            self.spark.read.schema(schema)
            .options(**strict_options, **READ_OPTIONS)
            .csv(self.location(name))
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a human-readable report table and log its first rows."""
        stored_df = self.store(name, df)
        if logger.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}"
                for row in stored_df.sort(stored_df.columns).take(_MAX_LOGGED_ROWS)
            )
            logger.info("%s:%s", self.location(name), preview or " empty")
        return stored_df

    def _marker(self, name: str) -> str:
        return f"{self.location(name)}/{_COMMIT_MARKER}"
