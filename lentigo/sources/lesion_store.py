"""The persisted training table, into which corrections and new lesions are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lentigo.operators.records import get_latest_rows
from lentigo.schema import LESION_SCHEMA
from lentigo.sources.batch_table import UpsertTable
from lentigo.sources.outputs import OutputFolder

_PROVENANCE_FIELDS = [
    StructField("action", StringType()),
    StructField("line_id", LongType()),
    StructField("sent_at", TimestampType()),
]


class LesionStore:
    """Lesions keyed by ``image_id``, each with the provenance of the source line that last wrote it.

    Storing that line's timestamp and ID makes merges idempotent and commutative: deliveries can be replayed,
    applied individually or applied in any order, and a late-arriving file never overwrites newer data.
    """

    def __init__(self, folder: OutputFolder):
        self._table = UpsertTable(
            folder, StructType([*LESION_SCHEMA, *_PROVENANCE_FIELDS]), ["image_id"]
        )

    def initialize(self, lesions_df: DataFrame) -> None:
        """Load the initial lesions. Does nothing if the store already exists."""
        default_provenance = (
            "'kept' AS action",
            "CAST(NULL AS BIGINT) AS line_id",
            "CAST(NULL AS TIMESTAMP) AS sent_at",
        )
        self._table.upsert(lesions_df.selectExpr("*", *default_provenance), 0)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the latest incoming row for each lesion, replacing a stored row only if it is older."""
        stored_df = self.read().select(
            "image_id", struct("action", "sent_at", "line_id").alias("stored")
        )
        is_newer = "stored.line_id IS NULL OR (sent_at, line_id) > (stored.sent_at, stored.line_id)"
        action = expr("IF(stored.action IN ('kept', 'updated'), 'updated', 'inserted')")
        latest_df = get_latest_rows(updates_df, ["image_id"], ["sent_at", "line_id"])
        changes_df = (
            latest_df.join(stored_df, "image_id", "left")
            .where(is_newer)
            .withColumn("action", action)
        )
        self._table.upsert(changes_df, self._table.next_batch())

    def read(self) -> DataFrame:
        """Return the current lesions with ``action`` (kept, updated or inserted), ``line_id`` and ``sent_at``."""
        return self._table.read()
