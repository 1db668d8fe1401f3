"""A persisted index of the sorted values of a table that is appended to in numbered batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lentigo.operators.order_statistics import (
    PAGE_FIELDS,
    build_pages,
    pages_to_value_counts,
    value_counts,
)
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tiered_runs import TieredRuns

# Lookups read entire row groups, so keep each one about the size of a single index page in a large run.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 18,
    "parquet.page.size.row.check.min": 1,
}


class OrderIndex:
    """``TieredRuns`` of index pages for ``columns``, grouped by ``by``. See ``lentigo.operators.order_statistics``."""

    def __init__(
        self, folder: OutputFolder, columns: Sequence[str], by: str | None = None
    ):
        """``by`` is the DDL schema of any additional grouping keys, such as ``"day date"``."""
        self._runs = TieredRuns(folder, f"{by}, {PAGE_FIELDS}" if by else PAGE_FIELDS)
        self._columns = columns
        self._by = StructType.fromDDL(by).names if by else []

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Index a batch, skipping it if it is already committed. Batch IDs are sequential from 0."""
        if self._runs.has(batch_id):
            return
        to_compact_df = self._runs.absorbed_by(batch_id)
        pages_df = build_pages(
            value_counts(df, self._columns, self._by).union(
                pages_to_value_counts(to_compact_df, self._by)
            ),
            self._by,
        )
        self._runs.write(
            pages_df.sortWithinPartitions("position", "low"),
            batch_id,
            _SMALL_ROW_GROUP_OPTIONS,
        )

    def pages(self, batch_id: int) -> DataFrame:
        """Return the index pages for all values up to and including ``batch_id``."""
        return self._runs.read(batch_id)
