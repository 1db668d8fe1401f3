"""Apply NumPy functions to Arrow batches and aggregate the resulting arrays across tasks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lentigo.workers import releasing, settle_worker
from lentigo.workspace import ship_package

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 32
_TASKS_PER_CORE = 4


def append_columns(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    schema: str,
    drop: Sequence[str] = (),
    max_rows: int = 10_000,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute_fn`` to batches of at most ``max_rows`` rows."""
    ship_package(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            for start in range(0, batch.num_rows, max_rows):
                chunk = batch.slice(start, max_rows)
                yield pa.RecordBatch.from_arrays(
                    [*chunk.select(passthrough_cols).columns, *compute_fn(chunk)],
                    output_cols,
                )

    return df.mapInArrow(releasing(process_partition), output_schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema, for tasks that build their results from Python values."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null elements become NaN."""
    return to_numpy(column.flatten()).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, with nulls where ``present`` is false."""
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if present is None else pa.array(~present)
    )


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to a binary column, which Spark transfers and stores much faster than lists."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_rows`` into a matrix."""
    return np.frombuffer(b"".join(to_numpy(column)), dtype).reshape(len(column), -1)


def sum_packed_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the element-wise sum of a binary column of serialized equal-length arrays."""
    return sum(np.frombuffer(value.as_buffer(), dtype) for value in column)


def combine_partial_sums(
    partials_df: DataFrame, n_parts: int, dtype: type
) -> DataFrame:
    """Tree-reduce the serialized arrays in ``sums`` until at most ``FAN_IN`` remain per key.

    ``part`` is the zero-based index of a partial sum within its key. All other columns form the key.
    """
    group_cols = [name for name in partials_df.columns if name != "sums"]

    def sum_group(group: pa.Table) -> pa.Table:
        total = pa.array(
            [sum_packed_arrays(group["sums"], dtype).tobytes()], group["sums"].type
        )
        return group.slice(0, 1).set_column(
            group.column_names.index("sums"), "sums", total
        )

    while n_parts > FAN_IN:
        regrouped_df = partials_df.withColumn("part", expr(f"part DIV {FAN_IN}"))
        partials_df = regrouped_df.groupBy(group_cols).applyInArrow(
            sum_group, regrouped_df.schema
        )
        n_parts = math.ceil(n_parts / FAN_IN)
    return partials_df


def collect_total(
    partials_df: DataFrame, n_parts: int, shape: tuple[int, ...]
) -> np.ndarray:
    """Reduce a DataFrame of ``part`` and ``sums`` (serialized float64 arrays) to a single array on the driver."""
    collected = (
        combine_partial_sums(partials_df, n_parts, np.float64).toArrow().sort_by("part")
    )
    return (
        sum_packed_arrays(collected["sums"], np.float64).reshape(shape)
        if collected.num_rows
        else np.zeros(shape)
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all batches of ``df``. Each task emits only its partial sum."""
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        sums = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "sums": [sums.tobytes()]}
        )

    n_parts = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return collect_total(
        df.coalesce(n_parts).mapInArrow(sum_partition, "part long, sums binary"),
        n_parts,
        shape,
    )
