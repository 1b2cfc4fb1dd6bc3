"""Helpers for the few steps that run NumPy on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import wellcycle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(wellcycle)

MAX_COLLECT_PARTITIONS = 32
MAX_COLLECT_VALUES = 1 << 22
NUM_VECTOR_SLICES = 64


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten a column of (nested) lists into a matrix with ``width`` columns; nulls become NaN."""
    values = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    while pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_fn`` yields for each partition of ``df``.

    Each task computes a partial sum. Unless ``n_partitions`` shows that these are small enough to collect directly,
    they are reduced slice by slice on the executors, so the data sent to the driver does not grow with the task count.
    """
    merge_on_executors = (
        n_partitions is None
        or n_partitions > MAX_COLLECT_PARTITIONS
        or n_partitions * size > MAX_COLLECT_VALUES
    )
    return sum_slices(
        rows_of(
            compute_vector_slices(df, vector_fn, size, merge_on_executors)
            .toArrow()
            .to_batches()
        ),
        size,
    )


def compute_vector_slices(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
    merge_on_executors: bool,
    dtype: type = np.float64,
) -> DataFrame:
    """Return each partition's sum of ``vector_fn`` outputs as rows of a ``slice`` index and its bytes in ``part``.

    With ``merge_on_executors``, the partial sums are reduced to one row per slice.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(vector_fn(batches), np.zeros(size))
        if partial_sum.any():
            parts = [
                part.tobytes()
                for part in np.array_split(partial_sum.astype(dtype), NUM_VECTOR_SLICES)
            ]
            yield pa.record_batch(
                {"slice": list(range(NUM_VECTOR_SLICES)), "part": parts}
            )

    def reduce_slice(group: pa.Table) -> pa.Table:
        slice_sum = sum(
            np.frombuffer(part, dtype).astype(np.float64)
            for part in group["part"].to_pylist()
        )
        return pa.table(
            {"slice": group["slice"][:1], "part": [slice_sum.astype(dtype).tobytes()]}
        )

    schema = "slice bigint, part binary"
    slices_df = df.mapInArrow(sum_partition, schema)
    return (
        slices_df.groupBy("slice").applyInArrow(reduce_slice, schema)
        if merge_on_executors
        else slices_df
    )


def sum_slices(
    slices: Iterable[tuple[int, bytes]], size: int, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows produced by ``compute_vector_slices`` into a single vector."""
    result = np.zeros(size)
    result_slices = np.array_split(result, NUM_VECTOR_SLICES)
    for slice_index, part in slices:
        result_slices[slice_index] += np.frombuffer(part, dtype)
    return result
