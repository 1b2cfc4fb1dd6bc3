"""Run the network's layers over each partition's segments, in batches with a bounded number of steps."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellcycle.models.layers import FusedLayers
from wellcycle.models.network import Network, StoredNetwork, unpack_tensors
from wellcycle.schema import INPUT_COLUMNS, LABEL_COLUMNS
from wellcycle.tasks import to_matrix

STEPS_PER_TASK = 500_000
STEPS_PER_BATCH = 32_768


@dataclass(frozen=True)
class SegmentBatch:
    """A batch of segments: the Arrow rows, plus their inputs, lengths and initial states in ``FusedLayers`` format."""

    rows: pa.RecordBatch
    x: np.ndarray
    lengths: np.ndarray
    start: np.ndarray

    @property
    def y(self) -> np.ndarray:
        """The label matrix, with one row per step."""
        return to_matrix(self.rows["y"], len(LABEL_COLUMNS))

    @property
    def d_end(self) -> np.ndarray:
        """The gradient of each well's later loss with respect to the segment's final state; zero for a last segment."""
        return list_column_to_matrix(self.rows, "d_end", self.start.shape[1])

    @property
    def last_inputs(self) -> np.ndarray:
        """The inputs of each segment's last step."""
        return self.x[self.lengths.cumsum() - 1].astype(np.float64)


def list_column_to_matrix(
    batch: pa.RecordBatch, column_name: str, width: int
) -> np.ndarray:
    """Convert a list column to a matrix, using zeros for null rows or a missing column."""
    matrix = np.zeros((batch.num_rows, width))
    if column_name in batch.schema.names:
        matrix[batch[column_name].is_valid().to_numpy(False)] = to_matrix(
            batch[column_name], width
        )
    return matrix


def iter_segment_batches(
    batches: Iterator[pa.RecordBatch], layers: FusedLayers
) -> Iterator[SegmentBatch]:
    """Split a partition's segments into batches with a bounded number of steps.

    Each segment is initialized with ``state``, the final state of the previous segment. The first segment of a sequence
    is initialized with zeros, or with ``resumed_state`` when it resumes a well from an earlier job.
    """
    for batch in batches:
        lengths = batch["x"].value_lengths().to_numpy().astype(np.int64)
        _, offsets, counts = np.unique(
            lengths.cumsum() // STEPS_PER_BATCH, return_index=True, return_counts=True
        )
        for offset, n in zip(offsets, counts):
            rows = batch.slice(offset, n)
            init_state = sum(
                list_column_to_matrix(rows, name, 2 * layers.width)
                for name in ("state", "resumed_state")
            )
            yield SegmentBatch(
                rows,
                to_matrix(rows["x"], len(INPUT_COLUMNS)),
                lengths[offset : offset + n],
                init_state,
            )


def distribute_segments(
    segments: DataFrame,
    network: Network | StoredNetwork,
    partition_fn: Callable[[Iterator[pa.RecordBatch], dict], Iterator],
) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator]]:
    """Return a DataFrame and a function that calls ``partition_fn`` with a partition's segments and the tensors."""
    if isinstance(network, Network):
        broadcast_tensors = segments.sparkSession.sparkContext.broadcast(
            dict(network.tensors)
        )
        return segments, lambda batches: partition_fn(batches, broadcast_tensors.value)
    shapes = network.shapes

    def map_fn(batches: Iterator[pa.RecordBatch]) -> Iterator:
        if (first_batch := next(batches, None)) is not None:
            yield from partition_fn(
                chain([first_batch], batches),
                unpack_tensors(first_batch["tensors"][0].as_py(), shapes),
            )

    # Cross join, since a broadcast would go through the driver. Each task reads the tensors and keeps them on its first row.
    joined_df = segments.crossJoin(
        network.table.select("tensors").coalesce(1).hint("shuffle_replicate_nl")
    )
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    return (
        joined_df.withColumn("tensors", F.expr(f"IF({is_first_row}, tensors, NULL)")),
        map_fn,
    )


def map_segments(
    segments: DataFrame,
    network: Network | StoredNetwork,
    batch_fn: Callable[[FusedLayers, SegmentBatch], dict],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of segments and return the resulting columns as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch], tensors: dict
    ) -> Iterator[pa.RecordBatch]:
        layers = FusedLayers(tensors)
        for batch in iter_segment_batches(batches, layers):
            yield pa.record_batch(batch_fn(layers, batch))

    input_df, map_fn = distribute_segments(segments, network, process_partition)
    return input_df.mapInArrow(map_fn, schema)


def estimate_task_count(df: DataFrame, n_steps: int) -> int:
    """Return a task count that uses every core. The network costs far more per byte than Spark's task sizing assumes."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, n_steps // STEPS_PER_TASK
    )
