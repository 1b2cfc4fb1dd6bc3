"""Fit the means and variances of the network's normalisation layers from full sequences."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wellcycle.models.layers import FusedLayers, TrunkActivations
from wellcycle.models.network import Network
from wellcycle.operators.seams import with_states
from wellcycle.operators.segments import iter_segment_batches
from wellcycle.operators.sequences import RECORD_KEY, Sequences
from wellcycle.schema import OUTCOMES
from wellcycle.scratch import NUMERIC_PARQUET_OPTIONS, StagingSlot, scratch_scope
from wellcycle.session import temporary_defaults
from wellcycle.tasks import sum_vectors

STATISTICS_SCHEMA = (
    "layer string, channel int, n_steps bigint, new_mean double, new_variance double"
)
TRUNK_SCHEMA = ", ".join(["n_steps bigint", *(f"{head} binary" for head in OUTCOMES)])

# Staging more often would trade disk for compute. The default speed head ends before the first staged block.
FIRST_STAGED_BLOCK = 2
STAGE_BLOCKS = 5
# A pass over staged data is mostly copying, which is faster with batches that fit the CPU cache than Spark's 64 MB.
STAGED_READ_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@dataclass(frozen=True)
class NormStatistics:
    """The updated ``network``, its full-precision statistics in ``tensors``, and the number of steps used."""

    network: Network
    tensors: Mapping[str, np.ndarray]
    n_steps: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per normalisation layer and channel. Mean and variance are null if there were no steps."""
        rows = []
        for layer in _list_norm_layers(self.network):
            nulls = np.full(len(self.network.tensors[f"{layer}/mean"]), None)
            moments = (
                self.tensors.get(f"{layer}/{stat}", nulls).tolist()
                for stat in ("mean", "variance")
            )
            rows += [
                (layer, channel, self.n_steps, *pair)
                for channel, pair in enumerate(zip(*moments))
            ]
        return spark.createDataFrame(rows, STATISTICS_SCHEMA)


def fit_norm_statistics(sequences: Sequences, network: Network) -> NormStatistics:
    """Fit the input mean and variance of each normalisation layer, after fitting all earlier layers.

    Runs one pass over the steps per level of network depth, shared by both heads. All steps are weighted equally.
    The input activations of every ``STAGE_BLOCKS``-th block are staged in the shared directory (about 1 KB per step
    with the default heads), so each pass resumes from there and its cost does not grow with depth.
    """
    first_steps_df = sequences.segments.filter("first_step = 0").selectExpr(
        *RECORD_KEY, "x[0] AS x"
    )
    first_row = first_steps_df.orderBy(*RECORD_KEY).first()
    if first_row is None:
        return NormStatistics(network, {}, 0)
    hidden_norms = _list_norm_layers(network)[1:]
    reference_x = np.array([first_row.x])
    n_steps, fitted = _compute_norm_moments(
        sequences.segments.select("x"),
        0,
        dict(network.tensors),
        ["input"],
        0,
        reference_x,
    )
    spark = sequences.segments.sparkSession
    with scratch_scope(spark), ExitStack() as conf_stack:
        df = with_states(
            sequences, Network({**network.tensors, **fitted}, network.heads)
        ).drop("y")
        slot, staged_at = StagingSlot("trunks", **NUMERIC_PARQUET_OPTIONS), 0
        for block in range(max(head.n_blocks for head in network.heads)):
            if block % STAGE_BLOCKS == FIRST_STAGED_BLOCK:
                activations_df = _forward_to_block(
                    df, staged_at, {**network.tensors, **fitted}, block
                )
                df, staged_at = slot.put(activations_df), block
                conf_stack.enter_context(temporary_defaults(spark, STAGED_READ_CONF))
            for sublayer in "ab":
                norms = [
                    layer
                    for layer in hidden_norms
                    if layer.endswith(f"/block{block:02d}/{sublayer}")
                ]
                fitted |= _compute_norm_moments(
                    df,
                    staged_at,
                    {**network.tensors, **fitted},
                    norms,
                    block,
                    reference_x,
                )[1]
    return NormStatistics(network.with_tensors(fitted), fitted, n_steps)


def _list_norm_layers(network: Network) -> list[str]:
    return [
        name.removesuffix("/mean") for name in network.tensors if name.endswith("/mean")
    ]


def _trunks(
    batches: Iterator[pa.RecordBatch], staged_at: int, layers: FusedLayers, block: int
) -> Iterator[TrunkActivations]:
    """Yield the input activations of ``block``, from rows staged at block ``staged_at``, or from segments if it is 0."""
    if not staged_at:
        for segments in iter_segment_batches(batches, layers):
            yield from (
                layers.advance(chunk, 0, block)
                for chunk in layers.trunks(segments.x, segments.lengths, segments.start)
            )
        return
    for batch in batches:
        heads = [head for head in OUTCOMES if staged_at < len(layers.blocks[head])]
        for row, n_steps in enumerate(batch["n_steps"].to_pylist()):
            chunk = {
                head: np.frombuffer(batch[head][row].as_buffer()).reshape(n_steps, -1)
                for head in heads
            }
            yield layers.advance(chunk, staged_at, block)


def _forward_to_block(
    df: DataFrame, staged_at: int, tensors: dict, block: int
) -> DataFrame:
    """Return the input activations of ``block``, with one row per chunk of steps and one binary column per head."""
    tensors_bc = df.sparkSession.sparkContext.broadcast(tensors)

    def serialise_activations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _trunks(batches, staged_at, FusedLayers(tensors_bc.value), block):
            packed = {
                head: [chunk[head].tobytes() if head in chunk else None]
                for head in OUTCOMES
            }
            columns = {
                head: pa.array(values, pa.binary()) for head, values in packed.items()
            }
            yield pa.record_batch(
                {"n_steps": [max(map(len, chunk.values()))], **columns}
            )

    return df.mapInArrow(serialise_activations, TRUNK_SCHEMA)


def _compute_norm_moments(
    df: DataFrame,
    staged_at: int,
    tensors: dict,
    norms: list[str],
    block: int,
    reference_x: np.ndarray,
) -> tuple[int, dict]:
    """Return the step count and the input mean and variance of the normalisation layers in ``norms``.

    Values are shifted by those of a reference step before summing, to avoid catastrophic cancellation.
    """
    tensors_bc, is_input_norm, offset = (
        df.sparkSession.sparkContext.broadcast(tensors),
        norms == ["input"],
        reference_x[0],
    )
    if not is_input_norm:
        driver_layers = FusedLayers(tensors)
        reference_trunk = next(
            driver_layers.trunks(
                reference_x, np.ones(1, int), np.zeros((1, 2 * driver_layers.width))
            )
        )
        offset = driver_layers.entering(
            driver_layers.advance(reference_trunk, 0, block), norms
        )[0]

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        layers = FusedLayers(tensors_bc.value)
        if is_input_norm:
            norm_inputs = (
                segments.x for segments in iter_segment_batches(batches, layers)
            )
        else:
            norm_inputs = (
                layers.entering(chunk, norms)
                for chunk in _trunks(batches, staged_at, layers, block)
            )
        for values in norm_inputs:
            values = values - offset
            yield np.concatenate(
                [[len(values)], values.sum(0), np.square(values, out=values).sum(0)]
            )

    totals = sum_vectors(
        df, compute_partial_sums, 1 + 2 * len(offset), df.rdd.getNumPartitions()
    )
    tensors_bc.destroy()
    shifted_mean, mean_square = totals[1:].reshape(2, -1) / totals[0]
    split_points = np.cumsum([len(tensors[f"{norm}/mean"]) for norm in norms])
    fitted = {}
    for stat, values in (
        ("mean", offset + shifted_mean),
        ("variance", np.maximum(mean_square - shifted_mean**2, 0)),
    ):
        fitted |= {
            f"{norm}/{stat}": layer_values
            for norm, layer_values in zip(norms, np.split(values, split_points))
        }
    return int(totals[0]), fitted
